"""Group near-duplicate documents by the SimHash of their word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, expr, min_by
from xxhash import xxh64_intdigest

from habitline.llm.joins import join_findings, wrap_rows
from habitline.llm.pigeonhole import BITS, link_fingerprints
from habitline.llm.text import text_or_empty
from habitline.operators.graphs import connected_components
from habitline.operators.skew import join_split
from habitline.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash from the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to 0.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, BITS
        )
        return (
            np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(bits))
            .view(np.int64)
            .item()
        )

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(content.as_py()) for content in texts], pa.int64()
        )

    return fingerprint_udf(text.cast("binary"))


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Texts without words share one fingerprint. Rows with a
    null id are linked normally; a component with only null ids has a null ``component_id``.
    Null text is treated as empty, other columns are ignored, and empty input returns no rows.
    """
    fingerprint = simhash(text_or_empty(), shingle_words)
    return group_fingerprints(
        documents_df.select("doc_id", fingerprint.alias("fingerprint")), max_distance
    )


def group_fingerprints(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id`` to ``(doc_id, fingerprint)``, searching only distinct fingerprints."""
    df = materialize(df.select("doc_id", "fingerprint"))
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(link_fingerprints(distinct_df, max_distance))
    linked_df = materialize(
        distinct_df.join(roots_df.toDF("fingerprint", "root"), "fingerprint")
    )
    canonical_df = materialize(
        linked_df.groupBy("root").agg(F.min("first_id").alias("leader_id"))
    )
    labelled_df = join_split(linked_df, canonical_df, "root").select(
        "fingerprint", "leader_id"
    )
    components_df = distinct_df.join(labelled_df, "fingerprint", "left").select(
        "fingerprint", coalesce("leader_id", "first_id").alias("component_id")
    )
    return join_split(df, materialize(components_df), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    If several rows share that id, keep one whose text sorts first. Rows with null ids are all kept.
    """
    groups_df = find_near_duplicate_groups(documents_df, shingle_words, max_distance)
    duplicate_ids_df = materialize(
        groups_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id = component_id) AS leads"), count("*").alias("n_rows")
        )
        .filter("n_rows > 1 OR NOT leads")
        .drop("n_rows")
    )
    wrapped_df = wrap_rows(documents_df, ["doc_id", text_or_empty().alias("text")])
    deduplicated_df = (
        join_findings(
            wrapped_df, duplicate_ids_df.filter("leads"), "doc_id", "left_semi"
        )
        .groupBy("doc_id")
        .agg(min_by("row", "text").alias("row"))
    )
    passthrough_df = join_findings(wrapped_df, duplicate_ids_df, "doc_id", "left_anti")
    return passthrough_df.select("row.*").union(deduplicated_df.select("row.*"))
