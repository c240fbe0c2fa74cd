"""Find exact duplicates within a batch and against a perfect hash index of historical documents.

Texts are duplicates if they are identical after ASCII lowercasing.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from habitline.llm.joins import join_findings
from habitline.llm.perfect_hash import PerfectHash
from habitline.llm.text import lower_ascii, text_or_empty
from habitline.operators.shaping import with_column_evaluated_once
from habitline.operators.skew import join_split
from habitline.sources.scratch import materialize

DIGESTS_PER_SHARD = 16_384
LOOKUPS_PER_LANE = 250_000
COPIES_PER_LANE = 200

# One row per shard: its hash function, plus the full digests and canonical ids in slot order.
INDEX_SCHEMA = (
    "shard BIGINT, n_shards BIGINT, level_sizes ARRAY<BIGINT>, bits BINARY, digests BINARY, "
    "winners BINARY"
)
_DIGEST_WORDS = 4


def text_digest(normalised: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return unhex(sha2(normalised, 256))


def build_index(
    history: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Build an index mapping each distinct text to its largest id, at about 41 bytes per entry.

    The result is a regular DataFrame that can be stored and reused across batches. Rows with a
    null id cannot be referenced and are excluded.
    """
    canonical_ids = materialize(
        _compute_digests(history.filter("doc_id IS NOT NULL"))
        .groupBy("digest")
        .agg(F.max("doc_id").alias("winner"))
    )
    n_shards = canonical_ids.count() // digests_per_shard + 1

    def build_shard(rows: pa.Table) -> pa.Table:
        keys = _digests_to_keys(b"".join(rows["digest"].to_pylist()))
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        shard = {
            "shard": rows["shard"][0].as_py(),
            "n_shards": n_shards,
            "level_sizes": perfect_hash.level_sizes,
            "bits": np.packbits(perfect_hash.bits).tobytes(),
            "digests": keys[slot_order].tobytes(),
            "winners": rows["winner"].to_numpy().astype("<i8")[slot_order].tobytes(),
        }
        return pa.Table.from_pylist([shard])

    sharded = canonical_ids.withColumn("shard", _hash_salt("digest", n_shards))
    return materialize(sharded.groupBy("shard").applyInArrow(build_shard, INDEX_SCHEMA))


def find_duplicates(
    documents: DataFrame, index: DataFrame, history: DataFrame
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, in_history, digest)`` for each document row.

    A text found in the index resolves to the canonical id (``winner``), provided that document's
    normalised text in ``history`` matches byte for byte. All other rows are grouped by normalised
    text, keeping the largest id, so a stale index or hash collision cannot cause data loss. Only
    duplicate candidates have their text read a second time.

    ``group_size`` counts rows in ``documents``, including duplicate rows, which share a result.
    A row with a null id is kept only if no row with a non-null id has the same text.
    Null text is treated as empty, other columns are ignored, and empty input returns no rows.
    """
    digests = materialize(_compute_digests(documents))
    digest_counts = materialize(
        digests.groupBy("digest").agg(count("*").alias("copies"))
    )
    lookups = materialize(
        join_split(digests, materialize(lookup_digests(digest_counts, index)), "digest")
    )
    is_unique = expr("copies = 1 AND (winner IS NULL OR winner <=> doc_id)")
    unique_docs = lookups.filter(is_unique).selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "isnotnull(winner) AS in_history",
        "digest",
    )
    candidates = _join_salted_texts(lookups.filter(~is_unique), documents)
    results = unique_docs.unionByName(
        _verify_duplicate_candidates(candidates, history).select(unique_docs.columns)
    )
    return results.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "in_history",
        "digest",
    )


def lookup_digests(digest_counts: DataFrame, index: DataFrame) -> DataFrame:
    """Add the canonical id (``winner``) to each distinct ``(digest, copies)``, null if not indexed.

    If the batch is much larger than the index, shards are replicated to distribute the lookups.
    """
    n_shards = index.agg(F.max("n_shards")).first()[0] or 1
    n_buckets = n_shards * (digest_counts.count() // (n_shards * LOOKUPS_PER_LANE) + 1)
    shard_buckets = sequence("shard", lit(n_buckets - 1), lit(n_shards))
    return (
        digest_counts.withColumn("lane", _hash_salt("digest", n_buckets))
        .groupBy("lane")
        .cogroup(index.withColumn("lane", explode(shard_buckets)).groupBy("lane"))
        .applyInArrow(_lookup_in_shard, "digest BINARY, copies BIGINT, winner BIGINT")
    )


def _lookup_in_shard(rows: pa.Table, shards: pa.Table) -> pa.Table:
    canonical_ids = pa.nulls(len(rows), pa.int64())
    for shard in shards.to_pylist():
        keys = _digests_to_keys(b"".join(rows["digest"].to_pylist()))
        bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8)).astype(bool)
        slots = PerfectHash(shard["level_sizes"], bits).slots(keys)
        is_missing = (_digests_to_keys(shard["digests"])[slots] != keys).any(axis=1)
        canonical_ids = pa.array(
            np.frombuffer(shard["winners"], "<i8")[slots], mask=is_missing
        )
    return rows.select(["digest", "copies"]).append_column("winner", canonical_ids)


def _join_salted_texts(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Join candidates to their texts and add a salt (``lane``) to split large duplicate groups."""
    candidates = materialize(
        candidates.distinct().withColumnRenamed("doc_id", "claimant")
    )
    n_buckets = ceil(col("copies") / COPIES_PER_LANE)
    texts = documents.select("doc_id", "text")
    joined = join_findings(
        texts, candidates, expr("doc_id <=> claimant"), ids=("doc_id", "claimant")
    )
    # Use the digest to distinguish rows that share an id. Only candidate texts are rehashed.
    return materialize(
        with_column_evaluated_once(joined, "normalised", _normalised_text())
        .filter(text_digest(col("normalised")) == col("digest"))
        .withColumns({"n_lanes": n_buckets, "lane": _hash_salt("doc_id", n_buckets)})
        .selectExpr(
            "doc_id", "digest", "winner", "normalised AS text", "n_lanes", "lane"
        )
    )


def _verify_duplicate_candidates(
    candidates: DataFrame, history: DataFrame
) -> DataFrame:
    """Resolve ``keep_id`` once per distinct text and attach it to candidates with a salted join."""
    canonical_ids = materialize(
        candidates.selectExpr("winner AS doc_id").dropna().distinct()
    )
    canonical_texts = (
        join_findings(
            history.select("doc_id", "text"), canonical_ids, "doc_id", "left_semi"
        )
        .select(
            col("doc_id").alias("original"), _normalised_text().alias("original_text")
        )
        .distinct()
    )
    resolved_groups = (
        candidates.groupBy("digest", "text", "winner", "n_lanes")
        .agg(F.max("doc_id").alias("largest_id"), count("*").alias("group_size"))
        .join(
            canonical_texts.hint("merge"),
            expr("winner = original AND text = original_text"),
            "left",
        )
        .selectExpr(
            "digest",
            "text",
            "explode(sequence(0, n_lanes - 1)) AS lane",
            "coalesce(original, largest_id) AS keep_id",
            "group_size",
            "isnotnull(original) AS in_history",
        )
    )
    return candidates.join(resolved_groups.hint("merge"), ["digest", "lane", "text"])


def _normalised_text() -> Column:
    return lower_ascii(text_or_empty())


def _compute_digests(documents: DataFrame) -> DataFrame:
    digest = text_digest(_normalised_text())
    return documents.select(col("doc_id").cast("long"), digest.alias("digest"))


def _hash_salt(name: str, n_buckets: Column | int) -> Column:
    return pmod(xxhash64(name), lit(n_buckets))


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _DIGEST_WORDS)
