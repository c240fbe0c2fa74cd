"""Join narrow tables of findings back to wide document rows with minimal shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from habitline.sources.scratch import materialize

MAX_BROADCAST_BYTES = 16 * 2**20

# Bloom filter size in 64-bit words. With more findings than bits, it filters out few rows.
SIEVE_WORDS = 2**19
MAX_SIEVED_FINDINGS = 64 * SIEVE_WORDS


def join_findings(
    documents: DataFrame,
    findings: DataFrame,
    on: Column | list[str] | str,
    how: str = "inner",
    ids: tuple[str, str] = ("doc_id", "doc_id"),
) -> DataFrame:
    """Join documents to a materialized table of findings, shuffling as little text as possible.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``ids`` names the id column on
    each side; whenever ``on`` matches, the two ids must be equal or both null.

    The findings are broadcast if their measured size allows it. Otherwise a Bloom filter of their
    ids is broadcast, and only rows that pass it enter a shuffle hash join. If the findings would
    saturate the filter, all rows are shuffled. Every strategy returns the same result.
    """
    if fits_broadcast(findings):
        return documents.join(broadcast(findings), on, how)
    build_side = findings.hint("shuffle_hash")
    if findings.count() > MAX_SIEVED_FINDINGS:
        return documents.join(build_side, on, how)
    candidates, unmatched = _split_by_bloom_filter(documents, findings, *ids)
    joined = candidates.join(build_side, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table's size as JSON is within the broadcast limit."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def wrap_rows(documents: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Select ``columns`` and nest the full row in a ``row`` struct to avoid name collisions."""
    return documents.select(*columns, struct("*").alias("row"))


def _split_by_bloom_filter(
    documents: DataFrame, findings: DataFrame, doc_id_col: str, finding_id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those that may match a finding and those that definitely do not."""
    word, mask = _bloom_filter_position(finding_id_col)
    bloom = materialize(
        findings.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word, mask = _bloom_filter_position(doc_id_col)
    might_match = (col("_word") == word) & (col("_bits").bitwiseAND(mask) != 0)
    return (
        documents.join(broadcast(bloom), might_match, "left_semi"),
        documents.join(broadcast(bloom), might_match, "left_anti"),
    )


def _bloom_filter_position(name: str) -> tuple[Column, Column]:
    """Return an id's word index and bit mask. Ids are hashed as strings so integer types agree."""
    id_hash = xxhash64(col(name).cast("string"))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(id_hash, 6), lit(SIEVE_WORDS)), mask
