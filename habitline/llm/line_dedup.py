"""Remove boilerplate lines shared by many documents, such as menus and licence notices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_repeat,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    dense_rank,
    desc,
    flatten,
    get,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from habitline.llm.joins import join_findings, wrap_rows
from habitline.llm.text import WHITE_SPACE, let, lower_ascii, text_or_empty
from habitline.sources.scratch import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3

# Keys with at least MIN_HOT_LINES lines are pruned before sorting; MAX_HOT_KEYS caps the broadcast.
MIN_HOT_LINES = 1000
MAX_HOT_KEYS = 200_000

_KEY = ["key_high", "key_low"]
_ROW = ["doc_id", "text_hash"]


def build_keep_bitmaps(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``(doc_id, text_hash, keep_runs)`` for each document with lines to drop.

    The dedup key is the trimmed, ASCII-lowercased line. A key of at least ``min_chars`` characters
    found in at least ``min_documents`` documents is kept only in the largest ``doc_id``, which
    retains all its occurrences. Keys are compared by 128-bit hash, so no text is shuffled.

    ``keep_runs`` is the run-length encoded bitmap: alternating counts of kept and dropped lines,
    starting with kept. Lines after the last run are kept.

    Rows that share an id count as one document; ``text_hash`` gives each distinct text its own
    bitmap. Rows with a null id are ignored.
    """
    lines = materialize(_explode_and_hash_lines(documents, min_chars))
    lines = lines.join(
        broadcast(_compute_hot_key_cutoffs(lines, min_documents)), _KEY, "left"
    )
    is_below_cutoff = coalesce(col("doc_id") < col("cutoff"), lit(False))

    sort_cols = [desc("doc_id"), "position"]
    key_window = Window.partitionBy(*_KEY)
    duplicates = (
        lines.filter(~is_below_cutoff)
        .drop("cutoff")
        .repartitionByRange(*_KEY)
        .sortWithinPartitions(*_KEY, *sort_cols)
        .withColumn("rank", dense_rank().over(key_window.orderBy(sort_cols[0])))
        .withColumn("holders", F.max("rank").over(key_window))
        .filter((col("rank") > 1) & (col("holders") >= min_documents))
    )
    dropped = duplicates.select(*_ROW, "position").union(
        lines.filter(is_below_cutoff).select(*_ROW, "position")
    )
    positions = sort_array(collect_list("position"))
    return dropped.groupBy(*_ROW).agg(
        let(positions, _run_length_encode).alias("keep_runs")
    )


def dedup_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Deduplicate lines and return ``(doc_id, n_lines, n_dropped, keep_runs, text)`` for each row.

    Null or empty text counts as one empty line. If every line is dropped, the text becomes empty.
    Other columns are ignored, and empty input returns no rows. See :func:`build_keep_bitmaps` for
    how null and duplicate ids are handled.
    """
    bitmaps = build_keep_bitmaps(documents, min_chars, min_documents)
    dropped_runs = F.filter("keep_runs", lambda _, i: i % 2 == 1)
    text = text_or_empty("row.text")
    return _with_bitmaps(documents.select("doc_id", "text"), bitmaps).select(
        "doc_id",
        size(split(text, "\n")).cast("long").alias("n_lines"),
        aggregate(dropped_runs, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_dropped"
        ),
        "keep_runs",
        _apply_keep_bitmap(text).alias("text"),
    )


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Drop duplicate lines from ``text``, preserving all rows and columns. Null text stays null."""
    joined = _with_bitmaps(
        documents, build_keep_bitmaps(documents, min_chars, min_documents)
    )
    deduped_row = col("row").withField("text", _apply_keep_bitmap(col("row.text")))
    return joined.select(deduped_row.alias("row")).select("row.*")


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _explode_and_hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    trimmed = btrim(col("line"), lit(WHITE_SPACE))
    return (
        documents.filter("doc_id IS NOT NULL")
        .select("doc_id", _text_hash(), "text")
        .select(*_ROW, posexplode(split("text", "\n")).alias("position", "line"))
        .filter(length(trimmed) >= min_chars)
        .withColumn("key", lower_ascii(trimmed))
        .select(
            *_ROW,
            "position",
            *[xxhash64(lit(name), "key").alias(name) for name in _KEY],
        )
    )


def _compute_hot_key_cutoffs(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``doc_id`` below which each hot key's lines can be dropped without sorting."""
    hot_keys = (
        lines.groupBy(*_KEY)
        .count()
        .filter(col("count") >= MIN_HOT_LINES)
        .orderBy(desc("count"), *_KEY)
        .limit(MAX_HOT_KEYS)
    )
    # Spark pushes the rank limit down into each task, before rows are shuffled by key.
    rank = row_number().over(Window.partitionBy(*_KEY).orderBy(desc("cutoff")))
    return materialize(
        lines.join(broadcast(hot_keys), _KEY, "left_semi")
        .select(*_KEY, col("doc_id").alias("cutoff"))
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") == min_documents)
        .drop("rank")
    )


def _run_length_encode(dropped: Column) -> Column:
    """Run-length encode a bitmap, given the sorted positions of its zeros."""
    shifted = transform(dropped, lambda position: position + 1)
    boundaries = concat(array_except(dropped, shifted), array_except(shifted, dropped))

    def to_run_lengths(ends: Column) -> Column:
        return transform(ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0)))

    return let(sort_array(boundaries), to_run_lengths)


def _with_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    wrapped = wrap_rows(documents, ["doc_id", _text_hash()])
    joined = join_findings(wrapped, materialize(bitmaps), _ROW, "left")
    return joined.withColumn(
        "keep_runs", coalesce("keep_runs", array().cast("array<int>"))
    )


def _apply_keep_bitmap(text: Column) -> Column:
    def filter_lines(bits: Column) -> Column:
        return F.filter(
            split(text, "\n"), lambda _, i: coalesce(get(bits, i), lit(True))
        )

    bitmap = flatten(
        transform("keep_runs", lambda run, i: array_repeat(i % 2 == 0, run))
    )
    deduped_text = concat_ws("\n", let(bitmap, filter_lines))
    return when(size("keep_runs") == 0, text).otherwise(deduped_text)
