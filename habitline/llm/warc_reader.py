"""Read WARC archives in parallel splits, treating records embedded in payloads as payload data.

Spark's text source splits the files into *fragments* wherever a line starts with the WARC magic
string. A fragment that starts with a valid header is a candidate record, and its declared length
gives the offset of its successor. The actual records are the candidates reachable from the start of
their file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    instr,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    rtrim,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    substring_index,
    unhex,
    when,
)

from habitline.llm.joins import join_findings
from habitline.operators.shaping import with_column_evaluated_once
from habitline.sources.scratch import materialize, materialize_with_metrics

MAGIC = "WARC/1."
BLANK_LINE = "\r\n\r\n"

_DELIMITER = f"\n{MAGIC}"
_NODE_KEY = ["file", "start"]
_CONTENT_KEY = ["file", "checksum"]
# Bin size for the range join that matches a fragment's start offset to its enclosing record.
_ZONE_BYTES = 2**16


def read_warc(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read records as ``(file, record_type, record_id, target_uri, refers_to, headers, payload)``.

    Files may be WARC 1.0 or 1.1, uncompressed or gzipped. ``payload`` is the record's block without
    any HTTP headers, and may hold arbitrary bytes. Raises ``OSError`` if a file's chain of records
    does not end exactly at the end of the file. An empty file has no records.

    The files are read twice, first to find record boundaries. Only payloads containing the magic
    string are shuffled, provided that the list of their fragments is small enough to broadcast.
    """
    fragments = _read_fragments(spark, paths)
    offsets = _locate_fragments(fragments)
    raw_records = _reassemble_records(fragments, offsets, _verify_chains(offsets))
    return _parse_records(raw_records)


def locate_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return ``(file, start, length)`` for every record, in bytes of the uncompressed file."""
    records = _verify_chains(_locate_fragments(_read_fragments(spark, paths)))
    return records.selectExpr("file", "start", "successor - start AS length")


def header_field(headers: Column, name: str) -> Column:
    """Return the value of the named header, or null if it is missing or empty."""
    value = regexp_extract(headers, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def _read_fragments(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.text(paths, lineSep=_DELIMITER, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        unhex(sha2("value", 256)).alias("checksum"),
        "value",
    )


def _with_headers(fragments: DataFrame) -> DataFrame:
    """Add ``headers`` and derive ``block_start`` (an offset into ``value``) and ``block_bytes``."""
    # Restore the line feed consumed by the delimiter, since it may terminate the headers.
    header_text = substring_index(concat("value", lit("\n")), BLANK_LINE, 1)
    headers = col("headers")
    content_length = header_field(headers, "Content-Length").try_cast("int")
    is_header = headers.rlike(r"\A(WARC/1\.)?[01]\r\n") & (content_length >= 0)
    return with_column_evaluated_once(fragments, "headers", header_text).withColumns(
        {
            "block_start": octet_length(headers) + len(BLANK_LINE),
            "block_bytes": when(is_header, content_length),
        }
    )


def _locate_fragments(fragments: DataFrame) -> DataFrame:
    """Return ``(file, checksum, start, end, successor)`` per fragment.

    Only candidate records have a successor. A task knows only the order and sizes of its own
    fragments, so offsets come from running sums within each split and across a file's splits.
    """
    fragment_sizes = materialize(
        _with_headers(fragments).select(
            *_CONTENT_KEY,
            "split",
            monotonically_increasing_id().alias("serial"),
            (octet_length("value").cast("long") + len(_DELIMITER)).alias("size"),
            expr(f"bigint(block_start) + block_bytes + {len(BLANK_LINE)} AS claimed"),
        )
    )

    def sum_preceding_sizes(partition_by: list[str], order_by: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(partition_by).orderBy(order_by)
        ) - col("size")

    split_sizes = fragment_sizes.groupBy("file", "split").agg(
        F.sum("size").alias("size")
    )
    split_offsets = split_sizes.select(
        "file", "split", sum_preceding_sizes(["file"], "split").alias("base")
    )
    offset = col("base") + sum_preceding_sizes(["file", "split"], "serial")
    return materialize(
        fragment_sizes.join(split_offsets, ["file", "split"]).select(
            *_CONTENT_KEY,
            greatest(offset - len(MAGIC), lit(0)).alias("start"),
            (offset + col("size") - len(MAGIC)).alias("end"),
            (offset + col("claimed")).alias("successor"),
        )
    )


def _verify_chains(offsets: DataFrame) -> DataFrame:
    """Return the candidates reachable from the start of their file, using pointer jumping.

    Each iteration follows the pointers from all offsets reached so far and then doubles the jump
    length, so a file with a million records takes 20 iterations.
    """
    files, metrics = materialize_with_metrics(
        offsets.groupBy("file").agg(
            expr("max(end) - 1 AS size"), count("*").alias("n")
        ),
        longest=F.max("n"),
    )
    reachable = files.select("file", lit(0).cast("long").alias("start"))
    pointers = offsets.select(*_NODE_KEY, col("successor").alias("target")).dropna()
    for step in range((metrics["longest"] or 0).bit_length()):
        if step:
            first_hop = pointers.toDF("file", "origin", "start")
            two_hops = first_hop.join(pointers.hint("shuffle_hash"), _NODE_KEY)
            pointers = materialize(
                two_hops.selectExpr("file", "origin AS start", "target")
            )
        reachable = reachable.join(
            pointers.hint("shuffle_hash"), _NODE_KEY, "left"
        ).select(
            "file", explode(array_compact(array("start", "target"))).alias("start")
        )
    reachable = materialize(reachable)

    chains = files.join(
        reachable.groupBy("file").agg(F.max("start").alias("stop")), "file"
    )
    broken_chain = chains.filter("stop != size").first()
    if broken_chain:
        raise OSError(
            f"no WARC record at byte {broken_chain.stop} of {broken_chain.file}"
        )
    return offsets.join(reachable, _NODE_KEY, "left_semi")


def _reassemble_records(
    fragments: DataFrame, offsets: DataFrame, records: DataFrame
) -> DataFrame:
    """Return ``(file, value)`` per record, reassembling those split by an embedded magic string.

    Fragments are matched by checksum because the second read may split the files differently.
    """

    def to_bin(offset_col: str) -> Column:
        return expr(f"{offset_col} div {_ZONE_BYTES}")

    fragmented = records.filter("successor > end").selectExpr(
        "file", "start AS record", "successor AS stop"
    )
    if fragmented.isEmpty():
        return fragments.select("file", "value")
    record_bins = fragmented.withColumn(
        "zone", explode(sequence(to_bin("record"), to_bin("stop")))
    )
    parts = materialize(
        offsets.withColumn("zone", to_bin("start"))
        .join(record_bins, ["file", "zone"])
        .filter("record <= start AND start < stop")
        .select(*_CONTENT_KEY, "record", "start")
    )
    part_keys = materialize(parts.select(_CONTENT_KEY).distinct())

    def join_part_keys(df: DataFrame, how: str) -> DataFrame:
        return join_findings(
            df, part_keys, _CONTENT_KEY, how, ids=("checksum", "checksum")
        )

    # A top-level record may be identical to one embedded in a payload and must still be returned.
    duplicates = join_part_keys(records.filter("successor <= end"), "left_semi")
    sorted_values = sort_array(collect_list(struct("start", "value")))["value"]
    reassembled = (
        join_part_keys(fragments, "left_semi")
        .dropDuplicates(_CONTENT_KEY)
        .join(
            parts.union(
                duplicates.selectExpr(*_CONTENT_KEY, "start AS record", "start")
            ),
            _CONTENT_KEY,
        )
        .groupBy("file", "record")
        .agg(concat_ws(_DELIMITER, sorted_values).alias("value"))
    )
    intact = join_part_keys(fragments, "left_anti")
    return intact.select("file", "value").union(reassembled.select("file", "value"))


def _parse_records(raw_records: DataFrame) -> DataFrame:
    headers, block = col("headers"), col("block")
    is_http = lower(header_field(headers, "Content-Type")).startswith(
        "application/http"
    )
    http_headers = substring_index(block.cast("string"), BLANK_LINE, 1)
    body = substr(block, octet_length(http_headers) + len(BLANK_LINE) + 1)
    return (
        _with_headers(raw_records)
        .withColumn(
            "block", expr("substring(binary(value), block_start + 1, block_bytes)")
        )
        .select(
            "file",
            header_field(headers, "WARC-Type").alias("record_type"),
            header_field(headers, "WARC-Record-ID").alias("record_id"),
            header_field(headers, "WARC-Target-URI").alias("target_uri"),
            header_field(headers, "WARC-Refers-To").alias("refers_to"),
            make_valid_utf8(substr(headers, instr(headers, "\r\n"))).alias("headers"),
            when(is_http, body).otherwise(block).alias("payload"),
        )
    )
