"""Write web pages to WARC files with deduplicated payloads, and list the captures in an archive."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from habitline.llm.joins import join_findings
from habitline.llm.text import let, text_or_empty
from habitline.llm.warc_reader import BLANK_LINE, header_field
from habitline.operators.skew import join_split
from habitline.sources.scratch import materialize

PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URI = "about:blank"

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by ``conv`` and RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: str = "none",
) -> None:
    """Write one WARC 1.1 record per ``(page_id, url, html)`` row to a new directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id becomes a
    response record and the others become revisit records. A null ``html`` is treated as empty and a
    null ``url`` as ``about:blank``. Duplicate rows produce duplicate records, and rows with a null
    id are always responses. Other columns are ignored, and empty input produces an empty archive.
    Files are uncompressed, and therefore splittable, unless ``compression`` is ``gzip``.
    """
    captures = pages.select(
        "page_id",
        _target_uri().alias("uri"),
        text_or_empty("html").alias("payload"),
        unhex(sha2(text_or_empty("html"), 256)).alias("content"),
    )
    revisits = materialize(_find_revisits(captures, min_revisit_bytes))
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    join_keys = ["page_id", "content"]
    joined = join_findings(
        captures, revisits, join_keys, "left", ids=("page_id", "page_id")
    )
    records = joined.select(_format_record(timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")))
    records.write.text(path, compression=compression, lineSep=BLANK_LINE)


def list_captures(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per capture.

    ``records`` is the output of ``read_warc``. Size and digest are computed from the payloads as
    read. A revisit takes them and ``refers_to`` (a page id) from the response it references, and
    has nulls if that response is not in ``records``.
    """
    captures = materialize(
        records.filter(col("record_type").isin("response", "revisit")).select(
            header_field(col("headers"), PAGE_ID_FIELD)
            .try_cast("long")
            .alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1_base32(col("payload")).alias("payload_digest"),
            "record_type",
            coalesce("refers_to", "record_id", lit("")).alias("response_id"),
        )
    )
    responses = captures.filter("record_type = 'response'")
    originals = responses.dropDuplicates(["response_id"]).selectExpr(
        "response_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = captures.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = join_split(revisits, materialize(originals), "response_id", how="left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, converted 40 bits at a time."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = [
            conv(hex_digest.substr(start, 10), 16, 32) for start in (1, 11, 21, 31)
        ]
        return concat(*[lpad(part, 8, "0") for part in parts])

    return translate(let(sha1(content), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS)


def _target_uri() -> Column:
    uri = coalesce(nullif(col("url"), lit("")), lit(UNKNOWN_URI))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, content, original)`` for pages that duplicate a smaller id's payload.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    eligible = captures.filter("page_id IS NOT NULL").filter(
        octet_length("payload") >= min_bytes
    )
    metadata = materialize(eligible.drop("payload"))
    originals = materialize(
        metadata.groupBy("content")
        .agg(
            F.min(struct("page_id", "uri")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        join_split(metadata, originals, "content")
        .filter("page_id > original.page_id")
        .select("page_id", "content", "original")
        .distinct()
    )


def _record_id(page_id: Column, uri: Column) -> Column:
    """Build a name-based UUID, so revisits can reference responses and ids survive task retries."""
    hex_digest = md5(concat_ws(" ", page_id, uri, F.hex("content")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_record(date: str) -> Column:
    original = col("original")
    payload = col("payload")
    is_revisit = original.isNotNull()
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(payload),
    }
    block = _format_message(
        "HTTP/1.1 200 OK", http_headers, when(is_revisit, "").otherwise(payload)
    )
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("uri")),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32(payload)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original["page_id"], original["uri"])
        ),
        "WARC-Refers-To-Target-URI": original["uri"],
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    return _format_message("WARC/1.1", warc_headers, block)


def _format_message(
    start_line: str, headers: dict[str, Column], body: Column
) -> Column:
    """Join the start line, the non-null headers, a blank line and the body with CRLF."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit(""), body)
