"""Parse raw log lines into clicks, dated clicks and visits. Other input columns are preserved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, size, split, when

from habitline.functions.text import split_leading_fields, split_fields
from habitline.functions.times import UTC, calendar_day, valid_epoch
from habitline.functions.urls import has_host, strict_host
from habitline.operators.classify import RuleBook
from habitline.operators.shaping import with_column_evaluated_once

# Log line fields, in order. All except the title are required.
REQUIRED_FIELDS = ("uid", "url", "referrer", "ts_raw")
CLICK_FIELDS = (*REQUIRED_FIELDS, "title")

OK = "ok"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the five fields (null if missing), ``n_fields`` and ``is_click``."""
    line = col("line")
    tokens = col("_pieces")
    n_required = len(REQUIRED_FIELDS)
    tokenized = lines.withColumn("_pieces", split(line, "\t"))
    tokenized = with_column_evaluated_once(
        tokenized, "_fields", split_leading_fields(line, tokens, n_required)
    )
    columns = {
        name: get("_fields", position) for position, name in enumerate(REQUIRED_FIELDS)
    }
    columns["title"] = get(
        split_leading_fields(line, tokens, n_required + 1), n_required
    )
    columns["n_fields"] = size(split_fields(line))
    columns["is_click"] = size("_fields") >= n_required
    return tokenized.withColumns(columns).drop("_pieces", "_fields")


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Keep the parsed lines that have all required fields."""
    return parsed.filter("is_click")


def filter_http(clicks: DataFrame) -> DataFrame:
    """Keep the clicks whose URL has a host."""
    return clicks.filter(has_host(col("url")))


def with_host(
    clicks: DataFrame, url_col: str = "url", output_col: str = "host"
) -> DataFrame:
    """Add the host extracted from ``url_col``, or null if the URL has none."""
    return with_column_evaluated_once(clicks, output_col, strict_host(col(url_col)))


def with_epoch(clicks: DataFrame) -> DataFrame:
    """Add ``epoch_s``, which is null if the timestamp is invalid."""
    return with_column_evaluated_once(clicks, "epoch_s", valid_epoch(col("ts_raw")))


def filter_valid_time(clicks: DataFrame) -> DataFrame:
    """Keep the clicks with a valid timestamp, and add it as ``epoch_s``."""
    return with_epoch(clicks).filter("epoch_s IS NOT NULL")


def with_day(clicks: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Add ``day``, the date of ``epoch_s`` in the given time zone."""
    return clicks.withColumn("day", calendar_day(col("epoch_s"), time_zone))


def filter_classified(clicks: DataFrame) -> DataFrame:
    """Keep the clicks that have a category."""
    return clicks.filter("category IS NOT NULL")


def to_clicks(lines: DataFrame) -> DataFrame:
    """Parse log lines into clicks, dropping malformed lines."""
    return filter_well_formed(parse_lines(lines))


def to_hosted_clicks(lines: DataFrame) -> DataFrame:
    """Parse log lines into clicks that have a ``host``, without validating timestamps."""
    return with_host(to_clicks(lines)).filter("host IS NOT NULL")


def to_dated_clicks(lines: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Parse log lines into clicks with a valid timestamp, adding ``epoch_s`` and ``day``."""
    return with_day(filter_valid_time(to_clicks(lines)), time_zone)


def to_categorized_clicks(
    lines: DataFrame, rules: RuleBook, time_zone: str = UTC
) -> DataFrame:
    """Parse log lines into dated clicks with nullable ``host`` and ``category`` columns."""
    return rules.with_category(with_host(to_dated_clicks(lines, time_zone)))


def to_visits(lines: DataFrame, rules: RuleBook, time_zone: str = UTC) -> DataFrame:
    """Parse log lines into visits: dated clicks that have a category."""
    return filter_classified(to_categorized_clicks(lines, rules, time_zone))


def check_lines(lines: DataFrame, rules: RuleBook, time_zone: str = UTC) -> DataFrame:
    """Add a ``status`` to every line: ``ok`` for a visit, otherwise the first failed check.

    ``uid`` is populated only for clicks, and ``category`` and ``day`` only for visits.
    """
    parsed = with_epoch(with_host(parse_lines(lines)))
    enriched = with_day(rules.with_category(parsed), time_zone)
    status = (
        when(~col("is_click"), "short_line")
        .when(col("host").isNull(), "bad_url")
        .when(col("category").isNull(), "unclassified")
        .when(col("ts_raw") == "", "empty_ts")
        .when(col("epoch_s").isNull(), "bad_ts")
        .otherwise(OK)
    )
    is_visit = col("status") == OK
    return enriched.withColumn("status", status).withColumns(
        {
            "uid": when(col("is_click"), col("uid")),
            "category": when(is_visit, col("category")),
            "day": when(is_visit, col("day")),
        }
    )


def dedupe_clicks(clicks: DataFrame) -> DataFrame:
    """Deduplicate on the click fields, keeping the smallest ``line_id`` and counting ``copies``."""
    return (
        clicks.groupBy(*CLICK_FIELDS)
        .agg(F.min("line_id").alias("line_id"), count("*").alias("copies"))
        .select("line_id", *CLICK_FIELDS, "copies")
    )
