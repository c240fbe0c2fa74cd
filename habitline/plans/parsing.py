"""Queries for each stage of click log parsing and filtering, plus data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from habitline.operators import clicks, quality
from habitline.operators.clicks import CLICK_FIELDS
from habitline.plans import inputs
from habitline.plans.terms import with_common_ctes


def parse_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line into fields, including lines that are not valid clicks."""
    parsed_df = clicks.parse_lines(inputs.log(spark, data_dir))
    return parsed_df.select("line_id", "n_fields", *CLICK_FIELDS, "is_click")


PARSE_CLICKS_SQL = with_common_ctes(
    "SELECT line_id, n_fields, uid, url, referrer, ts_raw, title, is_click FROM parsed"
)


def filter_well_formed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log lines with at least four fields."""
    return inputs.clicks(spark, data_dir).select("line_id", *CLICK_FIELDS)


FILTER_WELL_FORMED_SQL = with_common_ctes(
    "SELECT line_id, uid, url, referrer, ts_raw, title FROM clicks"
)


def filter_http(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks whose URL has a host."""
    return clicks.filter_http(inputs.clicks(spark, data_dir)).select(
        "line_id", "uid", "url"
    )


FILTER_HTTP_SQL = with_common_ctes(
    "SELECT line_id, uid, url FROM clicks WHERE host IS NOT NULL"
)


def with_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL host and referrer host for each click."""
    clicks_df = clicks.with_host(inputs.clicks(spark, data_dir))
    clicks_df = clicks.with_host(clicks_df, "referrer", "referrer_host")
    return clicks_df.select("line_id", "url", "host", "referrer_host")


WITH_HOST_SQL = with_common_ctes("SELECT line_id, url, host, referrer_host FROM clicks")


def filter_valid_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks with a valid timestamp, as both the raw value and epoch seconds."""
    valid_df = clicks.filter_valid_time(inputs.clicks(spark, data_dir))
    return valid_df.select("line_id", "uid", "ts_raw", "epoch_s")


FILTER_VALID_TIME_SQL = with_common_ctes(
    "SELECT line_id, uid, ts_raw, epoch_s FROM dated"
)


def with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC date for each click with a valid timestamp."""
    return inputs.read_dated_clicks(spark, data_dir).select(
        "line_id", "uid", "epoch_s", "day"
    )


WITH_DAY_SQL = with_common_ctes("SELECT line_id, uid, epoch_s, day FROM dated")


def filter_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks that match a rule, regardless of timestamp validity."""
    categorized_df = inputs.rules(spark, data_dir).with_category(
        inputs.read_clicks_with_host(spark, data_dir)
    )
    return clicks.filter_classified(categorized_df).select(
        "line_id", "uid", "host", "category"
    )


FILTER_CLASSIFIED_SQL = with_common_ctes(
    "SELECT line_id, uid, host, category FROM clicks WHERE category IS NOT NULL"
)


def dedupe_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clicks and count the occurrences of each."""
    return clicks.dedupe_clicks(inputs.clicks(spark, data_dir))


DEDUPE_CLICKS_SQL = with_common_ctes("""
    SELECT min(line_id) AS line_id, uid, url, referrer, ts_raw, title, count(*) AS copies
    FROM clicks GROUP BY uid, url, referrer, ts_raw, title
""")


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted log lines, and rejected lines by reason."""
    return quality.reject_report(
        inputs.log(spark, data_dir), inputs.rules(spark, data_dir)
    )


REJECT_REPORT_SQL = with_common_ctes(
    "SELECT status, count(*) AS lines FROM all_statuses WHERE source = 'log' GROUP BY status"
)


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per input file and flag damaged files."""
    return quality.file_quality(inputs.log(spark, data_dir))


FILE_QUALITY_REPORT_SQL = with_common_ctes("""
    SELECT p.file_path, count(*) AS lines, count(*) FILTER (NOT p.is_click) AS short_lines,
        count(*) FILTER (p.is_click AND host IS NULL) AS hostless_clicks,
        count(*) FILTER (p.is_click AND epoch_s IS NULL) AS undated_clicks,
        short_lines + undated_clicks > lines / 10 AS is_damaged
    FROM parsed p LEFT JOIN clicks USING (line_id) GROUP BY p.file_path
""")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of arrival lag in days, to show when a day's data is complete."""
    return quality.late_arrivals(inputs.log(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = with_common_ctes("""
    SELECT *, sum(clicks) OVER (ORDER BY lag_days) / sum(clicks) OVER () AS arrived_share FROM (
        SELECT (arrived_at::DATE - day)::INTEGER AS lag_days, count(*) AS clicks
        FROM dated WHERE arrived_at IS NOT NULL GROUP BY ALL
    )
""")
