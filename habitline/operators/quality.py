"""Data quality reports for logs: rejected lines, damaged files and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    expr,
    lit,
)

from habitline.functions.text import TRIM_CHARS
from habitline.functions.urls import has_host
from habitline.operators.classify import RuleBook
from habitline.operators.clicks import (
    check_lines,
    parse_lines,
    to_dated_clicks,
    with_epoch,
)

# Statuses of malformed lines. Unclassified hosts and empty timestamps are not errors.
ERROR_STATUSES = ("short_line", "bad_url", "bad_ts")


def reject_report(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Count ``lines`` by ``status``. The counts sum to the input row count."""
    return check_lines(lines, rules).groupBy("status").agg(count("*").alias("lines"))


def rejected_lines(checked_lines: DataFrame) -> DataFrame:
    """Return ``(file_path, status, line)`` for ``check_lines`` errors, with the line trimmed."""
    trimmed = btrim(coalesce("line", lit("")), lit(TRIM_CHARS))
    rejected = checked_lines.filter(col("status").isin(*ERROR_STATUSES))
    return rejected.select("file_path", "status", trimmed.alias("line"))


def file_counts(lines: DataFrame) -> DataFrame:
    """Count ``lines`` and ``clicks`` per ``file_path``."""
    return (
        parse_lines(lines)
        .groupBy("file_path")
        .agg(count("*").alias("lines"), count_if("is_click").alias("clicks"))
    )


def file_quality(lines: DataFrame) -> DataFrame:
    """Count errors per file. A file is damaged if over 10% of its lines are short or undated."""
    is_click = col("is_click")
    return (
        with_epoch(parse_lines(lines))
        .groupBy("file_path")
        .agg(
            count("*").alias("lines"),
            count_if(~is_click).alias("short_lines"),
            count_if(is_click & ~has_host(col("url"))).alias("hostless_clicks"),
            count_if(is_click & col("epoch_s").isNull()).alias("undated_clicks"),
        )
        .withColumn("is_damaged", expr("10 * (short_lines + undated_clicks) > lines"))
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Count dated clicks by lag in days from click to ``arrived_at``, with the cumulative share."""
    lag_days = date_diff(col("arrived_at").cast("date"), "day")
    clicks_by_lag = (
        to_dated_clicks(lines.filter("arrived_at IS NOT NULL"))
        .groupBy(lag_days.alias("lag_days"))
        .agg(count("*").alias("clicks"))
    )
    running_total = F.sum("clicks").over(Window.orderBy("lag_days"))
    return clicks_by_lag.withColumn(
        "arrived_share", running_total / F.sum("clicks").over(Window.partitionBy())
    )
