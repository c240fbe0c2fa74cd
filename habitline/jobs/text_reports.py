"""Batch jobs that read text files and write reports to an output directory.

Each job scans its input once. Skipped lines are counted in the job's main aggregation, so unlike
accumulators the counts stay exact when tasks are retried. All jobs fail if the output path exists.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from habitline.functions.times import UTC
from habitline.operators.activity import (
    MIN_DAYS,
    active_days,
    habitual_users,
    is_member,
)
from habitline.operators.classify import RuleBook
from habitline.operators.clicks import OK, check_lines, parse_lines, to_visits
from habitline.operators.quality import rejected_lines
from habitline.operators.rules import find_invalid_rules
from habitline.operators.summary import merge_summary_with_error_count
from habitline.sources import files
from habitline.sources.reports import write_report
from habitline.sources.scratch import cached
from habitline.sources.text import read_rule_file, scan_logs

logger = logging.getLogger(__name__)

# The user total is written as one line with this key before the number.
TOTAL_REPORT_KEY = "1"


def load_rule_file(spark: SparkSession, path: str) -> RuleBook:
    """Load a rule file, logging a warning for each malformed line or duplicate exact host."""
    with cached(read_rule_file(spark, path)) as rule_lines:
        invalid_rules = (
            find_invalid_rules(rule_lines).coalesce(1).sortWithinPartitions("rule_no")
        )
        for rule_no, line, reason in invalid_rules.toLocalIterator():
            logger.warning("%s, line %d: %s: %r", path, rule_no, reason, line)
        return RuleBook.from_lines(rule_lines)


def run_habitual_audience(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    num_files: int,
    *,
    rule_file: str,
    min_days: int = MIN_DAYS,
    time_zone: str = UTC,
    name_contains: str | None = None,
    rejects: str | None = None,
) -> dict[str, int]:
    """Write ``category<TAB>users`` lines and return the skipped line counts by reason.

    If ``rejects`` is set, a second pass writes the trimmed invalid lines to that path as Parquet
    with the columns ``file_path``, ``status`` and ``line``.
    """
    files.require_absent(spark, output)
    lines = scan_logs(spark, inputs, name_contains)
    validated = check_lines(lines, load_rule_file(spark, rule_file), time_zone)
    if rejects:
        rejected_lines(validated).write.parquet(rejects)
    is_visit = col("status") == OK
    # Null out uid on skipped lines so they aggregate to one row per reason before the shuffle.
    validated = validated.withColumn("uid", when(is_visit, col("uid")))
    counts = (
        active_days(validated, ["status", "uid", "category"])
        .groupBy("status", "category")
        .agg(
            count_if(is_member(min_days)).alias("users"), F.sum("clicks").alias("lines")
        )
    )
    with cached(counts):
        skipped = dict(
            counts.filter(~is_visit).groupBy("status").sum("lines").collect()
        )
        write_report(
            counts.filter("users > 0").select("category", "users"), output, num_files
        )
    return _log_skipped(skipped)


def run_total_users(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    num_files: int,
    *,
    name_contains: str | None = None,
) -> dict[str, int]:
    """Write the line ``1<TAB>total_users`` and return the skipped line counts by reason."""
    files.require_absent(spark, output)
    is_click = col("is_click")
    counts = parse_lines(scan_logs(spark, inputs, name_contains)).agg(
        count_distinct(when(is_click, col("uid"))).alias("total_users"),
        count_if(~is_click).alias("short_line"),
    )
    with cached(counts):
        skipped = counts.select("short_line").first().asDict()
        write_report(
            counts.select(lit(TOTAL_REPORT_KEY).alias("key"), "total_users"),
            output,
            num_files,
        )
    return _log_skipped(skipped)


def run_merged_summary(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    num_files: int,
    *,
    name_contains: str | None = None,
) -> dict[str, int]:
    """Write the merged summary and return the count of non-integer single-field lines."""
    files.require_absent(spark, output)
    return write_merged_summary(
        scan_logs(spark, inputs, name_contains), output, num_files
    )


def write_merged_summary(
    lines: DataFrame, output: str, num_files: int
) -> dict[str, int]:
    """Like :func:`run_merged_summary`, but takes a DataFrame of lines instead of input paths."""
    counts = merge_summary_with_error_count(lines)
    with cached(counts):
        bad_totals = counts.agg(F.sum("bad_totals")).first()[0]
        summary = counts.filter("category IS NOT NULL").select("category", "users")
        write_report(summary, output, num_files)
    return _log_skipped({"not_an_integer": bad_totals or 0})


def run_habitual_users(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    num_files: int,
    *,
    rule_file: str,
    min_days: int = MIN_DAYS,
    time_zone: str = UTC,
    name_contains: str | None = None,
) -> None:
    """Read log files and write their membership list using :func:`write_members`."""
    files.require_absent(spark, output)
    lines = scan_logs(spark, inputs, name_contains)
    visits = to_visits(lines, load_rule_file(spark, rule_file), time_zone)
    write_members(visits, output, num_files, min_days)


def write_members(
    visits: DataFrame, output: str, num_files: int, min_days: int = MIN_DAYS
) -> None:
    """Write ``category<TAB>uid`` lines, partitioned by uid and sorted by uid within each file."""
    write_report(
        habitual_users(active_days(visits), min_days), output, num_files, key="uid"
    )


def _log_skipped(skipped: dict[str, int]) -> dict[str, int]:
    for reason, count in sorted(skipped.items()):
        level = logging.WARNING if count else logging.INFO
        logger.log(level, "skipped %d lines: %s", count, reason)
    return skipped
