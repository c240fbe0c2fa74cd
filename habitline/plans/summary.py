"""Queries that merge and audit the output of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from habitline.operators import activity, summary
from habitline.plans.terms import with_common_ctes
from habitline.sources import reports
from habitline.sources.scratch import make_scratch_path
from habitline.sources.tables import read_table


def merged_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the output of previous runs into per-category member counts and an overall user total."""
    return summary.merged_summary(_read_summary_lines(spark, data_dir))


MERGED_SUMMARY_SQL = with_common_ctes("""
    SELECT coalesce(category, 'AllUIDCount') AS category, sum(coalesce(total, 1))::BIGINT AS users
    FROM summary WHERE category IS NOT NULL OR total IS NOT NULL GROUP BY 1
""")


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count membership lines from previous runs by category, including duplicates."""
    return activity.count_by_category(
        summary.member_lines(_read_summary_lines(spark, data_dir))
    )


COUNT_BY_CATEGORY_SQL = with_common_ctes(
    "SELECT category, count(*) AS users FROM summary WHERE category IS NOT NULL GROUP BY category"
)


def sum_partial_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the user totals from previous runs."""
    return summary.sum_partial_totals(_read_summary_lines(spark, data_dir))


SUM_PARTIAL_TOTALS_SQL = with_common_ctes("""
    SELECT 'AllUIDCount' AS category, sum(total)::BIGINT AS users
    FROM summary HAVING count(total) > 0
""")


def summary_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report membership lines, distinct members, user totals and dropped lines per input file."""
    return summary.audit_summary_inputs(_read_summary_lines(spark, data_dir))


SUMMARY_INPUT_AUDIT_SQL = with_common_ctes("""
    SELECT file_path, count(category) AS member_lines,
        count(DISTINCT category || chr(9) || uid) AS distinct_members,
        count(total) AS total_lines, coalesce(sum(total), 0)::BIGINT AS total_sum,
        count(*) - member_lines - total_lines AS dropped_lines
    FROM summary GROUP BY file_path
""")


def write_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_files: int = 2,
) -> DataFrame:
    """Write the merged summary to a report directory and read it back."""
    output_path = output_dir or make_scratch_path(spark, "summary")
    reports.write_report(merged_summary(spark, data_dir), output_path, num_files)
    return reports.read_report(spark, output_path, "category STRING, users BIGINT")


WRITE_REPORT_SQL = MERGED_SUMMARY_SQL


def partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate memberships from previous runs, then partition and sort by user for export."""
    members_df = summary.member_lines(_read_summary_lines(spark, data_dir)).distinct()
    return reports.partition_report(
        members_df, "uid", spark.sparkContext.defaultParallelism
    )


PARTITION_REPORT_SQL = with_common_ctes(
    "SELECT DISTINCT category, uid FROM summary WHERE category IS NOT NULL"
)


def _read_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "summary_lines")
