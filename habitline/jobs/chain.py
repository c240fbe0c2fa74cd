"""Resumable pipeline of the membership, user total and merged summary stages."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from habitline.functions.times import UTC
from habitline.jobs.text_reports import write_members, write_merged_summary
from habitline.operators.activity import MIN_DAYS, count_users
from habitline.operators.classify import RuleBook
from habitline.operators.clicks import to_clicks, to_visits
from habitline.sources import files
from habitline.sources.reports import read_report_lines, write_report


class ChainOutputDirs(NamedTuple):
    """Output directories of the three stages."""

    members: str
    total: str
    summary: str


def run_chain(
    lines: DataFrame,
    rules: RuleBook,
    work_dir: str,
    num_files: int,
    min_days: int = MIN_DAYS,
    time_zone: str = UTC,
) -> ChainOutputDirs:
    """Run the stages not yet completed in ``work_dir``. Use a new directory for different input.

    The user total is written as a bare integer because the summary stage would count a line
    prefixed with a key as one member.
    """
    spark = lines.sparkSession
    members_dir = _run_or_resume_stage(
        spark,
        f"{work_dir}/members",
        lambda path: write_members(
            to_visits(lines, rules, time_zone), path, num_files, min_days
        ),
    )
    total_dir = _run_or_resume_stage(
        spark,
        f"{work_dir}/total",
        lambda path: write_report(count_users(to_clicks(lines)), path),
    )
    summary_dir = _run_or_resume_stage(
        spark,
        f"{work_dir}/summary",
        lambda path: write_merged_summary(
            read_report_lines(spark, members_dir, total_dir), path, 1
        ),
    )
    return ChainOutputDirs(members_dir, total_dir, summary_dir)


def _run_or_resume_stage(
    spark: SparkSession, stage_dir: str, write_output: Callable[[str], object]
) -> str:
    """Run a stage unless it has already completed, and return its output directory.

    Each attempt writes to its own directory, and a marker file records the successful one. Partial
    output from interrupted attempts is never read, so no bulk delete or rename is needed.
    """
    marker_path = f"{stage_dir}/_FINISHED"
    if not files.exists(spark, marker_path):
        attempt_name = f"attempt-{uuid.uuid4().hex}"
        write_output(f"{stage_dir}/{attempt_name}")
        files.publish_note(spark, marker_path, attempt_name)
    return f"{stage_dir}/{files.read_metadata_file(spark, marker_path)}"
