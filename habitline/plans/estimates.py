"""Sketch-based approximate queries."""

from pyspark.sql import DataFrame, SparkSession

from habitline.jobs.extracts import write_daily_sketches
from habitline.operators import sketches
from habitline.plans import inputs
from habitline.sources.scratch import make_scratch_path


def approx_total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users using bounded memory."""
    return sketches.estimate_total_users(inputs.clicks(spark, data_dir))


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of each category's users and merge them to estimate weekly reach."""
    output_path = output_dir or make_scratch_path(spark, "daily-sketches")
    return sketches.estimate_weekly_reach(
        write_daily_sketches(inputs.visits(spark, data_dir), output_path)
    )


def approx_reach_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection user counts for each pair of categories."""
    return sketches.estimate_reach_overlap(inputs.visits(spark, data_dir))


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most clicked URLs with a frequent-items sketch instead of counting every URL."""
    return sketches.find_frequent_urls(inputs.clicks(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of visits per user in each category."""
    return sketches.estimate_activity_quantiles(inputs.visits(spark, data_dir))
