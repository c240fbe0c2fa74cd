"""Readers that load and preprocess query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from habitline.operators.classify import RuleBook
from habitline.operators.clicks import (
    check_lines,
    to_categorized_clicks,
    to_clicks,
    to_dated_clicks,
    to_hosted_clicks,
    to_visits,
)
from habitline.sources.tables import read_table


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw click log."""
    return read_table(spark, data_dir, "click_log_lines")


def increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental batch that follows the click log."""
    return read_table(spark, data_dir, "click_log_increment")


def rules(spark: SparkSession, data_dir: str) -> RuleBook:
    """Load the active host classification rules."""
    return RuleBook.from_lines(read_table(spark, data_dir, "host_rule_lines"))


def draft_rules(spark: SparkSession, data_dir: str) -> RuleBook:
    """Load the proposed next version of the host classification rules."""
    return RuleBook.from_lines(read_table(spark, data_dir, "draft_rule_lines"))


def read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all log rows with their validation status under the active rules."""
    return check_lines(log(spark, data_dir), rules(spark, data_dir))


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log and parse it into clicks."""
    return to_clicks(log(spark, data_dir))


def read_clicks_with_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clicks that have a host."""
    return to_hosted_clicks(log(spark, data_dir))


def read_dated_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clicks that have a date."""
    return to_dated_clicks(log(spark, data_dir))


def read_categorized_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dated clicks, enriched with host and category where available."""
    return to_categorized_clicks(log(spark, data_dir), rules(spark, data_dir))


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log and derive visits using the active rules."""
    return to_visits(log(spark, data_dir), rules(spark, data_dir))
