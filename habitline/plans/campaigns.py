"""Search terms and media plans for each category's audience."""

from pyspark.sql import DataFrame, SparkSession

from habitline.operators import campaigns
from habitline.operators.clicks import with_day, with_epoch
from habitline.plans import inputs


def category_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the search terms in referrer URLs by destination category."""
    return campaigns.aggregate_search_terms(inputs.visits(spark, data_dir))


def audience_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten hosts per category by incremental reach among habitual users."""
    clicks = with_day(with_epoch(inputs.read_clicks_with_host(spark, data_dir)))
    return campaigns.build_reach_plan(
        inputs.rules(spark, data_dir).with_category(clicks)
    )
