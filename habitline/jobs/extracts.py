"""Jobs that write a compact extract of the log and compute results from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from habitline.functions.text import in_quarter_sample
from habitline.operators.activity import MIN_DAYS
from habitline.operators.audience import audience_share
from habitline.operators.classify import RuleBook
from habitline.operators.clicks import (
    check_lines,
    filter_classified,
    filter_well_formed,
    to_clicks,
)
from habitline.operators.sketches import build_daily_reach_sketches
from habitline.operators.traffic import compute_click_share_excluding_users, heavy_users
from habitline.sources.scratch import materialize
from habitline.sources.tables import write_and_reload

USERS_PER_PANELIST = 4


def write_panel(lines: DataFrame, output_path: str) -> DataFrame:
    """Write all log rows, unchanged, for a deterministic 25% sample of users."""
    sampled_clicks = to_clicks(lines).filter(in_quarter_sample(col("uid")))
    return write_and_reload(sampled_clicks.select(lines.columns), output_path)


def estimate_panel_audience(
    panel: DataFrame, rules: RuleBook, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute the habitual audience of a stored panel and extrapolate it to all users."""
    return audience_share(check_lines(panel, rules), min_days).select(
        "category",
        col("users").alias("panel_members"),
        col("total_users").alias("panel_users"),
        (col("users") * USERS_PER_PANELIST).alias("projected_users"),
        "share",
    )


def write_daily_sketches(visits: DataFrame, output_path: str) -> DataFrame:
    """Write a distinct-user sketch per category and day."""
    return write_and_reload(build_daily_reach_sketches(visits), output_path)


def click_share_without_heavy_users(
    lines: DataFrame, rules: RuleBook, output_path: str
) -> DataFrame:
    """Write the heavy users as ``(uid, clicks)`` and compare click shares with and without them."""
    clicks = filter_well_formed(check_lines(lines, rules))
    counts = materialize(
        clicks.groupBy("uid", "category").agg(count("*").alias("clicks"))
    )
    user_clicks = counts.groupBy("uid").agg(F.sum("clicks").alias("clicks"))
    excluded_users = write_and_reload(heavy_users(user_clicks), output_path)
    return compute_click_share_excluding_users(
        filter_classified(counts), excluded_users
    )
