"""Click and user aggregations by category, time, host and traffic source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    row_number,
    trunc,
    unix_date,
    when,
)

from habitline.functions.shares import share_of_sum, value_in_row
from habitline.functions.times import HOUR_S, period_index, week_start
from habitline.operators.activity import compute_reach
from habitline.operators.classify import RuleBook
from habitline.operators.clicks import with_host
from habitline.operators.shaping import explode_variants


def click_share(visits: DataFrame) -> DataFrame:
    """Return each category's ``clicks`` and its ``share`` of all visits."""
    counts = visits.groupBy("category").agg(count("*").alias("clicks"))
    return counts.withColumn("share", share_of_sum("clicks"))


def compute_reach_rollup(visits: DataFrame) -> DataFrame:
    """Roll up clicks, exact distinct users and click share by day, week, month and overall.

    A null category marks the total row. Visits are pre-aggregated per user, category and day
    before being exploded into the eight grouping sets.
    """
    period_starts = {
        "day": col("day"),
        "week": week_start(col("day")),
        "month": trunc("day", "month"),
        "all": lit(None),
    }
    grouping_sets = [
        {"grain": lit(grain), "period_start": start, "category": category}
        for grain, start in period_starts.items()
        for category in (col("category"), lit(None))
    ]
    daily_user_counts = visits.groupBy("uid", "category", "day").count()
    total_clicks = value_in_row(
        "clicks", col("category").isNull(), "grain", "period_start"
    )
    return (
        explode_variants(daily_user_counts, ["uid", "count"], grouping_sets)
        .groupBy("grain", "period_start", "category")
        .agg(F.sum("count").alias("clicks"), count_distinct("uid").alias("users"))
        .withColumn("share", col("clicks") / total_clicks)
    )


def aggregate_by_daypart(visits: DataFrame) -> DataFrame:
    """Count clicks and users by UTC weekday (Monday = 1) and hour, with shares per category."""
    weekday = F.weekday("day") + 1
    hour = pmod(period_index(col("epoch_s"), HOUR_S), 24).cast("int")
    counts = compute_reach(
        visits, "category", weekday.alias("weekday"), hour.alias("hour_of_day")
    )
    return counts.withColumn("share", share_of_sum("clicks", "category"))


def detect_traffic_spikes(
    visits: DataFrame, baseline_days: int = 7, factor: float = 2
) -> DataFrame:
    """Compare each category's daily users with the mean of the preceding ``baseline_days``.

    A day is a spike if it exceeds ``factor`` times that mean and every baseline day had traffic.
    """
    baseline_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_sum = coalesce(F.sum("users").over(baseline_window), lit(0))
    has_full_history = count("*").over(baseline_window) == baseline_days
    exceeds_threshold = col("users") * baseline_days > baseline_sum * factor
    return compute_reach(visits, "category", "day").select(
        "category",
        "day",
        "users",
        (baseline_sum / baseline_days).alias("baseline"),
        (has_full_history & exceeds_threshold).alias("is_spike"),
    )


def get_top_hosts(visits: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's ``top_n`` hosts by user count, with their share of its clicks.

    The category total is ranked as an extra row that always sorts first. Each task can then keep
    only its top rows, and no single task needs all of a category's hosts to compute the total.
    """
    with_totals = (
        compute_reach(visits, "category", "host")
        .groupingSets([["category", "host"], ["category"]], "category", "host")
        .agg(F.sum("users").alias("users"), F.sum("clicks").alias("clicks"))
    )
    is_total = col("host").isNull()
    rank_window = Window.partitionBy("category").orderBy(
        is_total.desc(), desc("users"), desc("clicks"), "host"
    )
    return (
        with_totals.withColumn("row", row_number().over(rank_window))
        .filter(col("row") <= top_n + 1)
        .withColumn(
            "click_share", col("clicks") / value_in_row("clicks", is_total, "category")
        )
        .filter(~is_total)
        .selectExpr(
            "category", "row - 1 AS place", "host", "users", "clicks", "click_share"
        )
    )


def aggregate_traffic_sources(visits: DataFrame, rules: RuleBook) -> DataFrame:
    """Aggregate each category's visits by referrer type."""
    visits = with_host(visits, "referrer", "referrer_host")
    visits = rules.with_category(visits, "referrer_host", "referrer_category")
    source = (
        when(col("referrer") == "", "direct")
        .when(col("referrer_host").isNull(), "unreadable")
        .when(col("referrer_host") == col("host"), "same_host")
        .when(col("referrer_category").isNull(), "unclassified")
        .when(col("referrer_category") == col("category"), "same_category")
        .otherwise("other_category")
    )
    counts = compute_reach(visits, "category", source.alias("source"))
    return counts.withColumn("share", share_of_sum("clicks", "category"))


def heavy_users(user_clicks: DataFrame, factor: float = 20) -> DataFrame:
    """Return the ``(uid, clicks)`` rows above ``factor`` times the exact lower median click count.

    The median is computed from a histogram: N clicks yield at most ``sqrt(2N)`` distinct counts.
    """
    histogram = user_clicks.groupBy("clicks").count()
    cumulative = histogram.select(
        "clicks",
        F.sum("count").over(Window.orderBy("clicks")).alias("up_to_here"),
        F.sum("count").over(Window.partitionBy()).alias("users"),
    )
    median = cumulative.filter("2 * up_to_here >= users").agg(F.min("clicks"))
    return user_clicks.filter(col("clicks") > median.scalar() * factor)


def compute_click_share_excluding_users(
    visit_counts: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Compute click shares from ``(uid, category, clicks)``, with and without ``excluded`` uids."""
    flagged = visit_counts.join(
        excluded.selectExpr("uid", "true AS is_excluded"), "uid", "left"
    )
    included_clicks = when(col("is_excluded"), 0).otherwise(col("clicks"))
    return (
        flagged.groupBy("category")
        .agg(
            F.sum("clicks").alias("clicks"), F.sum(included_clicks).alias("kept_clicks")
        )
        .withColumns(
            {"share": share_of_sum("clicks"), "kept_share": share_of_sum("kept_clicks")}
        )
    )
