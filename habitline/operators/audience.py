"""Compute the habitual audience, its share of all users, and its sensitivity to settings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    lit,
    try_divide,
    when,
)

from habitline.functions.shares import value_in_row
from habitline.functions.times import calendar_day
from habitline.functions.urls import tolerant_host
from habitline.operators.activity import (
    MIN_DAYS,
    USER_CATEGORY,
    active_days,
    count_by_category,
    habitual_users,
    is_member,
)
from habitline.operators.classify import RuleBook
from habitline.operators.clicks import check_lines, with_host
from habitline.operators.shaping import explode_variants, with_column_evaluated_once

# Report key for users who visited any category.
ALL_CATEGORIES = "ALL"


def habitual_audience(visits: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return ``(category, users)`` for each category with at least one member."""
    return count_by_category(habitual_users(active_days(visits), min_days))


def audience_with_total(
    df: DataFrame, min_days: int = MIN_DAYS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count members per category and total users (under a null category) in a single pass.

    ``df`` has ``uid``, ``category`` and ``day``. Rows with a null in any of them do not count towards
    membership, but a non-null uid still counts as a user. The null-category row also holds the
    input row count in ``clicks``.
    """
    return (
        _members_and_users(df, min_days, group_cols)
        .groupBy(*group_cols, "category")
        .agg(count("uid").alias("users"), F.sum("clicks").alias("clicks"))
    )


def audience_share(df: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute each audience's share of all users. Input is as for :func:`audience_with_total`."""
    return (
        audience_with_total(df, min_days)
        .withColumn("total_users", value_in_row("users", col("category").isNull()))
        .filter("category IS NOT NULL")
        .selectExpr("category", "users", "total_users", "users / total_users AS share")
    )


def audience_share_excluding(
    df: DataFrame, excluded_users: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute audience size and share with and without the distinct uids in ``excluded_users``.

    Excluded uids tend to be hot keys, so the join runs after each is aggregated to a few rows.
    """
    counts = (
        _members_and_users(df, min_days)
        .join(excluded_users.selectExpr("uid", "true AS is_excluded"), "uid", "left")
        .groupBy("category")
        .agg(
            count("uid").alias("users"),
            (count("uid") - count("is_excluded")).alias("kept_users"),
        )
    )
    is_total = col("category").isNull()
    shares = {
        "share": try_divide("users", value_in_row("users", is_total)),
        "kept_share": try_divide("kept_users", value_in_row("kept_users", is_total)),
    }
    return counts.withColumns(shares).filter(~is_total)


def classified_users(visits: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return the habitual audience plus an ``ALL`` row counting users with any visit, even if 0."""
    counts = audience_with_total(visits, min_days).select("category", "users")
    zero_total = visits.sparkSession.sql("VALUES (CAST(NULL AS STRING), 0L)")
    return (
        counts.union(zero_total)
        .groupBy(coalesce("category", lit(ALL_CATEGORIES)).alias("category"))
        .agg(F.sum("users").alias("users"))
    )


def union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the logs, keeping duplicates and tagging each line with its log's name as ``source``."""
    tagged_logs = [
        lines.select(lit(name).alias("source"), "line") for name, lines in logs.items()
    ]
    return reduce(DataFrame.unionByName, tagged_logs)


def compare_logs(
    logs: Mapping[str, DataFrame], rules: RuleBook, whole: str, min_days: int = MIN_DAYS
) -> DataFrame:
    """Count lines, users and memberships for each log and for their union, labeled ``whole``."""
    checked_lines = check_lines(union_logs(logs), rules)
    variants = [{"source": col("source")}, {"source": lit(whole)}]
    counts = audience_with_total(
        explode_variants(checked_lines, ["uid", "category", "day"], variants),
        min_days,
        ["source"],
    )
    all_sources = checked_lines.sparkSession.range(0, 1, 1, 1).select(
        explode(lit([*logs, whole])).alias("source")
    )
    is_total = col("category").isNull()
    return (
        counts.unionByName(all_sources, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum(when(is_total, col("clicks"))).alias("lines"),
            F.sum(when(is_total, col("users"))).alias("users"),
            F.sum(when(~is_total, col("users"))).alias("memberships"),
        )
        .fillna(0)
    )


def audience_by_time_zone(
    visits: DataFrame, time_zones: Sequence[str], min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute the habitual audience using each time zone's calendar days."""
    variants = [
        {"time_zone": lit(zone), "day": calendar_day(col("epoch_s"), zone)}
        for zone in time_zones
    ]
    return (
        active_days(
            explode_variants(visits, USER_CATEGORY, variants),
            ["time_zone", *USER_CATEGORY],
        )
        .filter(is_member(min_days))
        .groupBy("time_zone", "category")
        .agg(count("*").alias("users"))
    )


def threshold_curve(visits: DataFrame) -> DataFrame:
    """Compute each category's audience and share of visitors at every threshold some user meets."""
    histogram = active_days(visits).groupBy("category", "active_days").count()
    desc_window = Window.partitionBy("category").orderBy(desc("active_days"))
    threshold_ranges = histogram.select(
        "category",
        F.sum("count").over(desc_window).alias("users"),
        F.sum("count").over(Window.partitionBy("category")).alias("visitors"),
        (lead("active_days", default=0).over(desc_window) + 1)
        .cast("int")
        .alias("lowest"),
        col("active_days").cast("int").alias("highest"),
    )
    return threshold_ranges.selectExpr(
        "category",
        "explode(sequence(lowest, highest)) AS min_days",
        "users",
        "users / visitors AS share",
    )


def audience_by_host(
    clicks: DataFrame, rules: RuleBook, min_days: int = MIN_DAYS
) -> DataFrame:
    """Count ``visitors`` and habitual ``users`` per host with habitual users, from dated clicks."""
    hosts = (
        active_days(with_host(clicks).filter("host IS NOT NULL"), ["uid", "host"])
        .groupBy("host")
        .agg(count("*").alias("visitors"), count_if(is_member(min_days)).alias("users"))
        .filter("users > 0")
    )
    return rules.with_category(hosts).select("host", "category", "visitors", "users")


def membership_changes(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two membership lists, given together as ``(*keys, uid, is_after)``."""
    membership_flags = members.groupBy(*keys, "uid").agg(
        bool_or(~col("is_after")).alias("before"), bool_or("is_after").alias("after")
    )
    before, after = col("before"), col("after")
    return membership_flags.groupBy(*keys).agg(
        count_if(before).alias("users_before"),
        count_if(after).alias("users_after"),
        count_if(after & ~before).alias("gained"),
        count_if(before & ~after).alias("lost"),
    )


def rule_change_impact(
    clicks: DataFrame,
    current_rules: RuleBook,
    draft_rules: RuleBook,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Count members each category would gain and lose under ``draft_rules``, from dated clicks."""
    clicks = current_rules.with_category(with_host(clicks), name="before")
    clicks = draft_rules.with_category(clicks, name="after")
    return membership_changes(_members_before_and_after(clicks, min_days), ["category"])


def https_aware_audience(
    clicks: DataFrame, rules: RuleBook, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compare the audience under strict and tolerant URL parsing, from dated clicks."""
    clicks = with_column_evaluated_once(
        with_host(clicks), "tolerant_host", tolerant_host(col("url"))
    )
    clicks = rules.with_category(clicks, "host", "before")
    clicks = rules.with_category(clicks, "tolerant_host", "after")
    return (
        _members_before_and_after(clicks, min_days)
        .groupBy("category")
        .agg(
            count_if(~col("is_after")).alias("strict_users"),
            count_if("is_after").alias("tolerant_users"),
        )
    )


def _members_and_users(
    df: DataFrame, min_days: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per membership, plus one null-category row per uid, including the null uid."""
    detail = {"is_total": lit(False), "category": col("category"), "day": col("day")}
    total = {"is_total": lit(True), "category": lit(None), "day": lit(None)}
    exploded = explode_variants(df, [*group_cols, "uid"], [detail, total]).filter(
        "is_total OR category IS NOT NULL"
    )
    return active_days(exploded, [*group_cols, *USER_CATEGORY]).filter(
        col("category").isNull() | (is_member(min_days) & col("uid").isNotNull())
    )


def _members_before_and_after(clicks: DataFrame, min_days: int) -> DataFrame:
    """Return memberships for category columns ``before`` and ``after``, flagged by ``is_after``."""
    variants = [
        {"is_after": lit(False), "category": col("before")},
        {"is_after": lit(True), "category": col("after")},
    ]
    visits = explode_variants(clicks, ["uid", "day"], variants).filter(
        "category IS NOT NULL"
    )
    return active_days(visits, [*USER_CATEGORY, "is_after"]).filter(is_member(min_days))
