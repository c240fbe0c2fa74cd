"""Audience segmentation, category overlap and user interest profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    size,
    sort_array,
    struct,
    when,
)

from habitline.functions.shares import value_in_row
from habitline.operators.activity import MIN_DAYS, active_days, is_member


def audience_segments(visits: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Count users by their exact set of category memberships, tab-separated in byte order."""
    return (
        _count_users_by_segment(visits, min_days)
        .select(
            array_join("categories", "\t").alias("segment"),
            size("categories").alias("n_categories"),
            "users",
        )
        .filter("n_categories > 0")
    )


def audience_overlap(visits: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute shared members, Jaccard index and lift for each category pair with a common member.

    Users are first aggregated into segments, whose sizes are summed into a category co-occurrence
    matrix bounded by the rule file. The diagonal holds the audience sizes, and a null sentinel
    prepended to every segment yields the cell with the total visitor count.
    """
    a, b = col("category_a"), col("category_b")
    cooccurrences = (
        _count_users_by_segment(visits, min_days)
        .selectExpr("users", "array_prepend(categories, CAST(NULL AS STRING)) AS axis")
        .selectExpr("users", "axis", "posexplode(axis) AS (place, category_a)")
        .selectExpr(
            "users",
            "category_a",
            "explode(slice(axis, place + 1, size(axis))) category_b",
        )
        .groupBy(a, b)
        .agg(F.sum("users").alias("shared_users"))
    )
    marginal_totals = {
        "visitors": value_in_row("shared_users", b.isNull()),
        "users_a": value_in_row("shared_users", a == b, "category_a"),
        "users_b": value_in_row("shared_users", a == b, "category_b"),
    }
    return (
        cooccurrences.withColumns(marginal_totals)
        .filter(a < b)
        .selectExpr(
            "category_a",
            "category_b",
            "users_a",
            "users_b",
            "shared_users",
            "shared_users / (users_a + users_b - shared_users) AS jaccard",
            "double(shared_users) * visitors / (double(users_a) * users_b) AS lift",
        )
    )


def build_interest_profiles(visits: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return each user's category counts and top category.

    The top category has the most active days. Ties go to the most visits, then the smallest name.
    """
    sort_key = struct(-col("active_days"), -col("clicks"), "category", "clicks")
    return (
        active_days(visits)
        .groupBy("uid")
        .agg(
            F.sum("clicks").alias("visits"),
            count("*").cast("int").alias("n_categories"),
            count_if(is_member(min_days)).cast("int").alias("n_habits"),
            F.min(sort_key).alias("top"),
        )
        .selectExpr(
            "*", "top.category AS top_category", "top.clicks / visits AS top_share"
        )
        .drop("top")
    )


def _count_users_by_segment(visits: DataFrame, min_days: int) -> DataFrame:
    """Count ``users`` per sorted ``categories`` array (empty for visitors with no memberships)."""
    memberships = sort_array(collect_list(when(is_member(min_days), col("category"))))
    users = active_days(visits).groupBy("uid").agg(memberships.alias("categories"))
    return users.groupBy("categories").agg(count("*").alias("users"))
