"""Exact distinct counts of days and users, the basis of all audience metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, count_distinct, expr

# Minimum number of distinct visit days for a user to be a member of a category.
MIN_DAYS = 3

USER_CATEGORY = ("uid", "category")


def build_day_masks(
    visits: DataFrame, keys: Sequence[str] = USER_CATEGORY
) -> DataFrame:
    """Build a ``day_mask`` bitmap of active days and count ``clicks`` per key and 64-day ``block``.

    Masks merge by bitwise OR, so partial aggregation reduces each task's clicks to a row or two per
    key before the shuffle, however active a user is.
    """
    block = expr("shiftright(unix_date(day), 6)").alias("block")
    return visits.groupBy(*keys, block).agg(
        expr("bit_or(shiftleft(1L, unix_date(day) & 63))").alias("day_mask"),
        count("*").alias("clicks"),
    )


def count_active_days() -> Column:
    """Return the ``active_days`` aggregate expression over rows of :func:`build_day_masks`."""
    return F.sum(bit_count("day_mask")).alias("active_days")


def active_days(visits: DataFrame, keys: Sequence[str] = USER_CATEGORY) -> DataFrame:
    """Count distinct days (``active_days``) and ``clicks`` per key."""
    masks = build_day_masks(visits, keys)
    return masks.groupBy(*keys).agg(
        count_active_days(), F.sum("clicks").alias("clicks")
    )


def is_member(min_days: int = MIN_DAYS) -> Column:
    """Return a predicate for rows of :func:`active_days` that meet the ``min_days`` threshold."""
    if min_days < 1:
        raise ValueError(f"the day threshold must be at least 1, not {min_days}")
    return col("active_days") >= min_days


def habitual_users(activity: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return the ``(category, uid)`` memberships from the output of :func:`active_days`."""
    return activity.filter(is_member(min_days)).select("category", "uid")


def count_by_category(members: DataFrame) -> DataFrame:
    """Count membership rows per category, as ``users``."""
    return members.groupBy("category").agg(count("*").alias("users"))


def distinct_users(clicks: DataFrame) -> DataFrame:
    """Return the distinct ``uid`` values."""
    return clicks.select("uid").distinct()


def count_users(clicks: DataFrame) -> DataFrame:
    """Return one row with ``total_users``, the exact distinct uid count (0 if there are none)."""
    return clicks.agg(count_distinct("uid").alias("total_users"))


def compute_reach(clicks: DataFrame, *keys: str | Column) -> DataFrame:
    """Count ``clicks`` and distinct ``users`` per key.

    Spark shuffles this by key and user together, so a hot key is spread across all tasks.
    """
    return clicks.groupBy(*keys).agg(
        count("*").alias("clicks"), count_distinct("uid").alias("users")
    )
