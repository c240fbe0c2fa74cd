"""Audience growth, retention and churn over time.

Visits are deduplicated to days or weeks before any window function, so partition size is bounded
by the date range rather than by a user's click volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from habitline.functions.shares import value_in_row
from habitline.functions.times import week_start
from habitline.operators.activity import MIN_DAYS, USER_CATEGORY, is_member
from habitline.operators.audience import membership_changes
from habitline.operators.shaping import explode_variants


def rolling_audience(
    visits: DataFrame, window_days: int = 28, min_days: int = MIN_DAYS
) -> DataFrame:
    """Count ``visitors`` and habitual ``users`` in the rolling window ending on each date.

    Each visit day starts an interval that lasts until the user's next visit day, or until the
    qualifying days leave the window. Intervals emit +1 at the start and -1 at the end, and a
    running sum gives the counts, so the cost does not grow with the window length.
    """
    history_window = _visit_history_window()
    day = col("day")
    first_qualifying_day = lag("day", min_days - 1).over(history_window)
    member_until = greatest(day, date_add(first_qualifying_day, window_days))
    next_day = lead("day").over(history_window)
    intervals = _distinct_visit_days(visits).select(
        "category",
        "day",
        least(date_add(day, window_days), next_day).alias("visitor_until"),
        least(member_until, next_day).alias("member_until"),
    )
    boundary_deltas = [
        {"day": day, "visitors": lit(1), "users": lit(1)},
        {"day": col("visitor_until"), "visitors": lit(-1), "users": lit(0)},
        {"day": col("member_until"), "visitors": lit(0), "users": lit(-1)},
    ]
    daily_deltas = (
        explode_variants(intervals, ["category"], boundary_deltas)
        .groupBy("category", "day")
        .agg(F.sum("visitors").alias("visitors"), F.sum("users").alias("users"))
    )
    category_window = Window.partitionBy("category").orderBy("day")
    running_totals = daily_deltas.select(
        "category",
        "day",
        date_sub(lead("day").over(category_window), 1).alias("last_day"),
        F.sum("visitors").over(category_window).alias("visitors"),
        F.sum("users").over(category_window).alias("users"),
    )
    return running_totals.filter("visitors > 0").select(
        "category",
        explode(sequence("day", "last_day")).alias("end_day"),
        "visitors",
        "users",
    )


def audience_growth(visits: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Count the ``new_members`` who reach ``min_days`` each day, and cumulative ``members``."""
    new_members = (
        _distinct_visit_days(visits)
        .withColumn("nth_day", row_number().over(_visit_history_window()))
        .filter(col("nth_day") == min_days)
        .groupBy("category", "day")
        .agg(count("*").alias("new_members"))
    )
    category_window = Window.partitionBy("category").orderBy("day")
    return new_members.withColumn("members", F.sum("new_members").over(category_window))


def weekly_churn(visits: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Count each week's habitual users, and those retained, gained and lost week over week."""
    active_day_count = expr("bit_count(bit_or(shiftleft(1, weekday(day))))")
    members = (
        visits.groupBy(*USER_CATEGORY, week_start(col("day")).alias("week"))
        .agg(active_day_count.alias("active_days"))
        .filter(is_member(min_days))
    )
    periods = [
        {"week_start": col("week"), "is_after": lit(True)},
        {"week_start": date_add("week", 7), "is_after": lit(False)},
    ]
    changes = membership_changes(
        explode_variants(members, USER_CATEGORY, periods), ["category", "week_start"]
    )
    return changes.selectExpr(
        "category",
        "week_start",
        "users_after AS members",
        "users_after - gained AS kept",
        "gained",
        "lost",
    )


def cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute weekly retention per category, with cohorts defined by the week of first visit."""
    active_weeks = visits.select(
        *USER_CATEGORY, week_start(col("day")).alias("week")
    ).distinct()
    weeks_later = (date_diff("week", "cohort_week") / 7).cast("int")
    cohort_users = value_in_row(
        "users", col("weeks_later") == 0, "category", "cohort_week"
    )
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*USER_CATEGORY))
        )
        .groupBy("category", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", col("users") / col("cohort_users"))
    )


def visit_streaks(visits: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return each member's longest daily streak (the earliest on ties) and longest gap."""
    history_window = _visit_history_window()
    gap_days = date_diff("day", lag("day").over(history_window)) - 1
    streak_start = when(col("pause").isNull() | (col("pause") > 0), col("day"))
    streaks = (
        _distinct_visit_days(visits)
        .withColumn("pause", gap_days)
        .withColumn("start", F.max(streak_start).over(history_window))
        .withColumn("length", date_diff("day", "start") + 1)
    )
    return (
        streaks.groupBy("category", "uid")
        .agg(
            count("*").alias("active_days"),
            F.max("length").alias("longest_streak"),
            min_by("start", struct(-col("length"), "start")).alias("streak_start"),
            coalesce(F.max("pause"), lit(0)).alias("longest_pause"),
        )
        .filter(is_member(min_days))
        .drop("active_days")
    )


def _distinct_visit_days(visits: DataFrame) -> DataFrame:
    return visits.select(*USER_CATEGORY, "day").distinct()


def _visit_history_window() -> WindowSpec:
    return Window.partitionBy(*USER_CATEGORY).orderBy("day")
