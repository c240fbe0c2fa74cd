"""Audience trend queries: rolling audience, growth, churn, retention and streaks."""

from pyspark.sql import DataFrame, SparkSession

from habitline.operators import loyalty
from habitline.plans import inputs
from habitline.plans.terms import with_common_ctes


def rolling_habitual_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors and habitual users per category and date over a trailing 28-day window."""
    return loyalty.rolling_audience(inputs.visits(spark, data_dir))


ROLLING_HABITUAL_AUDIENCE_SQL = with_common_ctes("""
    SELECT category, end_day, count(*) AS visitors, count(*) FILTER (days >= 3) AS users FROM (
        SELECT category, uid, day + later::INTEGER AS end_day, count(*) AS days
        FROM (SELECT *, unnest(range(28)) AS later FROM visit_days) GROUP BY ALL
    ) GROUP BY ALL
""")


def audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative habitual users per category and day."""
    return loyalty.audience_growth(inputs.visits(spark, data_dir))


AUDIENCE_GROWTH_SQL = with_common_ctes("""
    SELECT category, day, count(*) AS new_members,
        (sum(count(*)) OVER (PARTITION BY category ORDER BY day))::BIGINT AS members
    FROM (SELECT category, list(day ORDER BY day)[3] AS day FROM visit_days GROUP BY category, uid)
    WHERE day IS NOT NULL GROUP BY category, day
""")


def weekly_audience_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's retained, gained and churned habitual users week over week."""
    return loyalty.weekly_churn(inputs.visits(spark, data_dir))


WEEKLY_AUDIENCE_CHURN_SQL = with_common_ctes("""
    WITH weekly AS (
        SELECT category, uid, date_trunc('week', day)::DATE AS week_start
        FROM visit_days GROUP BY ALL HAVING count(*) >= 3
    ), previous AS (SELECT category, uid, week_start + 7 AS week_start FROM weekly)
    SELECT category, week_start, count(w.uid) AS members, count(*) FILTER (w.uid = p.uid) AS kept,
        count(*) FILTER (p.uid IS NULL) AS gained, count(*) FILTER (w.uid IS NULL) AS lost
    FROM weekly w FULL JOIN previous p USING (category, uid, week_start) GROUP BY ALL
""")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention per category, with cohorts defined by the week of first visit."""
    return loyalty.cohort_retention(inputs.visits(spark, data_dir))


COHORT_RETENTION_SQL = with_common_ctes("""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY category, cohort_week) AS cohort_users FROM (
            SELECT category, uid, date_trunc('week', min(day))::DATE AS cohort_week
            FROM visits GROUP BY category, uid
        )
    )
    SELECT *, users / cohort_users AS retention FROM (
        SELECT category, cohort_week, ((day - cohort_week) // 7)::INTEGER AS weeks_later,
            count(DISTINCT uid) AS users, cohort_users
        FROM visit_days JOIN cohorts USING (category, uid) GROUP BY ALL
    )
""")


def visit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each habitual user's longest daily streak and longest inactivity gap per category."""
    return loyalty.visit_streaks(inputs.visits(spark, data_dir))


VISIT_STREAKS_SQL = with_common_ctes("""
    WITH numbered AS (
        SELECT *, day - (row_number() OVER history)::INTEGER AS run,
            day - lag(day) OVER history - 1 AS pause
        FROM visit_days JOIN members USING (category, uid)
        WINDOW history AS (PARTITION BY category, uid ORDER BY day)
    ), runs AS (
        SELECT category, uid, count(*) AS days, min(day) AS first_day, max(pause) AS pause
        FROM numbered GROUP BY category, uid, run
    )
    SELECT category, uid, max(days)::INTEGER AS longest_streak,
        first(first_day ORDER BY days DESC, first_day) AS streak_start,
        max(pause)::INTEGER AS longest_pause
    FROM runs GROUP BY category, uid
""")
