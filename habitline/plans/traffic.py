"""Click and user metrics by category, time, host and traffic source."""

from pyspark.sql import DataFrame, SparkSession

from habitline.jobs import extracts
from habitline.operators import traffic
from habitline.operators.clicks import to_visits
from habitline.plans import inputs
from habitline.plans.terms import with_common_ctes
from habitline.sources.scratch import make_scratch_path


def click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of all visits."""
    return traffic.click_share(inputs.visits(spark, data_dir))


CLICK_SHARE_SQL = with_common_ctes("""
    SELECT category, count(*) AS clicks, count(*) / (SELECT count(*) FROM visits) AS share
    FROM visits GROUP BY category
""")


def click_share_without_heavy_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the IDs of heavy users and compute click share with and without them."""
    return extracts.click_share_without_heavy_users(
        inputs.log(spark, data_dir),
        inputs.rules(spark, data_dir),
        output_dir or make_scratch_path(spark, "heavy-users"),
    )


CLICK_SHARE_WITHOUT_HEAVY_USERS_SQL = with_common_ctes("""
    WITH counts AS (SELECT uid, count(*) AS n FROM clicks GROUP BY uid),
    flagged AS (
        SELECT uid, n > 20 * (SELECT list(n ORDER BY n)[(count(*) + 1) // 2] FROM counts) AS heavy
        FROM counts
    )
    SELECT *, clicks / sum(clicks) OVER () AS share,
        kept_clicks / nullif(sum(kept_clicks) OVER (), 0) AS kept_share
    FROM (
        SELECT category, count(*) AS clicks, count(*) FILTER (NOT heavy) AS kept_clicks
        FROM visits JOIN flagged USING (uid) GROUP BY category
    )
""")


def category_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up category clicks, exact user counts and share by day, week, month and overall, with totals."""
    return traffic.compute_reach_rollup(inputs.visits(spark, data_dir))


CATEGORY_REACH_ROLLUP_SQL = with_common_ctes("""
    SELECT *, clicks / max(clicks) OVER (PARTITION BY grain, period_start) AS share FROM (
        SELECT grain, period_start, category, count(*) AS clicks, count(DISTINCT uid) AS users
        FROM (
            SELECT uid, category, unnest(['day', 'week', 'month', 'all']) AS grain, unnest([
                day, date_trunc('week', day)::DATE, date_trunc('month', day)::DATE, NULL
            ]) AS period_start FROM visits
        ) GROUP BY grain, period_start, ROLLUP (category)
    )
""")


def category_dayparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each category's traffic by day of week and hour of day."""
    return traffic.aggregate_by_daypart(inputs.visits(spark, data_dir))


CATEGORY_DAYPARTS_SQL = with_common_ctes("""
    SELECT *, clicks / sum(clicks) OVER (PARTITION BY category) AS share FROM (
        SELECT category, isodow(day)::INTEGER AS weekday,
            hour(make_timestamp(epoch_s * 1000000))::INTEGER AS hour_of_day,
            count(*) AS clicks, count(DISTINCT uid) AS users
        FROM visits GROUP BY ALL
    )
""")


def category_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users per category and flag days above twice the trailing 7-day average."""
    return traffic.detect_traffic_spikes(inputs.visits(spark, data_dir))


CATEGORY_TRAFFIC_SPIKES_SQL = with_common_ctes("""
    WITH daily AS (SELECT category, day, count(*) AS users FROM visit_days GROUP BY ALL)
    SELECT d.category, d.day, d.users, coalesce(sum(p.users), 0) / 7 AS baseline,
        count(p.day) = 7 AND d.users > 2 * baseline AS is_spike
    FROM daily d
    LEFT JOIN daily p ON p.category = d.category AND p.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY d.category, d.day, d.users
""")


def top_hosts_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hosts in each category by user count."""
    return traffic.get_top_hosts(inputs.visits(spark, data_dir))


TOP_HOSTS_PER_CATEGORY_SQL = with_common_ctes("""
    SELECT category, (row_number() OVER (
            PARTITION BY category ORDER BY users DESC, clicks DESC, host
        ))::INTEGER AS place,
        host, users, clicks, clicks / sum(clicks) OVER (PARTITION BY category) AS click_share
    FROM (
        SELECT category, host, count(DISTINCT uid) AS users, count(*) AS clicks
        FROM visits GROUP BY ALL
    ) QUALIFY place <= 10
""")


def category_traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each category's visits by traffic source."""
    rules = inputs.rules(spark, data_dir)
    return traffic.aggregate_traffic_sources(
        to_visits(inputs.log(spark, data_dir), rules), rules
    )


CATEGORY_TRAFFIC_SOURCES_SQL = with_common_ctes("""
    SELECT *, clicks / sum(clicks) OVER (PARTITION BY category) AS share FROM (
        SELECT v.category,
            CASE WHEN referrer = '' THEN 'direct' WHEN referrer_host IS NULL THEN 'unreadable'
                 WHEN referrer_host = v.host THEN 'same_host'
                 WHEN w.category IS NULL THEN 'unclassified'
                 WHEN w.category = v.category THEN 'same_category'
                 ELSE 'other_category' END AS source,
            count(*) AS clicks, count(DISTINCT uid) AS users
        FROM visits v LEFT JOIN winners w ON w.host = v.referrer_host GROUP BY ALL
    )
""")
