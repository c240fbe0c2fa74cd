"""Clickstream queries: sessions, dwell time, category transitions and referrer chains."""

from pyspark.sql import DataFrame, SparkSession

from habitline.operators import sequences
from habitline.plans import inputs
from habitline.plans.terms import with_common_ctes


def browse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks, splitting on inactivity gaps of more than 30 minutes."""
    return sequences.sessionize_clicks(inputs.read_categorized_clicks(spark, data_dir))


BROWSE_SESSIONS_SQL = with_common_ctes("""
    WITH gaps AS (
        SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY uid ORDER BY epoch_s) AS gap FROM dated
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY uid ORDER BY epoch_s) AS session
        FROM gaps
    )
    SELECT uid, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS clicks,
        count(DISTINCT host) AS hosts, count(DISTINCT category)::INTEGER AS n_categories
    FROM numbered GROUP BY uid, session
""")


def time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of dwell time, measured as the time until the next click."""
    return sequences.compute_dwell_time_share(
        inputs.read_categorized_clicks(spark, data_dir)
    )


TIME_SHARE_SQL = with_common_ctes("""
    SELECT *, dwell_s / nullif(sum(dwell_s) OVER (), 0) AS share FROM (
        SELECT category, sum(if(gap <= 1800, gap, 0))::BIGINT AS dwell_s FROM (
            SELECT category,
                lead(epoch_s) OVER (PARTITION BY uid ORDER BY epoch_s, line_id) - epoch_s AS gap
            FROM dated
        ) WHERE category IS NOT NULL GROUP BY category
    )
""")


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category transitions between consecutive visits by the same user."""
    return sequences.count_category_transitions(inputs.visits(spark, data_dir))


CATEGORY_TRANSITIONS_SQL = with_common_ctes("""
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_category) AS share FROM (
        SELECT from_category, to_category, count(*) AS transitions FROM (
            SELECT category AS from_category, lead(category) OVER in_order AS to_category,
                lead(epoch_s) OVER in_order - epoch_s AS gap
            FROM visits WINDOW in_order AS (PARTITION BY uid ORDER BY epoch_s, line_id)
        ) WHERE gap <= 1800 GROUP BY ALL
    )
""")


def click_trail_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root click and entry host of each click's referrer chain."""
    return sequences.find_referrer_chain_roots(
        inputs.read_dated_clicks(spark, data_dir)
    )


CLICK_TRAIL_ROOTS_SQL = with_common_ctes("""
    WITH RECURSIVE parents AS (
        SELECT c.line_id, first(p.line_id ORDER BY p.epoch_s DESC, p.line_id) AS parent
        FROM dated c JOIN dated p
          ON p.uid = c.uid AND p.url = c.referrer AND c.epoch_s - p.epoch_s BETWEEN 1 AND 1800
        WHERE c.referrer <> '' GROUP BY c.line_id
    ), trails AS (
        SELECT line_id, line_id AS root_line_id, 0 AS depth, host AS entry_host
        FROM dated ANTI JOIN parents USING (line_id)
        UNION ALL
        SELECT p.line_id, root_line_id, depth + 1, entry_host
        FROM parents p JOIN trails t ON t.line_id = p.parent
    )
    SELECT * FROM trails
""")
