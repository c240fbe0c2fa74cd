"""Habitual audience and user count queries."""

from pyspark.sql import DataFrame, SparkSession

from habitline.jobs import extracts
from habitline.jobs.chain import run_chain
from habitline.jobs.text_reports import write_members
from habitline.operators import activity, audience, segments
from habitline.plans import inputs
from habitline.plans.terms import with_common_ctes
from habitline.sources.reports import read_report
from habitline.sources.scratch import make_scratch_path
from habitline.sources.tables import read_table

TIME_ZONES = ("UTC", "Asia/Shanghai", "America/New_York")


def habitual_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who visited each site category on at least three distinct days."""
    return audience.habitual_audience(inputs.visits(spark, data_dir))


HABITUAL_AUDIENCE_SQL = with_common_ctes("SELECT category, users FROM audience")


def count_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct users in the log."""
    return activity.count_users(inputs.clicks(spark, data_dir))


COUNT_USERS_SQL = with_common_ctes("SELECT total_users FROM user_total")


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user IDs in the log."""
    return activity.distinct_users(inputs.clicks(spark, data_dir))


DISTINCT_USERS_SQL = with_common_ctes("SELECT DISTINCT uid FROM clicks")


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct days on which each user visited each category."""
    return activity.active_days(inputs.visits(spark, data_dir)).drop("clicks")


ACTIVE_DAYS_SQL = with_common_ctes("SELECT uid, category, active_days FROM activity")


def habitual_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_files: int | None = None,
    min_days: int = activity.MIN_DAYS,
) -> DataFrame:
    """Export each category's habitual users, writing one file per core by default."""
    output_path = output_dir or make_scratch_path(spark, "members")
    if num_files is None:
        num_files = spark.sparkContext.defaultParallelism
    write_members(inputs.visits(spark, data_dir), output_path, num_files, min_days)
    return read_report(spark, output_path, "category STRING, uid STRING")


HABITUAL_USERS_SQL = with_common_ctes("SELECT category, uid FROM members")


def audience_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's habitual users as a share of all users."""
    return audience.audience_share(inputs.read_validated_lines(spark, data_dir))


AUDIENCE_SHARE_SQL = with_common_ctes("""
    SELECT category, users, (SELECT total_users FROM user_total) AS total_users,
        users / (SELECT total_users FROM user_total) AS share
    FROM audience
""")


def event_habitual_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the habitual audience size and share per event type from a typed event table."""
    events = read_table(spark, data_dir, "events")
    return audience.audience_share(
        events.selectExpr("user_id AS uid", "event_type AS category", "date(ts) AS day")
    )


EVENT_HABITUAL_AUDIENCE_SQL = """
    SELECT *, users / total_users AS share FROM (
        SELECT event_type AS category, count(*) AS users,
            (SELECT count(DISTINCT user_id) FROM events) AS total_users
        FROM (
            SELECT user_id, event_type FROM events
            WHERE user_id IS NOT NULL AND event_type IS NOT NULL
            GROUP BY ALL HAVING count(DISTINCT ts::DATE) >= 3
        ) GROUP BY event_type
    )
"""


def classified_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the habitual audience, plus an ``ALL`` row counting users who visited any category."""
    return audience.classified_users(inputs.visits(spark, data_dir))


CLASSIFIED_USERS_SQL = with_common_ctes("""
    SELECT category, sum(users)::BIGINT AS users
    FROM (SELECT * FROM audience UNION ALL SELECT 'ALL', count(DISTINCT uid) FROM visits)
    GROUP BY ALL
""")


def chained_audience_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the membership, user total and merged summary reports as a restartable pipeline."""
    report_dirs = run_chain(
        inputs.log(spark, data_dir),
        inputs.rules(spark, data_dir),
        output_dir or make_scratch_path(spark, "chain"),
        spark.sparkContext.defaultParallelism,
    )
    return read_report(spark, report_dirs.summary, "category STRING, users BIGINT")


CHAINED_AUDIENCE_SUMMARY_SQL = with_common_ctes(r"""
    WITH handed_on AS (
        SELECT string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) f
        FROM (
            SELECT category || chr(9) || uid AS line FROM members
            UNION ALL SELECT total_users::VARCHAR FROM user_total
        )
    )
    SELECT if(len(f) = 2, f[1], 'AllUIDCount') AS category,
        sum(if(len(f) = 2, 1, TRY_CAST(f[1] AS BIGINT)))::BIGINT AS users
    FROM handed_on WHERE len(f) = 2 OR regexp_full_match(f[1], '[+-]?[0-9]+') GROUP BY ALL
""")


def union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, users and memberships for the log, the incremental batch and their union."""
    logs = {
        "log": inputs.log(spark, data_dir),
        "increment": inputs.increment(spark, data_dir),
    }
    return audience.compare_logs(logs, inputs.rules(spark, data_dir), whole="both")


UNION_LOGS_SQL = with_common_ctes("""
    SELECT name AS source,
        (SELECT count(*) FROM all_lines l WHERE name IN (l.source, 'both')) AS lines,
        (SELECT count(DISTINCT uid) FROM all_clicks c WHERE name IN (c.source, 'both')) AS users,
        (SELECT count(*) FROM (
            SELECT uid, category FROM all_visits v WHERE name IN (v.source, 'both')
            GROUP BY uid, category HAVING count(DISTINCT day) >= 3
        )) AS memberships
    FROM (VALUES ('log'), ('increment'), ('both')) AS sources(name)
""")


def audience_by_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the habitual audience using UTC, Shanghai and New York day boundaries."""
    return audience.audience_by_time_zone(inputs.visits(spark, data_dir), TIME_ZONES)


AUDIENCE_BY_TIME_ZONE_SQL = with_common_ctes(f"""
    SELECT time_zone, category, count(*) AS users FROM (
        SELECT time_zone, category, uid
        FROM (SELECT *, unnest({list(TIME_ZONES)}) AS time_zone FROM visits)
        GROUP BY ALL HAVING count(DISTINCT timezone(time_zone, to_timestamp(epoch_s))::DATE) >= 3
    ) GROUP BY ALL
""")


def audience_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's audience at every active-day threshold, to help tune ``min_days``."""
    return audience.threshold_curve(inputs.visits(spark, data_dir))


AUDIENCE_THRESHOLD_CURVE_SQL = with_common_ctes("""
    SELECT category, min_days::INTEGER AS min_days, count(*) AS users,
        count(*) / max(count(*)) OVER (PARTITION BY category) AS share
    FROM (SELECT category, unnest(generate_series(1, active_days)) AS min_days FROM activity)
    GROUP BY category, min_days
""")


def habitual_audience_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the habitual audience per host, including unclassified hosts."""
    return audience.audience_by_host(
        inputs.read_dated_clicks(spark, data_dir), inputs.rules(spark, data_dir)
    )


HABITUAL_AUDIENCE_BY_HOST_SQL = with_common_ctes("""
    SELECT host, category, count(*) AS visitors, count(*) FILTER (days >= 3) AS users
    FROM (
        SELECT host, category, uid, count(DISTINCT day) AS days
        FROM dated WHERE host IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL HAVING users > 0
""")


def https_aware_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strict audience with one that also includes HTTPS and non-normalized URLs."""
    return audience.https_aware_audience(
        inputs.read_dated_clicks(spark, data_dir), inputs.rules(spark, data_dir)
    )


HTTPS_AWARE_AUDIENCE_SQL = with_common_ctes("""
    WITH tolerant AS (
        SELECT uid, day, rtrim(split_part(string_split(authority, '@')[-1], ':', 1), '.') AS host
        FROM (
            SELECT uid, day, regexp_extract(
                translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '^https?://([^/?#]*)', 1
            ) AS authority FROM dated
        )
    ), tolerant_winners AS (
        SELECT host, first(category ORDER BY is_wildcard, length(pattern) DESC, pattern) AS category
        FROM (SELECT DISTINCT host FROM tolerant WHERE host <> '')
        JOIN rules ON if(is_wildcard, contains(host, pattern), host = pattern) GROUP BY host
    ), tolerant_audience AS (
        SELECT category, count(*) AS users FROM (
            SELECT category, uid FROM tolerant JOIN tolerant_winners USING (host)
            GROUP BY ALL HAVING count(DISTINCT day) >= 3
        ) GROUP BY ALL
    )
    SELECT category, coalesce(s.users, 0) AS strict_users, coalesce(t.users, 0) AS tolerant_users
    FROM audience s FULL JOIN tolerant_audience t USING (category)
""")


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute habitual audience overlap, Jaccard similarity and lift for pairs of categories."""
    return segments.audience_overlap(inputs.visits(spark, data_dir))


AUDIENCE_OVERLAP_SQL = with_common_ctes("""
    SELECT category_a, category_b, a.users AS users_a, b.users AS users_b, shared_users,
        shared_users / (a.users + b.users - shared_users) AS jaccard,
        shared_users * (SELECT count(DISTINCT uid) FROM visits) / (a.users * b.users) AS lift
    FROM (
        SELECT x.category AS category_a, y.category AS category_b, count(*) AS shared_users
        FROM members x JOIN members y ON x.uid = y.uid AND x.category < y.category GROUP BY ALL
    )
    JOIN audience a ON a.category = category_a JOIN audience b ON b.category = category_b
""")


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count habitual users by the exact set of categories they belong to."""
    return segments.audience_segments(inputs.visits(spark, data_dir))


AUDIENCE_SEGMENTS_SQL = with_common_ctes("""
    SELECT segment, n_categories, count(*) AS users FROM (
        SELECT string_agg(category, chr(9) ORDER BY category) AS segment,
            count(*)::INTEGER AS n_categories
        FROM members GROUP BY uid
    ) GROUP BY ALL
""")


def user_interest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile per user with their top category and the number of categories visited."""
    return segments.build_interest_profiles(inputs.visits(spark, data_dir))


USER_INTEREST_PROFILE_SQL = with_common_ctes("""
    SELECT uid, sum(n_visits)::BIGINT AS visits, count(*)::INTEGER AS n_categories,
        (count(*) FILTER (active_days >= 3))::INTEGER AS n_habits,
        first(category ORDER BY active_days DESC, n_visits DESC, category) AS top_category,
        first(n_visits ORDER BY active_days DESC, n_visits DESC) / sum(n_visits) AS top_share
    FROM activity GROUP BY uid
""")


def user_panel_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 25% sample of users and extrapolate the habitual audience from it."""
    output_path = output_dir or make_scratch_path(spark, "panel")
    panel = extracts.write_panel(inputs.log(spark, data_dir), output_path)
    return extracts.estimate_panel_audience(panel, inputs.rules(spark, data_dir))


USER_PANEL_AUDIENCE_SQL = with_common_ctes("""
    WITH panel AS (SELECT DISTINCT uid FROM clicks WHERE md5(uid)[1] IN ('0', '1', '2', '3'))
    SELECT *, 4 * panel_members AS projected_users, panel_members / panel_users AS share FROM (
        SELECT category, count(*) AS panel_members, (SELECT count(*) FROM panel) AS panel_users
        FROM members JOIN panel USING (uid) GROUP BY category
    )
""")
