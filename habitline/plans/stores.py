"""Initial loads, incremental updates and maintenance for tables built from the click log."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, md5

from habitline.jobs.click_store import ClickStore
from habitline.jobs.erasure import UserStores
from habitline.jobs.incremental import ActivityStore, UserRegistry
from habitline.operators.clicks import to_clicks, to_visits
from habitline.plans import inputs
from habitline.plans.terms import with_common_ctes
from habitline.sources.scratch import make_scratch_path
from habitline.sources.upkeep import TARGET_FILE_BYTES, count_files_per_day

logger = logging.getLogger(__name__)


def ingest_click_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest typed, classified clicks into a day-partitioned table, quarantining invalid lines."""
    store = ClickStore(spark, output_dir or make_scratch_path(spark, "clicks"))
    store.ingest(
        inputs.log(spark, data_dir), inputs.rules(spark, data_dir), origin="log"
    )
    return store.clicks.read().drop("origin")


INGEST_CLICK_TABLE_SQL = with_common_ctes(
    "SELECT line_id, uid, url, referrer, title, epoch_s, day, host, category FROM dated"
)


def upsert_click_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the click table, then upsert the increment's new, duplicate and corrected lines."""
    rules = inputs.rules(spark, data_dir)
    store = ClickStore(spark, output_dir or make_scratch_path(spark, "clicks"))
    if not store.clicks.exists():
        store.ingest(inputs.log(spark, data_dir), rules, origin="log")
    store.upsert(inputs.increment(spark, data_dir), rules, origin="increment")
    return store.clicks.read().drop("referrer", "title", "host")


UPSERT_CLICK_TABLE_SQL = with_common_ctes("""
    SELECT DISTINCT line_id, uid, url, epoch_s, day, category, source AS origin FROM all_clicks
    WHERE epoch_s IS NOT NULL
      AND (source = 'increment' OR line_id NOT IN (SELECT line_id FROM click_log_increment))
""")


def rule_change_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the click table, backfill it using the draft rules, and return reclassified clicks."""
    store = ClickStore(spark, output_dir or make_scratch_path(spark, "clicks"))
    if not store.clicks.exists():
        store.ingest(
            inputs.log(spark, data_dir), inputs.rules(spark, data_dir), origin="log"
        )
    return store.backfill(inputs.draft_rules(spark, data_dir), edition="draft")


RULE_CHANGE_BACKFILL_SQL = with_common_ctes("""
    SELECT line_id, day, host, d.category AS old_category, w.category AS new_category
    FROM dated d LEFT JOIN draft_winners w USING (host)
    WHERE d.category IS DISTINCT FROM w.category
""")


def incremental_audience_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the activity table, merge the increment, and compare audience sizes before and after."""
    rules = inputs.rules(spark, data_dir)
    store = ActivityStore(spark, output_dir or make_scratch_path(spark, "activity"))
    if not store.table.exists():
        store.merge(to_visits(inputs.log(spark, data_dir), rules), delivery="log")
    store.merge(
        to_visits(inputs.increment(spark, data_dir), rules), delivery="increment"
    )
    return store.audience()


INCREMENTAL_AUDIENCE_MERGE_SQL = with_common_ctes("""
    SELECT category, coalesce(users, 0) AS users_before, count(*) AS users_after
    FROM (SELECT category, uid FROM all_visits GROUP BY ALL HAVING count(DISTINCT day) >= 3)
    LEFT JOIN audience USING (category) GROUP BY ALL
""")


def user_registry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load users with their first-seen and last-seen dates, then upsert from the increment."""
    registry = UserRegistry(spark, output_dir or make_scratch_path(spark, "users"))
    if not registry.table.exists():
        registry.merge(inputs.clicks(spark, data_dir), delivery="log")
    registry.merge(to_clicks(inputs.increment(spark, data_dir)), delivery="increment")
    return registry.users()


USER_REGISTRY_UPSERT_SQL = with_common_ctes("""
    SELECT uid, min(day) AS first_day, max(day) AS last_day,
        CASE WHEN bool_and(source = 'increment') THEN 'new'
             WHEN bool_and(source = 'log') THEN 'absent' ELSE 'returning' END AS state
    FROM all_clicks GROUP BY uid
""")


def compact_click_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Ingest by batch, compact small files, and return clicks with per-partition file counts."""
    store = ClickStore(spark, output_dir or make_scratch_path(spark, "clicks"))
    if not store.clicks.exists():
        store.ingest_deliveries(
            inputs.log(spark, data_dir), inputs.rules(spark, data_dir)
        )
    before = count_files_per_day(store.clicks)
    _warn_stale_folders(store.compact(target_bytes))
    file_counts = [
        (day, before[day], after)
        for day, after in count_files_per_day(store.clicks).items()
    ]
    counts_df = spark.createDataFrame(
        file_counts, "day DATE, files_before INT, files_after INT"
    )
    clicks_df = store.clicks.read().drop("origin")
    return clicks_df.join(broadcast(counts_df), "day").select(
        *clicks_df.columns, *counts_df.columns[1:]
    )


def expire_click_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 4, 1),
) -> DataFrame:
    """Load the click table, roll up expired clicks into history, and return totals across both."""
    store = ClickStore(spark, output_dir or make_scratch_path(spark, "clicks"))
    if not store.clicks.exists():
        store.ingest(
            inputs.log(spark, data_dir), inputs.rules(spark, data_dir), origin="log"
        )
    _warn_stale_folders(store.expire(cutoff))
    return store.totals()


EXPIRE_CLICK_HISTORY_SQL = with_common_ctes("""
    SELECT category, count(DISTINCT (uid, day)) FILTER (day < '2024-04-01') AS history_rows,
        count(*) FILTER (day < '2024-04-01') AS expired_clicks,
        count(*) FILTER (day >= '2024-04-01') AS kept_clicks,
        CASE WHEN category IS NOT NULL THEN coalesce(max(users), 0) END AS users
    FROM dated LEFT JOIN audience USING (category) GROUP BY category
""")


def erase_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Load the stores, erase requested users (default: a 1/16 sample), and list remaining users."""
    path = output_dir or make_scratch_path(spark, "stores")
    click_store = ClickStore(spark, f"{path}/clicks")
    activity_store = ActivityStore(spark, f"{path}/activity")
    registry = UserRegistry(spark, f"{path}/users")
    if not registry.table.exists():
        click_store.ingest(
            inputs.log(spark, data_dir), inputs.rules(spark, data_dir), origin="log"
        )
        activity_store.merge(click_store.visits(), delivery="log")
        registry.merge(inputs.clicks(spark, data_dir), delivery="log")
    if requests is None:
        requests = registry.users().filter(md5("uid").startswith("0"))
    stores = UserStores(click_store, activity_store, registry)
    logger.warning("erased rows: %s", stores.erase(requests))
    _warn_stale_folders(stores.remove_replaced())
    return stores.inventory()


ERASE_USERS_SQL = with_common_ctes("""
    SELECT store, uid, count(*) AS n_rows
    FROM (
        SELECT 'clicks' AS store, uid FROM dated
        UNION ALL SELECT 'quarantine', uid FROM parsed ANTI JOIN dated USING (line_id)
        UNION ALL SELECT 'activity', uid FROM visit_days
        UNION ALL SELECT DISTINCT 'users', uid FROM clicks
    )
    WHERE uid NOT IN (SELECT uid FROM clicks WHERE md5(uid) LIKE '0%') GROUP BY ALL
""")


def _warn_stale_folders(folders: list[str]) -> None:
    for folder in folders:
        logger.warning(
            "an earlier run left replaced rows here, to be removed by hand: %s", folder
        )
