"""Storage for parsed and classified clicks, partitioned by day, with a quarantine table."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from habitline.operators.activity import MIN_DAYS, is_member
from habitline.operators.classify import RuleBook
from habitline.operators.clicks import (
    filter_classified,
    parse_lines,
    to_categorized_clicks,
    with_epoch,
)
from habitline.sources.scratch import materialize
from habitline.sources.stored_table import StoredTable, day_of, collect_distinct_days
from habitline.sources.upkeep import TARGET_FILE_BYTES, compact

CLICK_SCHEMA = (
    "line_id BIGINT, uid STRING, url STRING, referrer STRING, title STRING, epoch_s BIGINT, "
    "day DATE, host STRING, category STRING, origin STRING"
)
QUARANTINE_SCHEMA = "line_id BIGINT, file_path STRING, line STRING, reason STRING"
CHANGE_SCHEMA = (
    "line_id BIGINT, day DATE, host STRING, old_category STRING, new_category STRING"
)
HISTORY_SCHEMA = "uid STRING, category STRING, day DATE, clicks BIGINT"


class ClickStore:
    """Stores each log row in ``clicks`` if it has a valid timestamp, otherwise in ``quarantine``.

    ``origin`` identifies the batch that last wrote a click. All methods are idempotent and safe to
    rerun after a completed or interrupted run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.clicks = StoredTable(
            spark, f"{path}/clicks", CLICK_SCHEMA, "day", key="line_id"
        )
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, key="line_id"
        )

    def visits(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> DataFrame:
        """Read the visits in an inclusive UTC date range, already parsed for any operator."""
        days = {day for day in self.clicks.days() if first_day <= day <= last_day}
        return filter_classified(self.clicks.read(days))

    def ingest(self, lines: DataFrame, rules: RuleBook, origin: str) -> None:
        """Overwrite the store with a full log of ``(line_id, file_path, line)`` rows."""
        self.quarantine.replace(_build_quarantine_rows(lines).hint("rebalance"))
        self.clicks.replace(_build_click_rows(lines, rules, origin))

    def ingest_deliveries(self, lines: DataFrame, rules: RuleBook) -> None:
        """Like :meth:`ingest`, but write each ``arrived_at`` date as a batch with its own files."""
        arrival_date = coalesce(
            col("arrived_at").cast("date").cast("string"), lit("unknown")
        )
        self.quarantine.replace(_build_quarantine_rows(lines).hint("rebalance"))
        self.clicks.publish(
            self.clicks.write(
                _build_click_rows(lines, rules, arrival_date), apart="origin"
            ),
            [],
        )

    def upsert(self, batch: DataFrame, rules: RuleBook, origin: str) -> None:
        """Upsert a batch of log lines, keyed on ``line_id``.

        A line that is no longer a click with a valid timestamp deletes the stored click. Only the
        ids of existing rows are read, and only the batch and a list of superseded rows are written.
        """
        if not self.clicks.exists():
            raise FileNotFoundError(f"there is no click store at {self.path}")
        batch = materialize(batch.dropDuplicates(["line_id"]))
        line_ids = batch.select("line_id")
        self.quarantine.upsert(
            _build_quarantine_rows(batch).hint("rebalance"), line_ids
        )
        self.clicks.upsert(_build_click_rows(batch, rules, origin), line_ids)

    def backfill(self, rules: RuleBook, edition: str) -> DataFrame:
        """Reclassify all clicks with a new version of the rules and return those that changed.

        The change log is committed first, under the name ``edition``, because it cannot be derived
        once the table is rewritten. Only day partitions with changes are rewritten.
        """
        change_log = StoredTable(
            self.spark, f"{self.path}/changes/{edition}", CHANGE_SCHEMA
        )
        if not change_log.exists():
            existing = self.clicks.read().withColumnRenamed("category", "old_category")
            comparison = rules.with_category(
                existing.filter("host IS NOT NULL"), name="new_category"
            )
            change_log.replace(
                comparison.filter("old_category IS DISTINCT FROM new_category")
            )
        changes = change_log.read()
        changed_days = collect_distinct_days(changes)
        reclassified = rules.with_category(
            self.clicks.read(changed_days).drop("category")
        )
        self.clicks.replace_days(changed_days, reclassified, regroup=False)
        return changes

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact small files, drop superseded rows, and return the remaining stale directories."""
        for table in (self.clicks, self.quarantine):
            compact(table, target_bytes)
        return self.clicks.remove_replaced() + self.quarantine.remove_replaced()

    def expire(self, cutoff: date) -> list[str]:
        """Roll up the clicks before ``cutoff`` into daily counts and drop their partitions.

        Each expiry writes a numbered history table, which becomes visible when the click table
        commits that number in the same version that drops the clicks. Returns the stale directories
        that ``remove_replaced`` did not delete.
        """
        version = self.clicks.version()
        expired_days = {day for day in self.clicks.days() if day < cutoff}
        if expired_days:
            expired_groups = self.clicks.read(expired_days).groupBy(
                "uid", "category", "day"
            )
            history_table = self._history_table(version.batch_id + 1)
            history_table.replace(expired_groups.agg(count("*").alias("clicks")))
            retained_dirs = [
                name for name in version.folders if day_of(name) not in expired_days
            ]
            self.clicks.publish(retained_dirs, batch_id=version.batch_id + 1)
        return self.clicks.remove_replaced()

    def history_tables(self) -> list[StoredTable]:
        """Return the history tables, one per expiry."""
        return list(map(self._history_table, range(self.clicks.version().batch_id + 1)))

    def history(self) -> DataFrame:
        """Return the number of expired ``clicks`` per ``uid``, ``category`` and ``day``."""
        history_dfs = [table.read() for table in self.history_tables()]
        combined = reduce(
            DataFrame.union,
            history_dfs,
            self.spark.read.schema(HISTORY_SCHEMA).parquet(),
        )
        return combined.groupBy("uid", "category", "day").agg(
            F.sum("clicks").alias("clicks")
        )

    def totals(self, min_days: int = MIN_DAYS) -> DataFrame:
        """Count expired and retained clicks per category, and habitual ``users`` across both."""
        metric_cols = ["history_rows", "expired_clicks", "kept_clicks"]
        sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
        return (
            self.history()
            .selectExpr("category", "uid", "day", "1", "clicks", "0")
            .union(
                self.clicks.read().selectExpr("category", "uid", "day", "0", "0", "1")
            )
            .toDF("category", "uid", "day", *metric_cols)
            .groupBy("category", "uid")
            .agg(*sum_exprs, count_distinct("day").alias("active_days"))
            .groupBy("category")
            .agg(*sum_exprs, count_if(is_member(min_days)).alias("users"))
            .withColumn("users", when(col("category").isNotNull(), col("users")))
        )

    def _history_table(self, batch_id: int) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/history/{batch_id}", HISTORY_SCHEMA
        )


def _build_click_rows(
    lines: DataFrame, rules: RuleBook, origin: Column | str
) -> DataFrame:
    return to_categorized_clicks(lines, rules).withColumn("origin", lit(origin))


def _build_quarantine_rows(lines: DataFrame) -> DataFrame:
    reason = (
        when(~col("is_click"), "short_line")
        .when(col("ts_raw") == "", "empty_ts")
        .otherwise("bad_ts")
    )
    invalid_lines = with_epoch(parse_lines(lines)).filter("epoch_s IS NULL")
    return invalid_lines.select("line_id", "file_path", "line", reason.alias("reason"))
