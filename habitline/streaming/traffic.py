"""Streaming metrics by event time. Clicks outside the allowed lateness go to a side output."""

from abc import abstractmethod
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from habitline.functions.times import (
    DAY_S,
    HOUR_S,
    calendar_day,
    epoch_micros,
    period_index,
)
from habitline.operators.classify import RuleBook
from habitline.operators.clicks import to_dated_clicks, to_visits
from habitline.operators.sequences import (
    MAX_GAP_S,
    aggregate_click_spans,
    with_session_start,
)
from habitline.sources.scratch import cached
from habitline.sources.stored_table import StoredTable, collect_distinct_days
from habitline.sources.tables import LOG_SCHEMA
from habitline.streaming.base import StreamJob, append_batch

MAX_DELAY_S = 3 * DAY_S

HOURLY_SCHEMA = (
    "category STRING, hour_start_s BIGINT, clicks BIGINT, users BIGINT, day DATE"
)
VISITOR_SCHEMA = "category STRING, hour_start_s BIGINT, uid STRING, day DATE"
SESSION_SCHEMA = "uid STRING, start_s BIGINT, end_s BIGINT, clicks BIGINT, end_day DATE"


def is_on_time() -> Column:
    """Check that ``arrived_at`` is non-null and between zero and three days after ``epoch_s``."""
    delay_micros = epoch_micros(col("arrived_at")) - col("epoch_s") * 1_000_000
    return coalesce(delay_micros.between(0, MAX_DELAY_S * 1_000_000), lit(False))


class _OnTimeJob(StreamJob):
    """Base class for jobs that keep state in day-partitioned tables to allow out-of-order files."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.set_aside = StoredTable(spark, f"{path}/set_aside", LOG_SCHEMA)

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        return {"batches": feed.writeStream.foreachBatch(self._handle)}

    def read_set_aside(self) -> DataFrame:
        """Return the otherwise eligible log rows that failed the arrival time check."""
        return self.set_aside.read(missing_ok=True)

    def _handle(self, lines_df: DataFrame, batch_id: int) -> None:
        with cached(self._clicks(lines_df)) as clicks_df:
            append_batch(self.set_aside, clicks_df.filter(~is_on_time()), batch_id)
            self._merge(clicks_df.filter(is_on_time()), batch_id)

    @abstractmethod
    def _clicks(self, lines_df: DataFrame) -> DataFrame:
        """Return the relevant log rows with ``epoch_s`` and any other columns the job needs."""

    @abstractmethod
    def _merge(self, clicks_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of on-time clicks into the tables."""


class HourlyTraffic(_OnTimeJob):
    """Maintain click counts and exact distinct user counts per category and UTC hour.

    A watermark would evict old windows and drop visits from out-of-order files. Instead, each
    hour's visitors are stored in a table, and a batch reads only the day partitions it affects.
    """

    def __init__(self, spark: SparkSession, path: str, rules: RuleBook):
        super().__init__(spark, path)
        self.rules = rules
        self.hours = StoredTable(
            spark, f"{path}/hours", HOURLY_SCHEMA, day_column="day"
        )
        self.visitors = StoredTable(
            spark, f"{path}/visitors", VISITOR_SCHEMA, day_column="day"
        )

    def read(self) -> DataFrame:
        """Return the metrics for every hour so far, including incomplete hours."""
        return self.hours.read(missing_ok=True).drop("day")

    def _clicks(self, lines_df: DataFrame) -> DataFrame:
        return to_visits(lines_df, self.rules).select(
            *lines_df.columns, "uid", "epoch_s", "category"
        )

    def _merge(self, clicks_df: DataFrame, batch_id: int) -> None:
        group_keys = ["category", "hour_start_s", "day"]
        hour_start = period_index(col("epoch_s"), HOUR_S) * HOUR_S
        visits_df = clicks_df.withColumns(
            {"hour_start_s": hour_start, "day": calendar_day(hour_start)}
        )
        affected_days = collect_distinct_days(visits_df)
        if not affected_days:
            return
        existing_visitors_df = self.visitors.read(affected_days, missing_ok=True)
        new_visitors_df = (
            visits_df.select(*group_keys, "uid")
            .distinct()
            .join(existing_visitors_df, [*group_keys, "uid"], "left_anti")
        )
        metrics_df = (
            self.hours.read(affected_days, missing_ok=True)
            .unionByName(visits_df.selectExpr(*group_keys, "1 AS clicks", "0 AS users"))
            .unionByName(
                new_visitors_df.selectExpr(*group_keys, "0 AS clicks", "1 AS users")
            )
            .groupBy(group_keys)
            .agg(F.sum("clicks").alias("clicks"), F.sum("users").alias("users"))
        )
        # Commit the metrics first: once the visitors are stored, a replay would find no new ones.
        self.hours.replace_days(affected_days, metrics_df, batch_id)
        append_batch(self.visitors, new_visitors_df, batch_id)


class LiveSessions(_OnTimeJob):
    """Maintain a table of browsing sessions, including open ones, and merge in late clicks.

    Spark's session windows emit a session only after the watermark closes it, three days later.
    Instead, the table serves as the state. It is partitioned by session end date, and a batch
    rewrites only the partitions that its clicks can affect.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.sessions = StoredTable(
            spark, f"{path}/sessions", SESSION_SCHEMA, day_column="end_day"
        )

    def read(self) -> DataFrame:
        """Return ``(uid, start_s, end_s, clicks)`` for every session so far."""
        return self.sessions.read(missing_ok=True).drop("end_day")

    def _clicks(self, lines_df: DataFrame) -> DataFrame:
        return to_dated_clicks(lines_df).select(*lines_df.columns, "uid", "epoch_s")

    def _merge(self, clicks_df: DataFrame, batch_id: int) -> None:
        earliest_s = clicks_df.agg(F.min("epoch_s")).first()[0]
        if earliest_s is None:
            return
        first_day = date(1970, 1, 1) + timedelta(seconds=earliest_s - MAX_GAP_S)
        affected_days = {day for day in self.sessions.days() if day >= first_day}
        existing_df = self.sessions.read(affected_days, missing_ok=True).drop("end_day")
        merged_df = (
            with_session_start(
                existing_df.unionByName(aggregate_click_spans(clicks_df).drop("slot"))
            )
            .groupBy("uid", col("session_start_s").alias("start_s"))
            .agg(F.max("end_s").alias("end_s"), F.sum("clicks").alias("clicks"))
            .withColumn("end_day", calendar_day(col("end_s")))
        )
        self.sessions.replace_days(affected_days, merged_df, batch_id)
