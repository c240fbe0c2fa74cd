"""Running counts of users and members. Visit days never expire, so no watermark is used.

The cost of a micro-batch depends on its size, not on the history held in Spark's state store.
Use the RocksDB state store at scale; the CLI selects it by default.
"""

from abc import abstractmethod
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from habitline.functions.times import UTC
from habitline.operators.activity import MIN_DAYS
from habitline.operators.classify import RuleBook
from habitline.operators.clicks import to_clicks, to_visits
from habitline.sources import files
from habitline.sources.stored_table import StoredTable
from habitline.streaming.base import (
    StreamJob,
    append_batch,
    build_foreach_batch_writer,
    dedupe_stream,
    dedupe_within_arrow_batches,
)

VISIT_DAY_SCHEMA = "category STRING, uid STRING, day DATE"


def new_members(visits_df: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Emit ``(category, uid, trigger_day)`` in update mode when a user reaches ``min_days``.

    The state of each ``(category, uid)`` key is its distinct visit days, capped at ``min_days``,
    the membership threshold.

    A Python worker buffers the state of every key it has processed until its output fills an
    Arrow batch. Keys with no new membership therefore emit a placeholder row, filtered out later.
    This limits a worker to one Arrow batch of state regardless of how many keys its task has.
    """
    visit_days_df = visits_df.selectExpr("category", "uid", "unix_date(day) AS day")
    output_schema = visit_days_df.withColumn("is_new", lit(True)).schema.toNullable()
    placeholder_pdf = pd.DataFrame(
        [(None, None, 0, False)], columns=output_schema.names
    )

    def update_membership_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen_days = list(state.get[0]) if state.exists else []
        batch_days = {day for batch in batches for day in batch["day"].tolist()}
        new_days = sorted(batch_days.difference(seen_days))[: min_days - len(seen_days)]
        if new_days:
            state.update((seen_days + new_days,))
        if new_days and len(seen_days + new_days) == min_days:
            yield pd.DataFrame(
                [(*key, new_days[-1], True)], columns=output_schema.names
            )
        else:
            yield placeholder_pdf

    return (
        dedupe_within_arrow_batches(visit_days_df, visit_days_df.columns)
        .groupBy("category", "uid")
        .applyInPandasWithState(
            update_membership_state,
            output_schema,
            "days ARRAY<INT>",
            "update",
            "NoTimeout",
        )
        .where("is_new")
        .selectExpr("category", "uid", "date_from_unix_date(day) AS trigger_day")
    )


class MembershipJob(StreamJob):
    """Base class for jobs that update a table with the given ``schema`` from new memberships.

    Wildcard rules that are too large to broadcast need joins that a streaming query cannot run
    before its stateful operator. In that case, one query classifies each micro-batch and stages
    the visit days in a folder, and a second query reads them. A replayed batch may stage
    duplicates, which do not affect membership.
    """

    schema: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: RuleBook,
        min_days: int = MIN_DAYS,
        time_zone: str = UTC,
    ):
        super().__init__(spark, path)
        self.rules = rules
        self.min_days = min_days
        self.time_zone = time_zone
        self.table = StoredTable(spark, f"{path}/table", self.schema)

    def read(self) -> DataFrame:
        return self.table.read(missing_ok=True)

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        if self.rules.wildcards is not None:
            return {"members": self._count(to_visits(feed, self.rules, self.time_zone))}
        staging_path = f"{self.path}/visit_days"
        files.make_folder(self.spark, staging_path)

        def classify_batch(lines_df: DataFrame, _: int) -> None:
            visits_df = to_visits(lines_df, self.rules, self.time_zone)
            visits_df.select("category", "uid", "day").distinct().write.parquet(
                staging_path, mode="append"
            )

        classified_df = self.spark.readStream.schema(VISIT_DAY_SCHEMA).parquet(
            staging_path
        )
        return {
            "classify": feed.writeStream.foreachBatch(classify_batch),
            "members": self._count(classified_df),
        }

    @abstractmethod
    def store(self, members_df: DataFrame, batch_id: int) -> None:
        """Update the table with a micro-batch of new memberships."""

    def _count(self, visits_df: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(
            new_members(visits_df, self.min_days), self.store, "update"
        )


class MemberFeed(MembershipJob):
    """Record each membership once, as soon as the user qualifies."""

    schema = "category STRING, uid STRING, trigger_day DATE"

    def store(self, members_df: DataFrame, batch_id: int) -> None:
        append_batch(self.table, members_df, batch_id)


class LiveAudience(MembershipJob):
    """Maintain a table of habitual user counts per category."""

    schema = "category STRING, users BIGINT"

    def store(self, members_df: DataFrame, batch_id: int) -> None:
        increments_df = members_df.selectExpr("category", "1 AS users")
        counts_df = (
            self.read()
            .union(increments_df)
            .groupBy("category")
            .agg(F.sum("users").alias("users"))
        )
        self.table.replace(counts_df, batch_id)


class LiveUserTotal(StreamJob):
    """Maintain a table with the exact count of distinct users."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.total = StoredTable(spark, f"{path}/total", "total_users BIGINT")

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        new_users_df = dedupe_stream(to_clicks(feed).select("uid"), ["uid"])
        total_df = new_users_df.agg(count("*").alias("total_users"))
        return {
            "total": build_foreach_batch_writer(
                total_df, self.total.replace, "complete"
            )
        }

    def read(self) -> DataFrame:
        """Return a single row with ``total_users``, which is 0 before the first batch."""
        total_df = self.total.read(missing_ok=True)
        return total_df.agg(coalesce(F.max("total_users"), lit(0)).alias("total_users"))
