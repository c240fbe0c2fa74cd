"""State tables that are updated incrementally per batch, so old logs are never reprocessed.

A merge writes only the delta from its batch. The ``turn`` column holds the number of the batch that
wrote each row, which distinguishes the latest batch from earlier ones without rewriting old rows.

Batches are identified by name (``delivery``). Merging the latest batch again, after an interruption
or by mistake, is idempotent and also preserves the record of the state before that batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
)

from habitline.operators.activity import MIN_DAYS, USER_CATEGORY, build_day_masks
from habitline.operators.clicks import with_day, with_epoch
from habitline.sources.scratch import materialize
from habitline.sources.stored_table import StoredTable

ACTIVITY_SCHEMA = "uid STRING, category STRING, block INT, day_mask BIGINT, turn INT"
REGISTRY_SCHEMA = "uid STRING, first_day DATE, last_day DATE, first_turn INT, turn INT"

# A state table with more directories than this is compacted into one.
MAX_FOLDERS = 16

_MASK_KEY = [*USER_CATEGORY, "block"]
_EARLIER_BATCH_NUMBER = -1


class ActivityStore:
    """Stores active days per user and category as bitmasks. Each day is set in at most one row."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, ACTIVITY_SCHEMA)

    def merge(
        self, visits: DataFrame, delivery: str, max_folders: int = MAX_FOLDERS
    ) -> None:
        """Add the active days from a batch of visits. Days are never removed or double-counted."""
        batch_number = _get_batch_number(self.table, delivery)
        new_masks = build_day_masks(visits).drop("clicks")
        if self.table.exists():
            new_masks = self._unknown_days(materialize(new_masks))
        folders = self.table.version().folders + self.table.write(
            _with_batch_number(new_masks, batch_number)
        )
        self.table.publish(folders, batch_id=batch_number, batch_name=delivery)
        if len(folders) > max_folders:
            grouped_masks = self._masks().groupBy(*_MASK_KEY, "turn")
            self.table.replace(grouped_masks.agg(bit_or("day_mask").alias("day_mask")))

    def audience(self, min_days: int = MIN_DAYS) -> DataFrame:
        """Count each category's members before and after the latest batch."""
        n_days = bit_count("day_mask")
        return (
            self._masks()
            .groupBy(*USER_CATEGORY)
            .agg(
                F.sum(when(col("turn") == _EARLIER_BATCH_NUMBER, n_days)).alias(
                    "before"
                ),
                F.sum(n_days).alias("after"),
            )
            .filter(col("after") >= min_days)
            .groupBy("category")
            .agg(
                count_if(col("before") >= min_days).alias("users_before"),
                count("*").alias("users_after"),
            )
        )

    def _masks(self) -> DataFrame:
        """Read the bitmasks, setting ``turn`` to a sentinel for all batches before the latest."""
        is_latest = col("turn") == self.table.version().batch_id
        batch_number = when(is_latest, col("turn")).otherwise(_EARLIER_BATCH_NUMBER)
        return self.table.read().withColumn("turn", batch_number)

    def _unknown_days(self, batch_masks: DataFrame) -> DataFrame:
        existing_masks = (
            self.table.read()
            .join(batch_masks.select("block").distinct(), "block", "left_semi")
            .join(batch_masks, _MASK_KEY, "left_semi")
            .groupBy(_MASK_KEY)
            .agg(bit_or("day_mask").alias("known"))
        )
        return (
            batch_masks.join(existing_masks, _MASK_KEY, "left")
            .withColumn("day_mask", expr("day_mask & ~coalesce(known, 0)"))
            .filter("day_mask != 0")
        )


class UserRegistry:
    """Tracks every user seen, with the first and last day of their clicks with valid timestamps."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, REGISTRY_SCHEMA, key="uid")

    def merge(
        self, clicks: DataFrame, delivery: str, max_folders: int = MAX_FOLDERS
    ) -> None:
        """Upsert the users in a batch of clicks, extending the date range of existing users."""
        batch_number = _get_batch_number(self.table, delivery)
        batch_users = materialize(
            with_day(with_epoch(clicks))
            .groupBy("uid")
            .agg(F.min("day").alias("earliest"), F.max("day").alias("latest"))
        )
        # Tables written by earlier releases have no batch numbers.
        existing_users = self.table.read(missing_ok=True).fillna(
            {"first_turn": _EARLIER_BATCH_NUMBER}
        )
        merged = batch_users.join(
            existing_users.join(batch_users, "uid", "left_semi"), "uid", "left"
        ).select(
            "uid",
            least("first_day", "earliest").alias("first_day"),
            greatest("last_day", "latest").alias("last_day"),
            coalesce("first_turn", lit(batch_number)).alias("first_turn"),
        )
        self.table.upsert(
            _with_batch_number(merged, batch_number),
            batch_users.select("uid"),
            batch_number,
            delivery,
        )
        if len(self.table.version().folders) > max_folders:
            self.table.replace(self.table.read())

    def users(self) -> DataFrame:
        """Return all users, labelled ``new``, ``returning`` or ``absent`` for the latest batch."""
        latest_batch_number = self.table.version().batch_id
        state = (
            when(col("first_turn") == latest_batch_number, "new")
            .when(col("turn") == latest_batch_number, "returning")
            .otherwise("absent")
        )
        return self.table.read().select(
            "uid", "first_day", "last_day", state.alias("state")
        )


def _get_batch_number(table: StoredTable, delivery: str) -> int:
    """Return the next batch number, or the current one if the latest batch is being replayed."""
    version = table.version()
    return version.batch_id if version.batch_name == delivery else version.batch_id + 1


def _with_batch_number(df: DataFrame, batch_number: int) -> DataFrame:
    return df.withColumn("turn", lit(batch_number))
