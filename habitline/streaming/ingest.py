"""Ingest an at-least-once feed into tables with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from habitline.operators.classify import RuleBook
from habitline.operators.clicks import OK, check_lines, to_dated_clicks
from habitline.sources.scratch import cached
from habitline.sources.stored_table import StoredTable
from habitline.streaming.base import (
    StreamJob,
    append_batch,
    build_foreach_batch_writer,
    dedupe_stream,
)

VISIT_SCHEMA = (
    "line_id BIGINT, uid STRING, url STRING, referrer STRING, title STRING, epoch_s BIGINT, "
    "day DATE, host STRING, category STRING"
)
QUARANTINE_SCHEMA = "line_id BIGINT, file_path STRING, line STRING, status STRING"
CLICK_SCHEMA = "uid STRING, url STRING, epoch_s BIGINT, line_id BIGINT, referrer STRING, title STRING"


class ClickIngest(StreamJob):
    """Deduplicate by ``line_id``, write visits to a table and quarantine other lines unchanged."""

    def __init__(self, spark: SparkSession, path: str, rules: RuleBook):
        super().__init__(spark, path)
        self.rules = rules
        self.visits = StoredTable(
            spark, f"{path}/visits", VISIT_SCHEMA, day_column="day"
        )
        self.quarantine = StoredTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        lines_df = feed.select("line_id", "file_path", "line").dropDuplicates(
            ["line_id"]
        )
        return {"ingest": build_foreach_batch_writer(lines_df, self._store)}

    def read(self) -> DataFrame:
        """Return each line's ``status``, with ``uid``, ``category`` and ``day`` for visits."""
        visits_df = self.visits.read(missing_ok=True).withColumn("status", lit(OK))
        combined_df = visits_df.unionByName(
            self.quarantine.read(missing_ok=True), allowMissingColumns=True
        )
        return combined_df.select("line_id", "status", "uid", "category", "day")

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        output_columns = dict.fromkeys(
            self.visits.schema.names + self.quarantine.schema.names
        )
        with cached(
            check_lines(lines_df, self.rules).select(*output_columns)
        ) as checked_df:
            append_batch(self.visits, checked_df.filter(col("status") == OK), batch_id)
            append_batch(
                self.quarantine, checked_df.filter(col("status") != OK), batch_id
            )


class ClickDedupe(StreamJob):
    """Deduplicate dated clicks by ``uid``, ``url`` and ``epoch_s``, keeping the first."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.clicks = StoredTable(spark, f"{path}/clicks", CLICK_SCHEMA)

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        dedupe_keys = ["uid", "url", "epoch_s"]
        clicks_df = to_dated_clicks(feed).select(
            *dedupe_keys, "line_id", "referrer", "title"
        )
        deduped_df = dedupe_stream(clicks_df, dedupe_keys)
        return {
            "dedupe": build_foreach_batch_writer(
                deduped_df, partial(append_batch, self.clicks)
            )
        }

    def read(self) -> DataFrame:
        """Return the deduplicated clicks written so far."""
        return self.clicks.read(missing_ok=True)
