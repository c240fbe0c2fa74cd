"""Shared utilities for streaming jobs: sources, checkpoints, sinks and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from habitline.sources.scratch import cached
from habitline.sources.stored_table import StoredTable
from habitline.sources.tables import LOG_SCHEMA
from habitline.sources.text import stream_logs
from habitline.sources.upkeep import compact

POLL_S = 10
BATCHES_PER_COMPACTION = 50


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory of Parquet files with the log schema, oldest file first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.options(**options).schema(LOG_SCHEMA).parquet(path)


def read_text_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text logs with a null ``line_id`` and the file modification time as ``arrived_at``."""
    lines_df = stream_logs(spark, path, files_per_batch)
    return lines_df.select(lit(None).cast("long").alias("line_id"), "*")


class StreamJob(ABC):
    """Base class for streaming jobs that store outputs and checkpoints under one shared ``path``.

    A job restarted on the same path resumes from its checkpoints with no lost or duplicate rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's writers for a stream of log rows, keyed by checkpoint name.

        A query may read the output of an earlier one.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def run(self, feed: DataFrame, interval: str | None = None) -> None:
        """Process the available data and return, or run indefinitely with a trigger ``interval``.

        If a query fails, all queries stop and an error is raised.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with ExitStack() as cleanup:
            active_queries = []
            for name, writer in self.writers(feed).items():
                checkpoint = f"{self.path}/checkpoints/{name}"
                active_queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
                cleanup.callback(active_queries[-1].stop)
                if not interval:
                    active_queries.pop().awaitTermination()
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(POLL_S)
                ]


def build_foreach_batch_writer(
    rows: DataFrame,
    store: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Pass each cached micro-batch and its ID to ``store``, which may read it zero or more times."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation, even on replay: stateful operators only commit computed batches.
            batch_df.write.format("noop").mode("append").save()
            store(batch_df, batch_id)

    return rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def append_batch(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch exactly once and periodically compact small files."""
    table.append(rows, batch_id)
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        compact(table)


def dedupe_within_arrow_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` within each Arrow batch of each task.

    Streaming ``dropDuplicates`` shuffles every row, sending all duplicates of a hot key to one
    task. This step removes most of them before the shuffle, like partial aggregation in a batch job.
    """
    keys = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return rows.mapInArrow(keep_first_per_key, rows.schema)


def dedupe_stream(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys`` with no watermark. Keys are never evicted from state."""
    return dedupe_within_arrow_batches(rows, keys).dropDuplicates(list(keys))
