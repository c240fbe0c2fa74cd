"""Intermediate data in the cluster's shared directory, where it survives executor failures."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from habitline.sources import files
from habitline.sources.tables import write_and_reload

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    return _get_temporary_folder(spark, Path(tempfile.gettempdir()).as_uri())


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def make_temporary_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    return f"{_get_temporary_folder(spark, get_shared_dir(spark))}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary table and read it back, so it is computed only once.

    This truncates the lineage. Unlike a checkpoint, the table is columnar and has accurate size
    statistics, so downstream steps can prune columns and Spark broadcasts it only if it is small.
    """
    return write_and_reload(rows, make_temporary_path(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` and compute aggregate metrics over the result."""
    materialized_df = materialize(rows)
    metrics_df = materialized_df.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialized_df, metrics_df.first().asDict()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _get_temporary_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, parent)
