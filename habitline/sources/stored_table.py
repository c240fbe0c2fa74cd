"""Versioned Parquet tables with atomic commits."""

import json
import re
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, expr, lit, xxhash64
from pyspark.sql.types import StructType

from habitline.sources import files
from habitline.sources.scratch import cached

# IDs of the changes written by this process. Cleanup never deletes any other data.
_OWN_CHANGES: set[str] = set()


@dataclass(frozen=True)
class TableVersion:
    """A manifest of the active data ``folders`` and the tombstone folders (``superseded``).

    ``batch_id`` and ``batch_name`` identify the last committed input batch.
    """

    number: int = 0
    batch_id: int = -1
    folders: list[str] = field(default_factory=list)
    superseded: list[str] = field(default_factory=list)
    batch_name: str | None = None


class StoredTable:
    """A single-writer Parquet table with optional date partitioning and upserts by key.

    Each change writes new files under ``data/``, then commits a manifest under ``versions/`` that
    lists the active folders. A job that stops before the commit leaves the table unchanged, and a
    job can read the table while writing the next version. Files are never overwritten.

    Streaming jobs pass their ``batch_id`` so that committed batches are skipped on replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day_column: str | None = None,
        key: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.day_column = day_column
        self.key = key
        self._known = TableVersion()

    def version(self) -> TableVersion:
        """Return the latest version, skipping the directory listing once a version is cached."""
        if self._known.number == 0:
            name = files.find_last_matching_name(
                self.spark, f"{self.path}/versions", "*.json"
            )
            next_number = int(name.removesuffix(".json")) if name else 1
        else:
            next_number = self._known.number + 1
        while files.exists(
            self.spark, manifest_path := self._version_path(next_number)
        ):
            self._known = TableVersion(
                **json.loads(files.read_metadata_file(self.spark, manifest_path))
            )
            next_number += 1
        return self._known

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version().number > 0

    def days(self) -> set[date]:
        """Return the partition dates of a table partitioned by day."""
        return set(map(day_of, self.version().folders))

    def read(
        self, days: Collection[date] | None = None, missing_ok: bool = False
    ) -> DataFrame:
        """Read a snapshot of the current version, optionally pruned to the ``days`` partitions."""
        version = self.version()
        if version.number == 0 and not missing_ok:
            raise FileNotFoundError(f"there is no table at {self.path}")
        folders = [
            name for name in version.folders if days is None or day_of(name) in days
        ]
        return self.scan(folders, version.superseded).drop("folder")

    def scan(
        self, folders: Collection[str], superseded: Collection[str] = ()
    ) -> DataFrame:
        """Read ``folders``, add a ``folder`` column and apply the tombstones in ``superseded``."""
        if not folders:
            return (
                self.spark.read.schema(self.schema)
                .parquet()
                .withColumn("folder", lit(""))
            )
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        path_segments = [
            expr(f"'{name}=' || string({name})") for name in self._levels()
        ]
        df = reader.parquet(*self._paths(folders)).select(
            *self.schema.names, concat_ws("/", *path_segments).alias("folder")
        )
        if not superseded:
            return df
        return df.join(self.listed(superseded), [self.key, "folder"], "anti").select(
            df.columns
        )

    def listed(self, superseded: Collection[str]) -> DataFrame:
        """Read tombstones, which hold the key and ``folder`` of each superseded row."""
        schema = StructType([self.schema[self.key]]).add("folder", "string")
        return self.spark.read.schema(schema).parquet(*self._paths(superseded))

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the contents of the table with ``df``."""
        if self._is_new(batch_id):
            self.publish(self.write(df), superseded=[], batch_id=batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace_days((), df, batch_id)

    def replace_days(
        self,
        days: Collection[date],
        df: DataFrame,
        batch_id: int | None = None,
        regroup: bool = True,
    ) -> None:
        """Drop the partitions for ``days`` and append ``df``, which may contain any dates."""
        if self._is_new(batch_id):
            retained_folders = [
                name for name in self.version().folders if day_of(name) not in days
            ]
            self.publish(retained_folders + self.write(df, regroup), batch_id=batch_id)

    def upsert(
        self,
        df: DataFrame,
        keys: DataFrame,
        batch_id: int | None = None,
        batch_name: str | None = None,
    ) -> None:
        """Insert ``df``, replacing the existing rows that match ``keys`` without rewriting files.

        Replaced rows are marked with tombstones and stay in the active files until compaction.
        """
        version = self.version()
        existing_df = self.scan(version.folders, version.superseded).select(
            self.key, "folder"
        )
        tombstone_folders = self.write_superseded(
            existing_df.join(keys, self.key, "left_semi")
        )
        folders = version.folders + self.write(df)
        self.publish(
            folders, version.superseded + tombstone_folders, batch_id, batch_name
        )

    def write(
        self, df: DataFrame, regroup: bool = True, apart: str | None = None
    ) -> list[str]:
        """Stage ``df`` in new folders, which are invisible to readers until published.

        ``regroup`` shuffles by day, which is unnecessary for rows read directly from the table.
        Each value of the column ``apart`` is written to separate files.
        """
        change_id = _generate_change_id()
        partition_columns = self._levels()
        suffix = concat(lit("-"), F.hex(xxhash64(apart))) if apart else lit("")
        df = df.select(self.schema.names).to(self.schema)
        df = df.withColumn("change", concat(lit(change_id), suffix))
        if regroup and self.day_column:
            # Rebalance to write one file per small partition and split large ones across tasks.
            df = df.hint("rebalance", self.day_column)
        df.write.partitionBy(partition_columns).parquet(
            f"{self.path}/data", mode="append"
        )
        return self._folders_of(f"{change_id}*")

    def write_superseded(self, tombstones_df: DataFrame) -> list[str]:
        """Stage tombstones for superseded rows, if any. They take effect once published."""
        with cached(tombstones_df.hint("rebalance")) as cached_df:
            if cached_df.isEmpty():
                return []
            name = f"superseded={_generate_change_id()}"
            cached_df.write.parquet(f"{self.path}/data/{name}")
        return [name]

    def publish(
        self,
        folders: list[str],
        superseded: list[str] | None = None,
        batch_id: int | None = None,
        batch_name: str | None = None,
    ) -> None:
        """Commit a new version with ``folders``. Omitted fields keep their current values."""
        current = self.version()
        optional_fields = {
            "superseded": superseded,
            "batch_id": batch_id,
            "batch_name": batch_name,
        }
        overrides = {
            name: value for name, value in optional_fields.items() if value is not None
        }
        version = replace(
            current, number=current.number + 1, folders=folders, **overrides
        )
        manifest = json.dumps(asdict(version), indent=0)
        files.publish_note(self.spark, self._version_path(version.number), manifest)

    def remove_replaced(self) -> list[str]:
        """Delete replaced and uncommitted data written by this process, breaking any reads of it.

        Returns the unreferenced folders from other runs, which the operator must delete manually.
        """
        version, skipped_paths = self.version(), []
        all_folders = self._folders_of("*") + files.glob_relative_paths(
            self.spark, f"{self.path}/data", "superseded=*"
        )
        for folder in sorted(
            set(all_folders) - {*version.folders, *version.superseded}
        ):
            change_id = re.split("[=/-]", folder)[1]
            if change_id in _OWN_CHANGES:
                files.remove_folder(self.spark, f"{self.path}/data/{folder}")
            else:
                skipped_paths.append(f"{self.path}/data/{folder}")
        return skipped_paths

    def _is_new(self, batch_id: int | None) -> bool:
        return batch_id is None or batch_id > self.version().batch_id

    def _levels(self) -> list[str]:
        return ["change", self.day_column] if self.day_column else ["change"]

    def _folders_of(self, change_glob: str) -> list[str]:
        pattern = (
            f"change={change_glob}/*=*" if self.day_column else f"change={change_glob}"
        )
        return files.glob_relative_paths(self.spark, f"{self.path}/data", pattern)

    def _paths(self, folders: Collection[str]) -> list[str]:
        return [files.escape_glob(f"{self.path}/data/{name}") for name in folders]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"


def collect_distinct_days(df: DataFrame, column: str = "day") -> set[date]:
    """Collect a column's distinct dates for partition pruning. Dates have low cardinality."""
    return {row[0] for row in df.select(column).distinct().collect()}


def day_of(folder: str) -> date | None:
    """Parse a folder's partition date, or return None if the table is not partitioned by day."""
    return date.fromisoformat(folder.rpartition("=")[2]) if "/" in folder else None


def _generate_change_id() -> str:
    change_id = f"c{uuid.uuid4().hex}"
    _OWN_CHANGES.add(change_id)
    return change_id
