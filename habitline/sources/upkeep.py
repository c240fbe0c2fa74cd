"""Table maintenance: compaction and row deletion that rewrite only the affected folders."""

from collections import Counter, defaultdict
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from habitline.sources import files
from habitline.sources.stored_table import StoredTable, day_of

TARGET_FILE_BYTES = 256 * 2**20


def compact(table: StoredTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition's small files to about ``target_bytes``, preserving all active rows.

    Superseded rows are dropped permanently. Otherwise, a partition is compacted only if that at
    least halves its number of small files, and its large files are left in place.
    """
    version, stale_folders = table.version(), set()
    if version.superseded:
        stale_folders_df = table.listed(version.superseded).select("folder").distinct()
        stale_folders = {row.folder for row in stale_folders_df.collect()}
    sizes_by_day = defaultdict(dict)
    for folder, sizes in _get_file_sizes(table).items():
        if folder in stale_folders or sum(sizes) < len(sizes) * target_bytes / 2:
            sizes_by_day[day_of(folder)][folder] = sizes

    selected_folders, file_counts = set(), {}
    for day, sizes_by_folder in sizes_by_day.items():
        sizes = [
            size for folder_sizes in sizes_by_folder.values() for size in folder_sizes
        ]
        target_count = ceil(sum(sizes) / target_bytes)
        if 2 * target_count <= len(sizes) or stale_folders.intersection(
            sizes_by_folder
        ):
            selected_folders.update(sizes_by_folder)
            file_counts[day] = target_count
    if selected_folders or version.superseded:
        df = table.scan(selected_folders, version.superseded).drop("folder")
        new_folders = (
            table.write(
                _repartition_by_file_count(table, df, file_counts), regroup=False
            )
            if selected_folders
            else []
        )
        table.publish(
            [name for name in version.folders if name not in selected_folders]
            + new_folders,
            [],
        )


def erase(
    table: StoredTable, owners_df: DataFrame, owner: Column, weight: Column
) -> int:
    """Delete rows, even superseded ones, whose ``owner`` is in ``owners_df`` by rewriting folders.

    ``owners_df`` has one column and can be of any size. Tombstones for the rewritten folders are
    also dropped, because a key may itself identify the owner. Returns the total ``weight`` of the
    active rows that were deleted.
    """
    version, owners_df = table.version(), owners_df.toDF("_owner")

    def join_owners(df: DataFrame, how: str) -> DataFrame:
        return df.withColumn("_owner", owner).join(owners_df, "_owner", how)

    def sum_matched_weights(df: DataFrame) -> dict[str, int]:
        return dict(
            join_owners(df, "left_semi").groupBy("folder").agg(F.sum(weight)).collect()
        )

    affected_folders = sum_matched_weights(table.scan(version.folders))
    if not affected_folders:
        return 0
    active_df = table.scan(affected_folders, version.superseded)
    deleted_weights = affected_folders
    tombstone_folders = []
    if version.superseded:
        deleted_weights = sum_matched_weights(active_df)
        retained_tombstones_df = table.listed(version.superseded).filter(
            ~col("folder").isin(list(affected_folders))
        )
        tombstone_folders = table.write_superseded(retained_tombstones_df)
    new_folders = table.write(join_owners(active_df, "left_anti"))
    table.publish(
        [name for name in version.folders if name not in affected_folders]
        + new_folders,
        tombstone_folders,
    )
    return sum(deleted_weights.values())


def count_files_per_day(table: StoredTable) -> Counter[date | None]:
    """Count the data files in each day partition."""
    return Counter(
        day_of(folder)
        for folder, sizes in _get_file_sizes(table).items()
        for _ in sizes
    )


def _get_file_sizes(table: StoredTable) -> dict[str, list[int]]:
    folders = table.version().folders
    return {
        name: files.get_part_file_sizes(table.spark, f"{table.path}/data/{name}")
        for name in folders
    }


def _repartition_by_file_count(
    table: StoredTable, df: DataFrame, file_counts: dict[date | None, int]
) -> DataFrame:
    """Repartition so that each day's rows span at most ``file_counts[day]`` tasks."""
    file_counts_df = table.spark.createDataFrame(
        list(file_counts.items()), "_day DATE, _files INT"
    ).coalesce(1)
    day = col(table.day_column) if table.day_column else lit(None).cast("date")
    bucket = pmod(xxhash64(*df.columns), col("_files"))
    joined_df = df.join(broadcast(file_counts_df), day.eqNullSafe(col("_day")))
    return joined_df.repartition(sum(file_counts.values()), "_day", bucket)
