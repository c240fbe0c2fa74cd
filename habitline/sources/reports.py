"""Read and write reports as headerless, unquoted TSV in a configurable number of sorted files."""

from codecs import BOM_UTF8

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    split,
    when,
)
from pyspark.sql.types import StructType

from habitline.sources import files


def partition_report(df: DataFrame, key: str, num_files: int) -> DataFrame:
    """Repartition by ``key`` into ``num_files`` partitions, each sorted by that key in byte order."""
    if num_files < 1:
        raise ValueError(f"the number of files must be at least 1, not {num_files}")
    non_key_columns = [name for name in df.columns if name != key]
    return df.repartition(num_files, key).sortWithinPartitions(key, *non_key_columns)


def write_report(
    df: DataFrame, path: str, num_files: int = 1, key: str | None = None
) -> None:
    """Write one line per row to at most ``num_files`` files in a directory that must not exist.

    Rows with the same ``key``, by default the first column, go to the same file. The text writer is
    used because the CSV writer would quote and trim values.
    """
    files.require_absent(df.sparkSession, path)
    fields = [coalesce(col(name).cast("string"), lit("")) for name in df.columns]
    partitioned_df = partition_report(df, key or df.columns[0], num_files)
    partitioned_df.select(concat_ws("\t", *fields)).write.text(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report directory using ``schema``, given as a DDL string."""
    parsed_schema = StructType.fromDDL(schema)
    lines_df = read_report_lines(spark, path)
    return lines_df.select(split("line", "\t").alias("fields")).select(
        [
            get("fields", index).cast(field.dataType).alias(field.name)
            for index, field in enumerate(parsed_schema)
        ]
    )


def read_report_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read report directories into a ``line`` column, preserving each line exactly as written.

    Spark treats a U+FEFF at the start of a file as a byte order mark (BOM) and strips it. In a
    report it is part of the first key, so it is restored.
    """
    text_df = spark.read.text([files.escape_glob(path) for path in paths])
    bom_file_names = [
        path.rpartition("/")[2]
        for path in files.get_input_paths(text_df)
        if files.read_first_bytes(spark, path, len(BOM_UTF8)) == BOM_UTF8
    ]
    if not bom_file_names:
        return text_df.select(col("value").alias("line"))
    file_name = col("_metadata.file_name")
    in_first_split = file_name.isin(bom_file_names) & (
        col("_metadata.file_block_start") == 0
    )
    is_first_line = row_number().over(Window.partitionBy("name").orderBy("serial")) == 1
    restored_df = (
        text_df.filter(in_first_split)
        .select(
            "value",
            file_name.alias("name"),
            monotonically_increasing_id().alias("serial"),
        )
        .select(
            concat(when(is_first_line, BOM_UTF8.decode()).otherwise(""), "value").alias(
                "line"
            )
        )
    )
    return restored_df.union(text_df.filter(~in_first_split))
