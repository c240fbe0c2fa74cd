"""Read log, summary and rule files as DataFrames with one row per line."""

from collections.abc import Sequence

from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    replace,
    url_decode,
)

from habitline.functions.times import to_utc_timestamp_ntz
from habitline.sources import bzip2
from habitline.sources.files import escape_glob, get_input_paths

_LOG_ROW_SCHEMA = "file_path STRING, arrived_at TIMESTAMP_NTZ, line STRING"
_STRICT_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
}


def scan_logs(
    spark: SparkSession, paths: str | Sequence[str], name_contains: str | None = None
) -> DataFrame:
    """Read files, directories and glob patterns as ``(file_path, arrived_at, line)``.

    Directories are read recursively. Files and subdirectories starting with ``_`` or ``.`` are
    skipped, as are in-progress uploads. If set, ``name_contains`` filters files by name.
    Archives are decompressed based on their extension, and invalid UTF-8 bytes become U+FFFD.
    A missing path or a corrupt archive fails the job.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("at least one input path is needed")
    pattern = f"*{escape_glob(name_contains or '')}*"
    text_df = spark.read.options(**_STRICT_READ_OPTIONS).text(
        paths, pathGlobFilter=pattern
    )
    archive_paths = [
        escape_glob(path) for path in get_input_paths(text_df) if path.endswith(".bz2")
    ]
    if archive_paths:
        raw_df = _exclude_hidden_files(
            spark.read.options(**_STRICT_READ_OPTIONS, **bzip2.RAW_OPTIONS).text(
                archive_paths
            )
        )
        try:
            bzip2.validate_archives(raw_df, _LOG_ROW_SCHEMA).collect()
        except PythonException as exc:
            raise OSError(str(exc).strip().splitlines()[-1]) from exc
    return _as_log_rows(text_df)


def stream_logs(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`scan_logs`. A corrupt archive fails the batch that detects it."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    lines_df = _as_log_rows(
        spark.readStream.options(**_STRICT_READ_OPTIONS, **options).text(path)
    )
    raw_df = _exclude_hidden_files(
        spark.readStream.options(**_STRICT_READ_OPTIONS, **bzip2.RAW_OPTIONS).text(path)
    )
    return lines_df.union(bzip2.validate_archives(raw_df, _LOG_ROW_SCHEMA))


def _as_log_rows(text_df: DataFrame) -> DataFrame:
    return _exclude_hidden_files(text_df).select(
        _decode_uri(col("_metadata.file_path")).alias("file_path"),
        to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
            "arrived_at"
        ),
        make_valid_utf8("value").alias("line"),
    )


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule file as ``(rule_no, line)``, numbered from 1 to resolve duplicates by order."""
    file_df = spark.read.text(path, wholetext=True)
    if len(file_df.inputFiles()) != 1:
        raise ValueError(
            f"{path} must be one file, with a name that starts with neither _ nor ."
        )
    lines = regexp_extract_all(
        make_valid_utf8("value"), lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1
    )
    # The file is already one partition, but an explicit coalesce(1) avoids downstream shuffles.
    numbered_df = file_df.select(posexplode(lines).alias("position", "line")).coalesce(
        1
    )
    return numbered_df.selectExpr("position + 1L AS rule_no", "line")


def _exclude_hidden_files(df: DataFrame) -> DataFrame:
    # Spark skips most hidden files itself, but not names that look like partitions, such as "_a=b".
    return df.filter(~col("_metadata.file_name").startswith("_"))


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))
