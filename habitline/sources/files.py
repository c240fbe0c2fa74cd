"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> list:
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return list(fs.globStatus(hadoop_path) or [])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return paths relative to ``folder`` that match a glob pattern of one or more levels."""
    depth = pattern.count("/") + 1
    matched_paths = [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]
    return ["/".join(path.split("/")[-depth:]) for path in matched_paths]


def get_part_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each Spark part file in a directory."""
    return [status.getLen() for status in _glob_status(spark, folder, "part-*")]


def get_input_paths(df: DataFrame) -> list[str]:
    """Return the URL-decoded paths of a DataFrame's input files."""
    return [unquote(uri) for uri in df.inputFiles()]


def find_last_matching_name(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the last name matching a glob in sort order, without fetching all matches from the JVM."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    require_absent(spark, path)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.delete(hadoop_path, True):
        raise OSError(f"could not remove {path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
