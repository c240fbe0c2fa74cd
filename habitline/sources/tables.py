"""Read and write the Parquet tables in a data directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from habitline.sources.files import escape_glob

LOG_SCHEMA = "line_id BIGINT, file_path STRING, arrived_at TIMESTAMP_NTZ, line STRING"
RULE_LINES_SCHEMA = "rule_no BIGINT, line STRING"

SCHEMAS = {
    "click_log_lines": LOG_SCHEMA,
    "click_log_increment": LOG_SCHEMA,
    "host_rule_lines": RULE_LINES_SCHEMA,
    "draft_rule_lines": RULE_LINES_SCHEMA,
    "summary_lines": "file_path STRING, line STRING",
    "log_files": "file_path STRING, content BINARY",
    "events": "ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
