"""Convert text logs and a rule file to the Parquet tables used by the named queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from habitline.sources import files
from habitline.sources.tables import get_table_path


def write_data_folder(lines: DataFrame, rule_lines: DataFrame, data_dir: str) -> None:
    """Write log lines and rule lines as Parquet tables in a new directory.

    Each log line gets a ``line_id`` that is unique within the directory, but not globally.
    """
    files.require_absent(lines.sparkSession, data_dir)
    rule_lines.write.parquet(get_table_path(data_dir, "host_rule_lines"))
    lines_with_id = lines.select(monotonically_increasing_id().alias("line_id"), "*")
    lines_with_id.write.parquet(get_table_path(data_dir, "click_log_lines"))
