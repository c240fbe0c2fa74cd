"""Window expressions for totals and shares over report rows.

Use these only on aggregated rows whose cardinality is bounded by the rule file or the calendar,
where they avoid a second scan of the log. Never apply them at click, user or host grain.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when


def share_of_sum(column: str, *partition_cols: str) -> Column:
    """Divide the column by its sum over the window partition; null if the sum is 0."""
    return try_divide(
        col(column), F.sum(column).over(Window.partitionBy(*partition_cols))
    )


def value_in_row(column: str, condition: Column, *partition_cols: str) -> Column:
    """Copy the value from the row matching ``condition`` (e.g. a total) across its partition."""
    return F.max(when(condition, col(column))).over(Window.partitionBy(*partition_cols))
