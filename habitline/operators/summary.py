"""Merge the text output of earlier runs, which mixes membership lines with unkeyed user totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    raise_error,
    size,
    when,
)

from habitline.functions.text import split_fields, parse_strict_long
from habitline.operators.shaping import with_column_evaluated_once

# The report key under which user totals are summed.
TOTAL_KEY = "AllUIDCount"


def parse_summary_lines(lines: DataFrame) -> DataFrame:
    """Parse two-field lines into ``category`` and ``uid``, and single integers into ``total``.

    ``is_bad_total`` flags single-field lines that are not a valid 64-bit integer.
    """
    n_fields = size("_fields")
    first_field = get("_fields", 0)
    total = when(n_fields == 1, parse_strict_long(first_field))
    columns = {
        "category": when(n_fields == 2, first_field),
        "uid": when(n_fields == 2, get("_fields", 1)),
        "total": total,
        "is_bad_total": (n_fields == 1) & total.isNull(),
    }
    split_lines = with_column_evaluated_once(
        lines, "_fields", split_fields(col("line"))
    )
    return split_lines.withColumns(columns).drop("_fields")


def member_lines(lines: DataFrame) -> DataFrame:
    """Return ``(category, uid)`` for every membership line, including duplicates."""
    return (
        parse_summary_lines(lines)
        .filter("category IS NOT NULL")
        .select("category", "uid")
    )


def sum_partial_totals(lines: DataFrame) -> DataFrame:
    """Sum the user totals into one ``(category, users)`` row, or no rows if there are none."""
    return (
        parse_summary_lines(lines)
        .filter("total IS NOT NULL")
        .groupBy(lit(TOTAL_KEY).alias("category"))
        .agg(_exact_sum(col("total")).alias("users"))
    )


def merge_summary_with_error_count(lines: DataFrame) -> DataFrame:
    """Return the merged summary, plus a null-category row counting the dropped ``bad_totals``."""
    is_total = col("total").isNotNull()
    key = when(is_total, TOTAL_KEY).otherwise(col("category"))
    return (
        parse_summary_lines(lines)
        .groupBy(key.alias("category"))
        .agg(
            _exact_sum(coalesce("total", lit(1))).alias("users"),
            count_if("is_bad_total").alias("bad_totals"),
        )
    )


def merged_summary(lines: DataFrame) -> DataFrame:
    """Return ``(category, users)``, counting membership lines and summing total lines."""
    return (
        merge_summary_with_error_count(lines)
        .filter("category IS NOT NULL")
        .select("category", "users")
    )


def audit_summary_inputs(lines: DataFrame) -> DataFrame:
    """Report the summary contribution and dropped line count for each ``file_path``."""
    is_dropped = col("category").isNull() & col("total").isNull()
    return (
        parse_summary_lines(lines)
        .groupBy("file_path")
        .agg(
            count("category").alias("member_lines"),
            count_distinct("category", "uid").alias("distinct_members"),
            count("total").alias("total_lines"),
            _exact_sum(coalesce("total", lit(0))).alias("total_sum"),
            count_if(is_dropped).alias("dropped_lines"),
        )
    )


def _exact_sum(value: Column) -> Column:
    """Sum values, failing only if the result overflows 64 bits, in any row order or ANSI mode."""
    decimal_sum = F.sum(value.cast("decimal(28, 0)"))
    return coalesce(
        decimal_sum.try_cast("long"),
        raise_error("a sum of user totals exceeds 64 bits"),
    )
