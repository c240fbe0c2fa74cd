"""Reshaping helpers that keep a query plan to a single pass over its input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, stack, struct


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter that uses it, which would
    split each log line repeatedly. Wrapping it in a single-row generator blocks the pushdown.
    """
    return df.withColumn(name, stack(lit(1), expr))


def explode_variants(
    df: DataFrame, keep_cols: Sequence[str], variants: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Emit every row once per variant, with ``keep_cols`` and that variant's columns."""
    structs = [
        struct([expr.alias(name) for name, expr in variant.items()])
        for variant in variants
    ]
    return df.select(*keep_cols, inline(array(structs)))
