"""Join and ranking operators for skewed data."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from habitline.sources.scratch import materialize

# Maximum number of hot keys to broadcast, and minimum row count for a key to be considered hot.
HOT_KEYS = 1000
MIN_HOT_ROWS = 20_000

_UNSALTED = -1


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent values of ``key`` that have enough rows to skew a shuffle."""
    hot_key_counts = df.groupBy(key).count().filter(col("count") >= MIN_HOT_ROWS)
    return [row[0] for row in hot_key_counts.orderBy(desc("count")).take(HOT_KEYS)]


def join_split(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: list | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` with non-null keys to a ``lookup`` that has at most one row per key.

    Only the lookup rows for hot keys are broadcast, which avoids shuffling their fact rows.
    Both inputs are scanned more than once, so they should be materialized. Use
    :func:`left_join_spread` if ``facts`` is expensive to recompute.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(facts, key)
    if not hot_keys:
        return facts.join(lookup, key, how)
    is_hot = col(key).isin(hot_keys)
    hot_joined = facts.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key, how)
    return hot_joined.union(facts.filter(~is_hot).join(lookup, key, how))


def join_salted(
    facts: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join distinct ``facts`` to ``right_df``, which may have multiple rows per key.

    Hot keys are salted into buckets of about ``MIN_HOT_ROWS`` fact rows, and matching ``right_df``
    rows are replicated to each bucket. ``facts`` is scanned twice, so it should be materialized.
    """
    keys = list(keys)
    salt_counts = materialize(
        facts.groupBy(keys)
        .agg(ceil(count("*") / MIN_HOT_ROWS).alias("_lanes"))
        .filter("_lanes > 1")
        .orderBy(desc("_lanes"), *keys)
        .limit(HOT_KEYS)
    )
    if salt_counts.isEmpty():
        return facts.join(right_df, keys)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(salt_counts), keys, "left")
            .withColumn("_lane", salt)
            .drop("_lanes")
        )

    num_salts = coalesce("_lanes", lit(1))
    salted_facts = with_salt(facts, pmod(xxhash64(*facts.columns), num_salts))
    replicated_right = with_salt(right_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(replicated_right, [*keys, "_lane"]).drop("_lane")


def left_join_spread(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Left-join ``facts`` to a ``lookup`` of any size that has one row per fact key.

    The lookup's ``weight`` column must increase with the key's fact row count. The top ``HOT_KEYS``
    keys by weight are resolved with a broadcast join. Fact rows with a hot or null key are then
    salted so that the shuffle spreads them across partitions. Every other key holds less than
    ``1 / HOT_KEYS`` of the fact rows and is resolved by the regular join.
    """
    value_cols = [name for name in lookup.columns if name not in (*keys, weight)]
    # Materialize the salt column, or constant folding would remove it from the join keys.
    lookup = materialize(lookup.withColumn("_salt", lit(_UNSALTED)))
    hot_lookup = lookup.orderBy(desc(weight), *keys).limit(HOT_KEYS)
    hot_lookup = hot_lookup.select(*keys, struct(value_cols).alias("_hot"))
    full_lookup = lookup.select(*keys, "_salt", struct(value_cols).alias("_ordinary"))

    needs_salt = reduce(
        or_, [col(key).isNull() for key in keys], col("_hot").isNotNull()
    )
    joined = (
        facts.join(broadcast(hot_lookup), list(keys), "left")
        .withColumn(
            "_salt", when(needs_salt, spark_partition_id()).otherwise(_UNSALTED)
        )
        .join(full_lookup, [*keys, "_salt"], "left")
    )
    lookup_values = coalesce("_hot", "_ordinary")
    return joined.select(
        *facts.columns, *[lookup_values[name].alias(name) for name in value_cols]
    )


def with_group_size(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add the row count per key, avoiding a window that would send a key's rows to one task.

    ``df`` is scanned twice, so it should be materialized.
    """
    group_sizes = df.groupBy(key).agg(
        count("*").alias(name), count("*").alias("_weight")
    )
    return left_join_spread(df, group_sizes, [key], "_weight")


def with_distributed_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add 1-based row numbers within a few large groups, without limiting each group to one task.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the row counts
    per partition and group pass through a window, to compute the offsets.
    """
    sort_cols = [col(group_col), *order_by]
    numbered = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_task": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy("_task")
    )
    offsets = (
        numbered.groupBy(group_col, "_task")
        .agg(count("*").alias("_size"), F.max("_serial").alias("_last"))
        .select(group_col, "_task", (cumulative_count - col("_last")).alias("_offset"))
    )
    return numbered.join(offsets, [group_col, "_task"]).select(
        *df.columns, (col("_serial") + col("_offset")).alias(name)
    )
