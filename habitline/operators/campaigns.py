"""Search term attribution and reach planning for category audiences."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    struct,
)

from habitline.functions.shares import share_of_sum
from habitline.functions.urls import extract_search_term
from habitline.operators.activity import (
    MIN_DAYS,
    build_day_masks,
    count_active_days,
    is_member,
    compute_reach,
)
from habitline.operators.shaping import with_column_evaluated_once
from habitline.operators.skew import join_split
from habitline.sources.scratch import materialize

MAX_PLAN_HOSTS = 10


def aggregate_search_terms(visits: DataFrame) -> DataFrame:
    """Count ``clicks`` and ``users`` per category and term, with the ``share`` of the term's clicks."""
    searches = with_column_evaluated_once(
        visits, "term", extract_search_term(col("referrer"))
    ).filter("term != ''")
    return compute_reach(searches, "category", "term").withColumn(
        "share", share_of_sum("clicks", "term")
    )


def build_reach_plan(
    clicks: DataFrame, places: int = MAX_PLAN_HOSTS, min_days: int = MIN_DAYS
) -> DataFrame:
    """Greedily select up to ``places`` hosts per category by incremental reach among its members.

    ``clicks`` have a ``host`` and nullable ``category`` and ``day`` columns. Each iteration processes
    all categories at once and removes the members it has reached.
    """
    masks = materialize(build_day_masks(clicks, ["uid", "host", "category"]))
    members = materialize(
        masks.filter("category IS NOT NULL")
        .groupBy("uid", "category", "block")
        .agg(bit_or("day_mask").alias("day_mask"))
        .groupBy("uid", "category")
        .agg(count_active_days())
        .filter(is_member(min_days))
        .groupBy("uid")
        .agg(collect_list("category").alias("categories"))
    )
    category = explode("categories").alias("category")
    unreached = join_split(masks.select("uid", "host").distinct(), members, "uid")
    unreached = unreached.select(category, "uid", "host")
    steps = []
    for rank in range(1, places + 1):
        unreached = materialize(unreached)
        best_hosts = materialize(
            unreached.groupBy("category", "host")
            .count()
            .groupBy("category", lit(rank).alias("place"))
            .agg(
                min_by("host", struct(-col("count"), "host")).alias("host"),
                F.max("count").alias("added_users"),
            )
        )
        steps.append(best_hosts)
        if best_hosts.isEmpty():
            break
        reached = unreached.join(best_hosts, ["category", "host"], "left_semi")
        unreached = unreached.join(reached, ["category", "uid"], "left_anti")

    cumulative_reach = F.sum("added_users").over(
        Window.partitionBy("category").orderBy("place")
    )
    return (
        reduce(DataFrame.union, steps)
        .join(members.select(category).groupBy("category").count(), "category")
        .withColumns(
            {
                "reached_users": cumulative_reach,
                "share": cumulative_reach / col("count"),
            }
        )
        .drop("count")
    )
