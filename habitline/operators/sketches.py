"""Approximate aggregations using mergeable sketches whose size is independent of the log size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    size,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from habitline.functions.times import week_start
from habitline.sources.scratch import materialize

# Log2 of the sketch sizes. The standard error is about 1 / sqrt(size): 0.3% and 0.8%.
TOTAL_SKETCH_LG_K = 17
REACH_SKETCH_LG_K = 14

# Pre-merge global sketches into this many groups, so no task merges one sketch per input partition.
NUM_MERGE_GROUPS = 256


def estimate_total_users(clicks: DataFrame) -> DataFrame:
    """Return one row with the exact click count and a HyperLogLog estimate of distinct users."""
    partial_sketches = clicks.groupBy(_merge_group()).agg(
        count("*").alias("clicks"),
        hll_sketch_agg("uid", TOTAL_SKETCH_LG_K).alias("sketch"),
    )
    return partial_sketches.agg(
        coalesce(F.sum("clicks"), lit(0)).alias("clicks"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimated_users"),
    )


def build_daily_reach_sketches(visits: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of users per category and day, at most 16 KB each."""
    sketch = hll_sketch_agg("uid", REACH_SKETCH_LG_K)
    return visits.groupBy("category", "day").agg(sketch.alias("sketch"))


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per category and week from :func:`build_daily_reach_sketches`."""
    return daily_sketches.groupBy(
        "category", week_start(col("day")).alias("week_start")
    ).agg(
        size(collect_set("day")).alias("days_covered"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimated_users"),
    )


def estimate_reach_overlap(visits: DataFrame) -> DataFrame:
    """Estimate the union and intersection user counts for each pair of categories.

    Theta sketches support intersection, which is more accurate than inclusion-exclusion. The
    self-join runs on one sketch per category, so the rule file bounds the number of pairs.
    """
    sketches = materialize(
        visits.groupBy("category", _merge_group())
        .agg(theta_sketch_agg("uid", REACH_SKETCH_LG_K).alias("sketch"))
        .groupBy("category")
        .agg(theta_union_agg("sketch", REACH_SKETCH_LG_K).alias("sketch"))
        .withColumn("place", row_number().over(Window.orderBy("category")))
    )
    left_df = sketches.toDF("category_a", "sketch_a", "place")
    right_df = sketches.filter("place > 1").selectExpr(
        "category AS category_b",
        "sketch AS sketch_b",
        "explode(sequence(1, place - 1)) AS place",
    )
    union_sketch = theta_union("sketch_a", "sketch_b", REACH_SKETCH_LG_K)
    intersection_sketch = theta_intersection("sketch_a", "sketch_b")
    return left_df.join(right_df, "place").select(
        "category_a",
        "category_b",
        theta_sketch_estimate(union_sketch).alias("estimated_either"),
        theta_sketch_estimate(intersection_sketch).alias("estimated_both"),
    )


def find_frequent_urls(clicks: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all URLs with at least ``min_share`` of the clicks, and none below half that share.

    A frequent-items sketch with m entries has an error of at most 3.5 / m of the clicks. It is
    sized to keep the error below ``min_share / 4``, and the cutoff is midway between the bounds.
    """
    max_items_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    partial_sketches = clicks.groupBy(_merge_group()).agg(
        count("*").alias("clicks"),
        expr(f"approx_top_k_accumulate(url, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant so that an empty log, which has no sketch to combine, returns no rows.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        F.sum("clicks").alias("clicks"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged_sketch.selectExpr(
            "clicks", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(col("count") >= col("clicks") * min_share * 0.75)
        .selectExpr("item AS url", "count AS estimated_clicks")
    )


def estimate_activity_quantiles(
    visits: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of visits per user by category, with rank error ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        visits.groupBy("category", "uid")
        .count()
        .groupBy("category")
        .agg(
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("count", probabilities, accuracy).alias("visits"),
            count("*").alias("users"),
        )
    )
    return quantiles.select(
        "category", inline(arrays_zip("percentile", "visits")), "users"
    )


def _merge_group() -> Column:
    return (spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group")
