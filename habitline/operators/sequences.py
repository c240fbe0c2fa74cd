"""Per-user clickstream analysis: sessions, dwell time, transitions and referrer chains.

The data can be heavily skewed: one user id may account for much of the log, with many duplicates in
a single second. Window functions therefore never run over raw clicks. Clicks are pre-aggregated per
second or half hour, and adjacent rows are looked up within overlapping day buckets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    last,
    lead,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from habitline.functions.shares import share_of_sum
from habitline.functions.times import DAY_S, period_index
from habitline.functions.urls import strict_host
from habitline.operators.graphs import resolve_roots
from habitline.operators.shaping import explode_variants
from habitline.operators.skew import join_salted, left_join_spread
from habitline.sources.scratch import materialize

# Maximum inactivity gap, in seconds, within a session, transition or referrer chain.
MAX_GAP_S = 1800

# Clicks in the same second are sorted in buckets of this many line ids.
LINE_ID_BUCKET_SIZE = 2**14


def aggregate_click_spans(clicks: DataFrame, *keys: str) -> DataFrame:
    """Aggregate dated clicks by user, half-hour ``slot`` and ``keys``.

    A user's clicks within a slot always belong to the same session.
    """
    slot = period_index(col("epoch_s"), MAX_GAP_S).alias("slot")
    return clicks.groupBy("uid", slot, *keys).agg(
        F.min("epoch_s").alias("start_s"),
        F.max("epoch_s").alias("end_s"),
        count("*").alias("clicks"),
    )


def with_session_start(spans: DataFrame) -> DataFrame:
    """Add ``session_start_s`` to spans ``(uid, start_s, end_s)``, which may overlap."""
    user_window = Window.partitionBy("uid").orderBy("start_s", "end_s")
    prev_max_end_s = F.max("end_s").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col("start_s") - prev_max_end_s > MAX_GAP_S, lit(True))
    marked = spans.withColumn("session_start_s", when(is_new_session, col("start_s")))
    return marked.withColumn(
        "session_start_s", F.max("session_start_s").over(user_window)
    )


def sessionize_clicks(clicks: DataFrame) -> DataFrame:
    """Aggregate dated clicks with ``host`` and ``category`` columns into one row per session."""
    spans = materialize(aggregate_click_spans(clicks, "host", "category"))
    slots = spans.groupBy("uid", "slot").agg(
        F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s")
    )
    slot_sessions = with_session_start(slots).select("uid", "slot", "session_start_s")
    session_aggs = [F.max("end_s").alias("end_s"), F.sum("clicks").alias("clicks")]
    return (
        join_salted(spans, slot_sessions, ["uid", "slot"])
        .groupBy("uid", "session_start_s", "host", "category")
        .agg(*session_aggs)
        .groupBy("uid", col("session_start_s").alias("start_s"))
        .agg(
            *session_aggs,
            count("host").alias("hosts"),
            size(collect_set("category")).alias("n_categories"),
        )
    )


def compute_dwell_time_share(clicks: DataFrame) -> DataFrame:
    """Compute each category's dwell time and its share of the total.

    Dwell time is the number of seconds from a visit to the user's next dated click of any kind.
    """
    category = col("category")
    # Only the last click in a second has dwell time, so one row per second and category is enough.
    per_second = clicks.groupBy("uid", "epoch_s", "category").agg(
        F.max("line_id").alias("line_id")
    )
    user_day_window = Window.partitionBy("uid", "block").orderBy("epoch_s", "line_id")
    gap = lead("epoch_s").over(user_day_window) - col("epoch_s")
    return (
        _assign_overlapping_day_buckets(per_second, -MAX_GAP_S)
        .withColumn("dwell_s", when(gap <= MAX_GAP_S, gap).otherwise(0))
        .filter(~col("is_margin") & category.isNotNull())
        .groupBy(category)
        .agg(F.sum("dwell_s").alias("dwell_s"))
        .withColumn("share", share_of_sum("dwell_s"))
    )


def count_category_transitions(
    visits: DataFrame, bucket_size: int = LINE_ID_BUCKET_SIZE
) -> DataFrame:
    """Count category transitions between consecutive visits, including self-transitions.

    Visits are shuffled once, into line id buckets per user and second, and transitions are counted
    within each bucket. One row per bucket is then used to count transitions between buckets.
    """
    ordered_categories = sort_array(collect_list(struct("line_id", "category")))[
        "category"
    ]
    buckets = visits.groupBy(
        "uid", "epoch_s", expr(f"line_id DIV {bucket_size:d} AS run")
    ).agg(ordered_categories.alias("categories"))
    pairs_expr = """transform(slice(categories, 2, size(categories)), (next, i) ->
        (categories[i] AS from_category, next AS to_category))"""
    pair_counts_expr = """transform(array_distinct(steps), step -> (
        step.from_category AS from_category,
        step.to_category AS to_category,
        size(steps) - size(array_remove(steps, step)) AS transitions))"""
    bucket_counts = buckets.withColumn("steps", expr(pairs_expr)).selectExpr(
        "uid",
        "epoch_s",
        "run",
        "categories[0] AS first",
        "element_at(categories, -1) AS last",
        f"{pair_counts_expr} AS tallies",
    )
    user_day_window = Window.partitionBy("uid", "block").orderBy("epoch_s", "run")
    within_max_gap = lead("epoch_s").over(user_day_window) - col("epoch_s") <= MAX_GAP_S
    boundary_transition = expr(
        "(last AS from_category, next AS to_category, 1 AS transitions)"
    )
    return (
        _assign_overlapping_day_buckets(bucket_counts, -MAX_GAP_S)
        .withColumn("next", when(within_max_gap, lead("first").over(user_day_window)))
        .filter("NOT is_margin")
        .select(inline(concat("tallies", array(boundary_transition))))
        .filter("to_category IS NOT NULL")
        .groupBy("from_category", "to_category")
        .agg(F.sum("transitions").alias("transitions"))
        .withColumn("share", share_of_sum("transitions", "from_category"))
    )


def with_parent_click(clicks: DataFrame) -> DataFrame:
    """Add ``parent``: the user's latest click on the referrer, 1 to 1800 seconds earlier.

    Ties within the same second go to the smallest ``line_id``.
    """
    clicks = clicks.withColumn("referrer", nullif("referrer", lit("")))
    page_variants = [
        {"page": col("url"), "opened_by": col("line_id"), "followers": lit(0)},
        {"page": col("referrer"), "opened_by": lit(None), "followers": lit(1)},
    ]
    page_events = (
        explode_variants(clicks, ["uid", "epoch_s"], page_variants)
        .filter("page IS NOT NULL")
        .groupBy("uid", "page", "epoch_s")
        .agg(
            F.min("opened_by").alias("opened_by"), F.sum("followers").alias("followers")
        )
    )
    lookback_window = (
        Window.partitionBy("uid", "page", "block")
        .orderBy("epoch_s")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_view_s = F.max(when(col("opened_by").isNotNull(), col("epoch_s"))).over(
        lookback_window
    )
    last_view_line_id = last("opened_by", ignorenulls=True).over(lookback_window)
    parents = (
        _assign_overlapping_day_buckets(page_events, MAX_GAP_S)
        .withColumn(
            "parent", when(col("epoch_s") - last_view_s <= MAX_GAP_S, last_view_line_id)
        )
        .filter("NOT is_margin AND followers > 0")
        .selectExpr("uid", "page AS referrer", "epoch_s", "followers", "parent")
    )
    return left_join_spread(
        clicks, parents, ["uid", "referrer", "epoch_s"], "followers"
    )


def find_referrer_chain_roots(clicks: DataFrame) -> DataFrame:
    """Return each dated click's root click, entry host and depth in its referrer chain."""
    entry_host = when(col("parent").isNull(), strict_host(col("url")))
    forest = with_parent_click(
        clicks.select("line_id", "uid", "url", "referrer", "epoch_s")
    ).select(col("line_id").alias("node"), "parent", entry_host.alias("entry_host"))
    return resolve_roots(forest).selectExpr(
        "node AS line_id", "root AS root_line_id", "depth", "entry_host"
    )


def _assign_overlapping_day_buckets(df: DataFrame, offset_s: int) -> DataFrame:
    """Add each row's day as ``block``, copying the row to the day ``offset_s`` away if different.

    The copies are flagged ``is_margin`` and only serve window lookups across day boundaries.
    """
    day_bucket = period_index(col("epoch_s"), DAY_S)
    offset_bucket = period_index(col("epoch_s") + offset_s, DAY_S)
    bucketed = df.withColumn("block", explode(sequence(day_bucket, offset_bucket)))
    return bucketed.withColumn("is_margin", col("block") != day_bucket)
