"""Resample sources to target mixture weights, capping the number of epochs per source."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from habitline.llm.joins import fits_broadcast, wrap_rows
from habitline.llm.text import text_or_empty, split_words
from habitline.operators.skew import (
    find_hot_keys,
    join_split,
    with_distributed_row_number,
)
from habitline.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Mixture settings: source weights and the word budget as a multiple of the corpus size."""

    weigh: WeightFunction
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    weight = coalesce(
        *[
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ],
        lit(float(default)),
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumn("all", lit(0))
        ranked = with_distributed_row_number(
            keyed, "all", [asc_nulls_last("source")], "place"
        )
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        weight = get(lit([float(w) for w in weights]), weight_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def compute_copy_counts(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` per row. Sizes are in words.

    A source's ``target`` is its weighted share of the budget, capped at ``max_epochs`` times its
    size. Each document gets one copy per full epoch. The remainder is sampled in seeded random
    order, stopping closest to the target, so the error is at most half a document.

    A null source is its own group, and a source with no words gets no copies. The order depends
    only on seed, id and text, so it is deterministic, ids may be null, and duplicate rows are
    sampled together.
    Null text is treated as empty, other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = _compute_document_sizes(documents, config.seed)
    hot_sources = find_hot_keys(doc_sizes, "key")
    joined = join_split(
        doc_sizes,
        _build_sampling_plan(doc_sizes, config, hot_sources),
        "key",
        hot_sources,
    )
    return joined.select(
        "doc_id", "source", "size", "source_size", "target", _copy_count()
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row unchanged, the number of times given by :func:`compute_copy_counts`."""
    doc_sizes = _compute_document_sizes(documents, config.seed)
    hot_sources = find_hot_keys(doc_sizes, "key")
    wrapped = wrap_rows(documents, _sampling_key_columns(config.seed))
    plan = _build_sampling_plan(doc_sizes, config, hot_sources)
    if fits_broadcast(plan):
        joined = wrapped.join(broadcast(plan), "key")
    else:
        joined = join_split(wrapped, plan, "key", hot_sources)
    return joined.select("row", explode(array_repeat(lit(0), _copy_count()))).select(
        "row.*"
    )


def solve_water_filling(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """Return the level (words per unit of ``weight``) at which capped targets sum to the budget.

    Each iteration caps the sources that exceed ``max_epochs`` at the current level and redistributes
    the excess, which raises the level. If every source is capped, the budget is not reached.
    """
    size = col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > size * max_epochs
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size), F.sum(when(is_capped, size)), F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_weight:
            return level
        next_level = (
            budget * total_size - max_epochs * (capped_size or 0)
        ) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level


def _sampling_key_columns(seed: int) -> list[Column]:
    """Return a non-null join key and the seeded hash that determines the sampling order."""
    key = coalesce(concat(lit("="), col("source")), lit(""))
    return [key.alias("key"), xxhash64(lit(seed), "doc_id", "text").alias("draw")]


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    return materialize(
        documents.select("doc_id", "source", size, *_sampling_key_columns(seed))
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, config: MixConfig, hot_sources: list
) -> DataFrame:
    """Compute each source's target, number of full ``epochs`` and partial epoch cutoff.

    A source with ``n`` documents is hashed into ``sqrt(n)`` buckets. The cutoff is found with one
    cumulative sum across buckets and another within a single bucket, so no task processes more
    than about ``sqrt(n)`` of the source's rows.
    """
    size = F.sum("size").alias("size")
    sources = doc_sizes.groupBy("key", "source").agg(
        F.sum("size").alias("source_size"), ceil(sqrt(count("*"))).alias("n_piles")
    )
    sources = materialize(config.weigh(materialize(sources)).drop("source"))
    level = solve_water_filling(sources, config.budget, config.max_epochs)
    target = least(col("weight") * level, col("source_size") * float(config.max_epochs))
    targets = (
        sources.withColumn("target", target)
        .withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("lacking", expr("target - epochs * source_size"))
    )

    docs_with_targets = join_split(doc_sizes, targets, "key", hot_sources)
    buckets = docs_with_targets.groupBy("key", "n_piles", "lacking", _sampling_bucket())
    cutoff_buckets = materialize(
        _compute_remaining_quota(buckets.agg(size), "pile")
        .filter("0 < lacking AND lacking <= size")
        .selectExpr("key", "n_piles", "pile AS last_pile", "lacking")
    )
    candidates = join_split(doc_sizes, cutoff_buckets, "key", hot_sources).filter(
        _sampling_bucket() == col("last_pile")
    )
    cutoffs = (
        _compute_remaining_quota(
            candidates.groupBy("key", "last_pile", "lacking", "draw").agg(size), "draw"
        )
        .groupBy("key", "last_pile")
        .agg(expr("max(draw) FILTER (WHERE size < 2 * lacking) AS last_draw"))
    )
    return materialize(targets.join(cutoffs, "key", "left"))


def _compute_remaining_quota(group_sizes: DataFrame, order_col: str) -> DataFrame:
    """Subtract the total size of a source's preceding groups from its quota (``lacking``)."""
    running_total = F.sum("size").over(Window.partitionBy("key").orderBy(order_col))
    return group_sizes.withColumn(
        "lacking", col("lacking") - (running_total - col("size"))
    )


def _sampling_bucket() -> Column:
    return pmod("draw", "n_piles").alias("pile")


def _copy_count() -> Column:
    bucket = _sampling_bucket()
    cutoff_bucket = col("last_pile")
    is_sampled = (bucket < cutoff_bucket) | (
        (bucket == cutoff_bucket) & (col("draw") <= col("last_draw"))
    )
    return (
        (col("epochs") + when(is_sampled, 1).otherwise(0)).cast("int").alias("copies")
    )
