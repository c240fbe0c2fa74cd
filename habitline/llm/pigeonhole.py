"""Link 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, such that the
thresholds sum to ``max_distance - m + 1``. Two fingerprints within ``max_distance`` are then within
the threshold in at least one partition. Every fingerprint is indexed by its value in each partition
and probes the values within its own thresholds, which are chosen to minimise the candidate count.
Threshold allocation only affects cost: there are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from habitline.sources.scratch import materialize

BITS = 64

# Larger buckets are split to bound the number of comparisons per entry.
MAX_BUCKET_SIZE = 1024
ENTRIES_PER_SHARD = 250_000

# The cost model tracks this many of the most frequent values and assumes the rest are uniform.
COMMON_VALUES = 512
# Shuffling one entry costs about as much as verifying this many candidates.
ENTRY_COST = 20

_ENTRY_SCHEMA = "fingerprint BIGINT, sought BIGINT, mask BIGINT, is_probe BOOLEAN"


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with ``(value, count)`` pairs for its most frequent values."""

    bits: tuple[int, ...]
    common: tuple[tuple[int, int], ...] = ()

    @property
    def mask(self) -> int:
        """The partition's bitmask as a signed 64-bit integer."""
        return _bits_to_mask(self.bits)

    def flips(self, distance: int) -> np.ndarray:
        """Return every XOR mask that flips exactly ``distance`` of the partition's bits."""
        return np.array(
            [_bits_to_mask(subset) for subset in combinations(self.bits, distance)],
            np.int64,
        )

    def costs(
        self, fingerprints: np.ndarray, total_count: int, max_distance: int
    ) -> np.ndarray:
        """Estimate candidate and probe costs per threshold (starting at -1) and fingerprint."""
        values, counts = np.array(self.common, np.int64).reshape(-1, 2).T
        distances = _hamming_distance((fingerprints & self.mask)[:, None], values)
        count_per_value = (total_count - counts.sum()) / 2.0 ** len(self.bits)
        costs = [np.zeros(len(fingerprints))]
        n_probes = 0.0
        for threshold in range(max_distance + 1):
            n_probes += comb(len(self.bits), threshold)
            n_candidates = (
                distances <= threshold
            ) @ counts + n_probes * count_per_value
            costs.append(n_candidates + (n_probes - 1) * ENTRY_COST)
        return np.array(costs)


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(source, target)`` edges that connect fingerprints within ``max_distance``.

    The input must be materialized and unique on ``fingerprint``. Each shard of buckets (``lane``)
    returns a forest instead of all matching pairs. This preserves the connected components and
    keeps the edge count linear even in a dense cluster.
    """
    spark = fingerprints_df.sparkSession
    total_count = fingerprints_df.count()
    if total_count < 2:
        return spark.range(0).selectExpr("id AS source", "id AS target")
    n_partitions = choose_partition_count(total_count, max_distance)
    bit_groups = group_correlated_bits(
        _compute_bit_correlations(fingerprints_df), n_partitions
    )
    partitions = _build_bit_partitions(fingerprints_df, bit_groups)

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            costs = np.array(
                [part.costs(values, total_count, max_distance) for part in partitions]
            )
            for partition, thresholds in zip(partitions, allocate_thresholds(costs)):
                yield from _generate_entries(partition, values, thresholds)

    entries_df = fingerprints_df.select("fingerprint").mapInArrow(
        emit_entries, _ENTRY_SCHEMA
    )
    n_shards = max(
        total_count * n_partitions // ENTRIES_PER_SHARD,
        spark.sparkContext.defaultParallelism,
    )
    return (
        _split_oversized_buckets(entries_df, max_distance, max_bucket_size)
        .withColumn("lane", pmod("bucket", lit(n_shards)))
        .groupBy("lane")
        .applyInArrow(
            lambda shard: _verify_candidates(shard, max_distance),
            "source BIGINT, target BIGINT",
        )
    )


def group_correlated_bits(
    correlations: np.ndarray, n_groups: int
) -> list[tuple[int, ...]]:
    """Split the bits into groups of nearly equal size, greedily keeping correlated ones together.

    This confines skew from clustered data to a few partitions, which threshold allocation avoids.
    """
    affinity = np.abs(np.nan_to_num(correlations))
    np.fill_diagonal(affinity, 0)
    unassigned = list(range(len(affinity)))
    groups = []
    for remaining_groups in range(n_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_groups):
            scores = affinity[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(scores.argmax()))
        groups.append(tuple(sorted(group)))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and fingerprint by dynamic programming.

    ``costs[p, t + 1, f]`` is the cost of threshold ``t`` in partition ``p`` for fingerprint ``f``.
    The allocations ``t + 1`` must sum to ``max_distance + 1``, the last index of the middle axis.
    """
    n_partitions, n_budgets, n_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(n_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocations = np.full((n_partitions, n_fingerprints), n_budgets - 1)
    for partition in range(n_partitions - 1, 0, -1):
        allocations[partition] = choices[partition - 1][
            allocations[0], np.arange(n_fingerprints)
        ]
        allocations[0] -= allocations[partition]
    return allocations - 1


def choose_partition_count(total_count: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Large corpora get fewer, wider partitions, which keeps buckets small but requires more probes.
    """

    def estimate_cost(n_partitions: int) -> float:
        parts = [
            BitPartition(tuple(bits))
            for bits in np.array_split(range(BITS), n_partitions)
        ]
        sample = np.zeros(1, np.int64)
        costs = np.array(
            [part.costs(sample, total_count, max_distance) for part in parts]
        )
        allocations = allocate_thresholds(costs)[:, 0] + 1
        return costs[range(n_partitions), allocations].sum() + n_partitions * ENTRY_COST

    return min(range(1, max_distance + 2), key=estimate_cost)


def _compute_bit_correlations(fingerprints_df: DataFrame) -> np.ndarray:
    bits = expr(
        f"transform(sequence(0, {BITS - 1}), bit -> double(getbit(fingerprint, bit)))"
    )
    vectors_df = fingerprints_df.select(array_to_vector(bits).alias("bits"))
    return Correlation.corr(vectors_df, "bits").first()[0].toArray()


def _build_bit_partitions(
    fingerprints_df: DataFrame, bit_groups: list[tuple[int, ...]]
) -> list[BitPartition]:
    masked_values = [
        col("fingerprint").bitwiseAND(_bits_to_mask(bits)) for bits in bit_groups
    ]
    top_values = (
        fingerprints_df.select(posexplode(array(masked_values)).alias("group", "value"))
        .groupBy("group", "value")
        .count()
        .orderBy(desc("count"), "group", "value")
        .take(COMMON_VALUES)
    )
    return [
        BitPartition(
            bits, tuple((value, n) for group, value, n in top_values if group == index)
        )
        for index, bits in enumerate(bit_groups)
    ]


def _generate_entries(
    partition: BitPartition, fingerprints: np.ndarray, thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the index and probe entries for one bit partition.

    An entry with ``sought == fingerprint`` is an index entry, and may also be a probe.
    """
    for distance in range(thresholds.max(initial=0) + 1):
        flip_masks = partition.flips(distance)
        is_probe = thresholds >= distance
        should_emit = is_probe | (distance == 0)
        entry_fingerprints = np.repeat(fingerprints[should_emit], len(flip_masks))
        yield pa.record_batch(
            {
                "fingerprint": entry_fingerprints,
                "sought": entry_fingerprints ^ np.tile(flip_masks, should_emit.sum()),
                "mask": np.full(len(entry_fingerprints), partition.mask),
                "is_probe": np.repeat(is_probe[should_emit], len(flip_masks)),
            }
        )


def _split_oversized_buckets(
    entries_df: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Add a ``bucket`` column, splitting oversized buckets by reapplying the pigeonhole principle.

    Matching entries agree on at least one of ``max_distance + 1`` slices of the unmasked bits.
    """
    mask, finalized_dfs = col("mask"), []
    bucket = xxhash64(mask, mask.bitwiseAND(col("sought")))
    while True:
        entries_df = materialize(entries_df.withColumn("bucket", bucket))
        oversized_df = materialize(
            entries_df.groupBy("bucket", "mask")
            .agg(count("*").alias("size"), bool_or("is_probe").alias("is_probed"))
            .filter(
                (col("size") > max_bucket_size)
                & (BITS - bit_count(mask) > max_distance)
            )
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, entries_df)
        finalized_dfs.append(entries_df.join(oversized_df, "bucket", "left_anti"))
        masks_df = oversized_df.filter("is_probed").select(
            "bucket", _refine_masks(max_distance + 1)
        )
        entries_df = (
            entries_df.join(masks_df, "bucket")
            .withColumn("mask", explode("masks"))
            .drop("masks")
        )


def _refine_masks(n_slices: int) -> Column:
    unmasked_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit(mask, bit) = 0)"
    return expr(f"""transform(sequence(0, {n_slices - 1}), slice -> aggregate(
            filter({unmasked_bits}, (bit, i) -> i % {n_slices} = slice),
            mask,
            (wider, bit) -> wider | shiftleft(1L, bit))) AS masks""")


def _verify_candidates(shard: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with its bucket's index entries and merge matches using union-find."""
    shard = shard.sort_by("bucket")
    fingerprints = shard["fingerprint"].to_numpy()
    buckets = shard["bucket"].to_numpy()
    index_entries = np.flatnonzero(fingerprints == shard["sought"].to_numpy())
    probes = np.flatnonzero(shard["is_probe"].to_numpy())
    cursors = np.searchsorted(buckets[index_entries], buckets[probes], side="left")
    ends = np.searchsorted(buckets[index_entries], buckets[probes], side="right")
    unique_values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_values))
    while (is_active := cursors < ends).any():
        probes = probes[is_active]
        cursors = cursors[is_active]
        ends = ends[is_active]
        candidates = index_entries[cursors]
        is_match = (
            _hamming_distance(fingerprints[probes], fingerprints[candidates])
            <= max_distance
        )
        roots = _union_sets(roots, nodes[probes[is_match]], nodes[candidates[is_match]])
        cursors += 1
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"source": unique_values[non_roots], "target": unique_values[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``(left, right)`` pair in a fully compressed union-find forest."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _bits_to_mask(bits: tuple[int, ...]) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in map(int, bits))
