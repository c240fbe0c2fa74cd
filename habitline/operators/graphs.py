"""Iterative graph algorithms implemented with joins and aggregations.

Each runs to convergence and checkpoints its state to shared storage, so recovering from executor
loss is cheap. Joins are skew-aware, so a high-degree node's edges never end up in a single task.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from habitline.operators.shaping import explode_variants
from habitline.operators.skew import find_hot_keys, join_split
from habitline.sources.scratch import materialize

STEPS_PER_PRUNE = 3


def resolve_roots(forest: DataFrame) -> DataFrame:
    """Return each ``node`` of a forest with its ``root``, ``depth`` and the root's other columns.

    ``parent`` is null for roots. Pointer jumping doubles the distance covered in each iteration, so
    a chain of a million nodes takes twenty iterations. Resolved nodes are not rewritten.
    """
    payload_cols = [name for name in forest.columns if name not in ("node", "parent")]
    pointers = forest.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "int(parent IS NOT NULL) AS depth",
        "parent IS NULL AS is_settled",
        *payload_cols,
    )
    results, resolved_lookups = [], []
    while True:
        pointers = materialize(pointers)
        results.append(pointers.filter("is_settled"))
        unresolved = pointers.filter("NOT is_settled").selectExpr(
            "node AS origin", "root AS node", "depth AS covered"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, results).drop("is_settled")
        if len(resolved_lookups) == STEPS_PER_PRUNE:
            # A resolved node that is unreferenced now is never looked up again. Prune these nodes
            # so that a few deep chains do not force a shuffle of the whole forest every iteration.
            resolved = reduce(DataFrame.union, resolved_lookups)
            targets = unresolved.select("node").distinct()
            resolved_lookups = [
                materialize(resolved.join(targets, "node", "left_semi"))
            ]
        lookup = reduce(DataFrame.union, resolved_lookups, pointers)
        resolved_lookups.append(results[-1])
        pointers = join_split(unresolved, lookup, "node").selectExpr(
            "origin AS node",
            "root",
            "covered + depth AS depth",
            "is_settled",
            *payload_cols,
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for undirected ``(source, target)`` edges.

    The root is the smallest node in the component. Each pass attaches nodes to their smallest
    neighbour and contracts the resulting trees into single nodes. Two passes at least halve the
    number of nodes that still have edges, regardless of path length.
    """
    edges = materialize(edges.select("source", "target"))
    levels = []
    while True:
        smaller_neighbour = when(col("target") < col("source"), col("target"))
        symmetric_edges = _symmetrize_edges(edges)
        edges_by_node = symmetric_edges.groupBy(col("source").alias("node"))
        roots = resolve_roots(
            edges_by_node.agg(F.min(smaller_neighbour).alias("parent"))
        ).select("node", "root")
        levels.append(roots)
        hot_keys = find_hot_keys(symmetric_edges, "source")
        with_source_root = join_split(
            edges, roots.toDF("source", "a"), "source", hot_keys
        )
        contracted_edges = (
            join_split(with_source_root, roots.toDF("target", "b"), "target", hot_keys)
            .filter("a != b")
            .selectExpr("least(a, b) AS source", "greatest(a, b) AS target")
        )
        edges = materialize(contracted_edges.distinct())
        if edges.isEmpty():
            break
    components = levels.pop()
    for roots in reversed(levels):
        merged = join_split(
            roots, components.toDF("root", "final_root"), "root", how="left"
        )
        components = merged.select("node", coalesce("final_root", "root").alias("root"))
    return components


def propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate ``(node, label)`` seeds over undirected ``(source, target, weight)`` edges.

    In breadth-first order, each unlabelled node takes the neighbouring label with the highest total
    weight, with ties going to the smallest label. Returns ``(node, label, hops)`` for the nodes
    reached.
    """
    symmetric_edges = _symmetrize_edges(edges, "weight")
    hot_keys = find_hot_keys(symmetric_edges, "source")
    frontiers = [seeds]
    for hops in count(1):
        votes = (
            join_split(
                symmetric_edges,
                frontiers[-1].selectExpr("node AS source", "label"),
                "source",
                hot_keys,
            )
            .groupBy(col("target").alias("node"), "label")
            .agg(F.sum("weight").alias("weight"))
        )
        # A frontier's neighbours can only be in the previous, current or next frontier.
        labelled = reduce(
            DataFrame.union, [frontier.select("node") for frontier in frontiers[-2:]]
        )
        next_frontier = (
            votes.groupBy("node")
            .agg(min_by("label", struct(-col("weight"), "label")).alias("label"))
            .join(labelled, "node", "left_anti")
            .withColumn("hops", lit(hops))
        )
        frontiers.append(materialize(next_frontier))
        if frontiers[-1].isEmpty():
            return reduce(DataFrame.union, frontiers[1:])


def _symmetrize_edges(edges: DataFrame, *keep_cols: str) -> DataFrame:
    """Emit every ``(source, target)`` edge in both directions."""
    source, target = col("source"), col("target")
    directions = [
        {"source": source, "target": target},
        {"source": target, "target": source},
    ]
    return explode_variants(edges, keep_cols, directions)
