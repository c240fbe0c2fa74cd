"""PageRank with a guaranteed error bound, checkpointed after each sweep of a few iterations."""

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, struct

from habitline.operators.shaping import explode_variants
from habitline.operators.skew import left_join_spread
from habitline.sources.scratch import materialize

EDGES_PER_SALT_BUCKET = 20_000
STEPS_PER_SWEEP = 8

# Columns holding a node's residual at the start of a sweep and after each iteration.
_RESIDUALS = [f"residual_{step}" for step in range(STEPS_PER_SWEEP + 1)]


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 9e-4,
    edges_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Return ``(node, score)`` for ``(source, target, weight)`` edges, to a relative ``tolerance``.

    The scores solve ``mass = 1 + damping * inflow(mass)`` and are normalized to sum to 1, which
    also handles dangling nodes. If no node's residual in that equation exceeds e, every mass is
    within a factor of 1 +- e of its limit, so the convergence check guarantees the error bound.
    """
    transitions = materialize(_build_transitions(edges, damping, edges_per_lane))
    state = transitions.filter("is_carrier").selectExpr(
        "source AS node", "lanes", "0D AS mass", "1D AS residual_0"
    )
    if state.isEmpty():
        return state.selectExpr("node", "mass AS score")
    while True:
        state, max_residual = _compute_next_state(
            materialize(_run_power_iterations(state, transitions))
        )
        if max_residual <= tolerance / (2 + tolerance):
            total_mass = state.agg(F.sum("mass")).scalar()
            return state.select("node", (F.col("mass") / total_mass).alias("score"))


def _build_transitions(
    edges: DataFrame, damping: float, edges_per_lane: int
) -> DataFrame:
    """Compute the ``fraction`` of its source's mass that each edge transfers.

    A high-degree node's edges are salted into buckets (``lane``) that join independently. Each node
    also gets a zero-weight self-loop that carries its state into the next iteration.
    """
    edges = materialize(edges)
    endpoints = [
        {"source": F.col("source"), "weight": F.col("weight")},
        {"source": F.col("target"), "weight": lit(None)},
    ]
    nodes = (
        explode_variants(edges, [], endpoints)
        .groupBy("source")
        .agg(count("weight").alias("degree"), F.sum("weight").alias("out_weight"))
        .withColumn("lanes", expr(f"int(degree DIV {edges_per_lane:d}) + 1"))
    )
    transitions = left_join_spread(edges, nodes, ["source"], "degree").select(
        "source",
        pmod(F.hash("target"), "lanes").alias("lane"),
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("fraction"),
        lit(False).alias("is_carrier"),
        "lanes",
    )
    return transitions.union(
        nodes.selectExpr("source", "0", "source", "0D", "true", "lanes")
    )


def _run_power_iterations(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate residuals along the edges for one sweep, adding a column per iteration."""
    for step in range(1, STEPS_PER_SWEEP + 1):
        state_cols = ["lanes", "mass", *_RESIDUALS[:step]]
        state_exprs = [
            f"max(if(is_carrier, {name}, NULL)) AS {name}" for name in state_cols
        ]
        inflow_expr = f"sum(fraction * {_RESIDUALS[step - 1]}) AS {_RESIDUALS[step]}"
        state = (
            state.selectExpr(
                "*", "node AS source", "explode(sequence(0, lanes - 1)) AS lane"
            )
            .join(transitions.drop("lanes"), ["source", "lane"])
            .groupBy(F.col("target").alias("node"))
            .agg(*map(expr, [*state_exprs, inflow_expr]))
        )
    return state


def _compute_next_state(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return the next state and its maximum absolute residual.

    Extrapolation roughly halves the number of sweeps, but only the last power iteration is
    guaranteed to make progress, so the candidate with the smaller L1 residual is used.
    """
    last_step_weights = np.eye(len(_RESIDUALS))[-1]
    candidates = [last_step_weights, _extrapolation_weights(iterates)]
    abs_residuals = [F.abs(_weighted_residual_sum(weights)) for weights in candidates]
    norms = iterates.agg(
        *[struct(F.sum(col), F.max(col)) for col in abs_residuals]
    ).first()
    weights, (_, max_residual) = min(
        zip(candidates, norms), key=lambda candidate: candidate[1]
    )

    # The mass after iteration j includes all residuals before j.
    mass = F.col("mass") + _weighted_residual_sum(1 - np.cumsum(weights))
    residual = _weighted_residual_sum(weights)
    return (
        iterates.select(
            "node", "lanes", mass.alias("mass"), residual.alias("residual_0")
        ),
        max_residual,
    )


def _extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Return reduced rank extrapolation weights, which sum to 1 and minimize the L2 residual."""
    size = len(_RESIDUALS)
    index_pairs = list(combinations_with_replacement(range(size), 2))
    dot_products = iterates.selectExpr(
        [f"sum({_RESIDUALS[i]} * {_RESIDUALS[j]})" for i, j in index_pairs]
    ).first()
    gram = np.zeros((size, size))
    for (i, j), product in zip(index_pairs, dot_products):
        gram[i, j] = gram[j, i] = product

    *earlier, last = np.eye(size)
    directions = np.array(earlier) - last
    coeffs = np.linalg.lstsq(
        directions @ gram @ directions.T, -directions @ gram @ last, rcond=None
    )[0]
    return last + coeffs @ directions


def _weighted_residual_sum(weights: np.ndarray) -> Column:
    return reduce(
        add, [F.col(name) * float(weight) for name, weight in zip(_RESIDUALS, weights)]
    )
