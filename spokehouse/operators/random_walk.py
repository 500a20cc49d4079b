"""Stationary distribution of a random walk with restarts (PageRank)."""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.sources.scratch import materialize


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return damped transition probabilities, plus a zero-probability self-loop per node to carry its state forward."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    transitions = lookup_join(edges, out_weights, ["source"], "inner").select(
        F.col("source").alias("node"),
        "target",
        (F.col("weight") * damping / F.col("leaving")).alias("chance"),
    )
    return union_all(
        [
            transitions,
            nodes.selectExpr(
                "node", "node AS target", "0D AS chance", "true AS carries"
            ),
        ]
    )


def _propagate_residuals(
    state: DataFrame, transitions: DataFrame, residual_cols: list[str]
) -> DataFrame:
    """Propagate the initial residual through the transitions, adding one residual column per step."""
    for prev_col, next_col in zip(residual_cols, residual_cols[1:]):
        passthrough_cols = [
            F.expr(f"max(IF(carries, {name}, NULL)) AS {name}")
            for name in state.columns[1:]
        ]
        by_target = lookup_join(transitions, state, ["node"], "inner").groupBy(
            F.col("target").alias("node")
        )
        state = by_target.agg(
            *passthrough_cols, F.expr(f"sum(chance * {prev_col}) AS {next_col}")
        )
    return state


def _weighted_sum(residual_cols: list[str], weights: np.ndarray) -> Column:
    return reduce(
        add,
        (F.col(name) * float(weight) for name, weight in zip(residual_cols, weights)),
    )


def _solve_extrapolation_weights(
    state: DataFrame, residual_cols: list[str]
) -> np.ndarray:
    """Solve for weights summing to 1 that minimize the combined residual's L2 norm, using the small Gram matrix."""
    inner_products = state.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a in residual_cols for b in residual_cols)
    ).first()
    gram = np.array(inner_products).reshape(len(residual_cols), len(residual_cols))
    base_weights = np.eye(len(residual_cols))[-1]
    diff_matrix = np.diff(np.eye(len(residual_cols)), axis=1)
    coefficients, *_ = np.linalg.lstsq(
        diff_matrix.T @ gram @ diff_matrix,
        -diff_matrix.T @ gram @ base_weights,
        rcond=None,
    )
    return base_weights + diff_matrix @ coefficients


def _select_best_weights(
    state: DataFrame, residual_cols: list[str], *candidates: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights with the smallest L1 residual norm, and their maximum absolute residual at any node."""
    residuals = [F.abs(_weighted_sum(residual_cols, weights)) for weights in candidates]
    norms = state.agg(
        *(
            F.struct(F.sum(residual).alias("total"), F.max(residual).alias("peak"))
            for residual in residuals
        )
    ).first()
    weights, norm = min(zip(candidates, norms), key=lambda pair: pair[1].total or 0.0)
    return weights, norm.peak or 0.0


def compute_stationary_distribution(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    steps_per_pass: int = 8,
) -> DataFrame:
    """Compute each ``node``'s stationary probability (``share``) from edges with ``source``, ``target`` and ``weight``.

    The walk follows an edge with probability ``damping``; otherwise, and at dangling nodes, it restarts at a random
    node. Shares are then proportional to the expected visits of walks that start once at each node and end at their
    first restart. The maximum residual of that count bounds the relative error of every node's visits.

    Each pass propagates the residual several steps and keeps the combination of intermediate estimates that
    minimizes it (reduced rank extrapolation), or the last estimate if that is better. Graphs of loosely connected
    communities, such as separate towns, thus converge in about twenty steps rather than over a hundred.
    """
    transitions = materialize(_build_transitions(nodes, edges, damping))
    residual_cols = [f"wave_{step}" for step in range(steps_per_pass + 1)]
    state = transitions.filter("carries").selectExpr(
        "node", "0D AS visits", f"1D AS {residual_cols[0]}"
    )
    error = 1.0
    while error > tolerance:
        state = materialize(_propagate_residuals(state, transitions, residual_cols))
        weights, error = _select_best_weights(
            state,
            residual_cols,
            np.eye(len(residual_cols))[-1],
            _solve_extrapolation_weights(state, residual_cols),
        )
        visits = F.col("visits") + _weighted_sum(residual_cols, 1 - np.cumsum(weights))
        state = state.select(
            "node",
            visits.alias("visits"),
            _weighted_sum(residual_cols, weights).alias(residual_cols[0]),
        )
    return state.select(
        "node", (F.col("visits") / state.agg(F.sum("visits")).scalar()).alias("share")
    )
