"""Weighted PageRank: the stationary distribution of a random walk over a graph.

Teleportation is uniform, so the scores are proportional to the solution of ``x = 1 + A x``, where
``A`` is the transition matrix scaled by ``damping``. Dangling nodes then need no special handling
and no global sum per step.

Fixed-point iteration needs about 130 joins for nine digits of precision. Instead, each pass runs
several steps in one query plan and combines them with weights that minimise the residual (restarted
GMRES), which needs less than half as many. Only a small matrix of dot products is collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    when,
)

from castmart.functions import sum_or_zero
from castmart.operators.skew import (
    SALT_COLUMN,
    ROWS_PER_SALT,
    add_salt,
    find_hot_keys,
    replicate_per_salt,
    salted_join,
)
from castmart.session import release_materialized, materialize, settings

# The steps of a pass are identical and already balanced, so plan once and reuse the generated code.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    steps_per_pass: int = 18,
    hub_edges: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return each ``node`` with its PageRank as ``share``. Shares are positive and sum to 1.

    ``nodes`` has one column. ``edges`` has one row per source and target, with a positive weight
    as its third column, and is read twice. With probability ``damping`` the walk follows an edge
    in proportion to its weight; otherwise, or from a dangling node, it teleports to any node. The
    maximum residual bounds the relative error of every share and must fall to ``tolerance``.
    Raises ``ArithmeticError`` if the residuals stop decreasing before then.

    Each step takes one shuffle. If any node's out-degree exceeds ``hub_edges``, its edges are
    salted and each step takes a second shuffle.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the walk converges only for 0 <= damping < 1 and a positive tolerance"
        )
    steps = [f"step_{i}" for i in range(steps_per_pass + 1)]
    state = nodes.toDF("node").withColumns({"visits": lit(0.0), "residual": lit(1.0)})
    transitions = materialize(
        _build_transitions(state, edges.toDF("node", "target", "weight"), damping)
    )
    hubs = materialize(find_hot_keys(transitions, ["node"], hub_edges))
    if hubs.isEmpty():
        hubs, join_keys = None, ["node"]
    else:
        transitions = add_salt(transitions, ["node"], ["target"], hubs)
        join_keys = ["node", SALT_COLUMN]
    # Shuffle and sort once for all steps. Lost blocks are recomputed from the materialized data.
    transitions = (
        transitions.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
    )
    try:
        prev_propagated, prev_l1_norm = None, math.inf
        while True:
            with settings(nodes.sparkSession, _STATIC_PLAN_CONF):
                propagated = materialize(
                    _propagate_residual(state, steps, transitions, hubs)
                )
            if prev_propagated:
                release_materialized(prev_propagated)
            state, (l1_norm, max_residual, total_visits) = _best_combination(
                propagated, steps
            )
            if not max_residual or max_residual <= tolerance:
                return state.select(
                    "node", (col("visits") / (total_visits or 1.0)).alias("share")
                )
            if not l1_norm < prev_l1_norm:
                raise ArithmeticError(
                    f"the walk stalled at a residual of {max_residual}"
                )
            prev_propagated, prev_l1_norm = propagated, l1_norm
    finally:
        transitions.unpersist()


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return the edges with their damped transition probabilities as ``chance``.

    Each node also gets a self-loop with a null ``chance``, which carries its history between steps.
    """
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("leaving"))
    probability = (damping * col("weight") / col("leaving")).alias("chance")
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(None).alias("chance")
    )
    joined = salted_join(edges, out_weights, ["node"], ["target"])
    return joined.select("node", "target", probability).unionByName(self_loops)


def _propagate_residual(
    state: DataFrame,
    steps: Sequence[str],
    transitions: DataFrame,
    hubs: DataFrame | None,
) -> DataFrame:
    """Return ``visits``, the residual as ``step_0``, and its value after n hops as ``step_n``.

    Only the latest mass is propagated along the edges. Earlier values stay in a per-node array.
    """
    history = when(col("chance").isNull(), array_append("past", col("mass")))
    state = state.select(
        "node", array("visits").alias("past"), col("residual").alias("mass")
    )
    for _ in steps[1:]:
        sources = replicate_per_salt(state, ["node"], hubs) if hubs else state
        messages = sources.join(transitions, sources.drop("past", "mass").columns)
        state = messages.groupBy(col("target").alias("node")).agg(
            flatten(collect_list(history)).alias("past"),
            sum_or_zero(col("chance") * col("mass")).alias("mass"),
        )
    history_cols = [col("past")[i] for i in range(len(steps))]
    return state.select("node", *history_cols, "mass").toDF("node", "visits", *steps)


def _best_combination(
    walked: DataFrame, steps: Sequence[str]
) -> tuple[DataFrame, list[float]]:
    """Return the next state, with the L1 and max norms of its residual and its total visits.

    Summing the steps with unit weights always reduces the L1 norm, so it is the fallback whenever
    the fitted weights do worse. This guarantees convergence on every graph.
    """
    fitted = _fit_step_weights(walked, steps)
    candidates = [
        _combine_steps(weights, steps) for weights in (fitted, np.ones_like(fitted))
    ]
    metrics = walked.agg(
        *[
            array(F.sum(F.abs(residual)), F.max(F.abs(residual)), F.sum(visits))
            for visits, residual in candidates
        ]
    ).first()
    best_index = metrics.index(min(metrics))
    visits, residual = candidates[best_index]
    next_state = walked.select(
        "node", visits.alias("visits"), residual.alias("residual")
    )
    return next_state, metrics[best_index]


def _fit_step_weights(walked: DataFrame, steps: Sequence[str]) -> np.ndarray:
    """Fit the step weights that minimise the residual by least squares.

    Adding step i to the visits reduces the residual by ``step i - step i+1``.
    """
    gains = [f"{step} - {next_step}" for step, next_step in pairwise(steps)]
    exploded = walked.selectExpr(
        "*", f"posexplode(array({', '.join(gains)})) AS (number, gain)"
    )
    dot_products = [expr(f"sum(gain * ({other}))") for other in [*gains, steps[0]]]
    system = np.zeros((len(gains), len(dot_products)))
    for i, *sums in exploded.groupBy("number").agg(*dot_products).collect():
        system[i] = sums
    gram, rhs = system[:, :-1], system[:, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), rhs / scale, rcond=1e-15)[0]
        / scale
    )


def _combine_steps(weights: np.ndarray, steps: Sequence[str]) -> tuple[Column, Column]:
    """Return expressions for the visits and the residual after adding the weighted steps."""

    def build_weighted_sum(factors: np.ndarray) -> str:
        return " + ".join(
            f"{factor:.17e} * {step}" for factor, step in zip(factors, steps)
        )

    residual_weights = np.append(1.0, weights) - np.append(weights, 0.0)
    return expr(f"visits + {build_weighted_sum(weights)}"), expr(
        build_weighted_sum(residual_weights)
    )
