"""Weighted PageRank by power iteration, with one join and one aggregation per iteration.

Several iterations are batched into one query plan, in which Spark partitions the edges once and reuses
them. The scores are then materialized to truncate the lineage. A hub's incoming contributions are summed
map-side, and adaptive query execution (AQE) splits its outgoing edges across tasks.

The next batch starts from the linear combination of the materialized iterates that minimises the residual
(reduced-rank extrapolation; Sidi, 2008). The weights come from metrics collected during the write, so
this speeds up convergence without an extra pass over the data.

Dangling nodes distribute their score uniformly. That only scales the solution, so it is omitted
from the iterations and restored by normalising at the end.
"""

from __future__ import annotations

import math
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.operators.joins import splittable_join
from markbook.scratch import materialize, materialize_and_measure

STEPS_PER_WRITE = 8

# Columns that hold a node's score at the start of a batch and after each iteration in it.
_TRAIL = [f"score{step}" for step in range(STEPS_PER_WRITE + 1)]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each `node`'s PageRank `score`, with mean 1, from `edges` (`source`, `target`, `weight`) among `nodes`.

    Iteration stops when the maximum relative change in score is at most `tolerance`.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = splittable_join(edges, out_weights, ["source"]).selectExpr(
        "source", "target", "weight / outgoing AS share"
    )
    # A self-loop with a null share keeps each node in every iteration and carries its previous scores forward.
    transitions = materialize(
        transitions.union(nodes.selectExpr("node", "node", "double(NULL)")), "shares"
    )
    score_history = nodes
    current_score = F.lit(1 / (1 - damping))
    last_extrapolation_change = math.inf
    while True:
        score_history = score_history.select("node", current_score.alias(_TRAIL[0]))
        for step in range(1, len(_TRAIL)):
            score_history = _run_iteration(score_history, transitions, damping, step)
        score_history, metrics = materialize_and_measure(
            score_history, "scores", **_convergence_metrics()
        )
        current_score = F.col(_TRAIL[-1])
        if metrics["change"] <= tolerance:
            return score_history.select(
                "node", (current_score / metrics["mean"]).alias("score")
            )
        # Plain power iteration always converges, so extrapolating only when the change has halved cannot stall.
        if metrics["change"] < last_extrapolation_change / 2:
            current_score = _extrapolate_scores(metrics["products"])
            last_extrapolation_change = metrics["change"]


def _run_iteration(
    score_history: DataFrame, transitions: DataFrame, damping: float, step: int
) -> DataFrame:
    previous_scores = [
        F.expr(f"max(if(share IS NULL, {score_col}, NULL)) AS {score_col}")
        for score_col in _TRAIL[:step]
    ]
    contribution_sum = F.zeroifnull(F.sum(F.col("share") * F.col(_TRAIL[step - 1])))
    return (
        splittable_join(
            transitions, score_history.withColumnRenamed("node", "source"), ["source"]
        )
        .groupBy(F.col("target").alias("node"))
        .agg(*previous_scores, (1 + damping * contribution_sum).alias(_TRAIL[step]))
    )


def _convergence_metrics() -> dict[str, Column]:
    """Return aggregates for the final maximum relative `change`, `mean` score and inner `products` of all deltas."""
    deltas = [
        f"({after} - {before}) / greatest({_TRAIL[-1]}, 1D)"
        for before, after in pairwise(_TRAIL)
    ]
    products = [
        f"sum(({min(pair)}) * ({max(pair)}))" for pair in product(deltas, deltas)
    ]
    return {
        "change": F.zeroifnull(F.max(F.abs(F.expr(deltas[-1])))),
        "mean": F.avg(_TRAIL[-1]),
        "products": F.expr(f"array({', '.join(products)})"),
    }


def _extrapolate_scores(products: list[float]) -> Column:
    """Return the linear combination of the iterates, with weights summing to 1, that minimises the residual."""
    gram = np.reshape(products, (STEPS_PER_WRITE, STEPS_PER_WRITE))
    ridge = 1e-12 * gram.trace() * np.eye(STEPS_PER_WRITE)
    weights = np.linalg.solve(gram + ridge, np.ones(STEPS_PER_WRITE))
    weights /= weights.sum()
    return sum(
        F.col(score_col) * weight
        for score_col, weight in zip(_TRAIL[1:], weights.tolist(), strict=True)
    )
