"""Weighted PageRank on a graph partitioned into disconnected blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline import limits
from faultline.operators.expand import pickle_by_value
from faultline.operators.groups import apply_by_key_size
from faultline.operators.joins import skew_join, with_group_aggregates
from faultline.workspace import materialize

# Number of iterations after which a large block's scores are materialized and checked for convergence.
_STEPS_PER_PASS = 6


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute a ``score`` per ``node`` from edges with columns ``source``, ``target``, ``weight`` and ``block``.

    A node's score is 1 - damping, plus damping times its incoming contributions: each node distributes its
    score across its targets by edge weight. Scores are not normalised, and each has a relative error of at most
    ``tolerance``.

    All edges of a node must be in the same block. Convergence can take over a hundred iterations, so blocks of at
    most ``limits.PAIRS_PER_TASK`` edges are each solved within a single task. Larger blocks use a join per iteration.
    """
    damped_weight = (damping * F.col("weight") / F.col("outflow")).alias("share")
    edges = with_group_aggregates(edges, ["source"], outflow=F.sum("weight"))
    edges = materialize(edges.select("block", "source", "target", damped_weight))
    rank_block = pickle_by_value(
        lambda block: _pagerank_local(block, damping, tolerance)
    )
    return apply_by_key_size(
        edges,
        ["block"],
        small=lambda subset: subset.groupBy("block").applyInArrow(
            rank_block, "node bigint, score double"
        ),
        large=lambda subset: _pagerank_distributed(
            materialize(subset.drop("block")), damping, tolerance
        ),
        limit=limits.PAIRS_PER_TASK,
    )


def _pagerank_local(edges: pa.Table, damping: float, tolerance: float) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        [edges["source"].to_numpy(), edges["target"].to_numpy()], return_inverse=True
    )
    (sources, targets), damped_weights = (
        endpoint_indices.reshape(2, -1),
        edges["share"].to_numpy(),
    )
    scores = np.zeros(len(nodes))
    residuals = np.full(len(nodes), 1 - damping)
    while residuals.max() > tolerance * (1 - damping):
        scores += residuals
        residuals = np.bincount(
            targets, residuals[sources] * damped_weights, len(nodes)
        )
    return pa.table({"node": nodes, "score": scores})


def _pagerank_distributed(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Add each node's residual (``owed``) to its score and propagate it to its targets, until convergence."""
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    state = materialize(
        nodes.withColumns({"score": F.lit(0.0), "owed": F.lit(1 - damping)})
    )
    while not state.filter(F.abs("owed") > tolerance * (1 - damping)).isEmpty():
        state = _extrapolate_scores(materialize(_propagate_residuals(edges, state)))
    return state.drop("owed")


def _propagate_residuals(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Run one pass of iterations, adding each node's score increment (``paid``) and remaining residual (``left``)."""
    updates = state.withColumn("paid", F.col("owed"))
    residuals = state.select("node", "owed")
    for step in range(1, _STEPS_PER_PASS + 1):
        contributions = skew_join(edges, residuals.toDF("source", "owed"), ["source"])
        residuals = contributions.groupBy("target").agg(
            F.sum(F.col("owed") * F.col("share"))
        )
        step_update = residuals.toDF(
            "node", "paid" if step < _STEPS_PER_PASS else "left"
        )
        updates = updates.unionByName(step_update, allowMissingColumns=True)
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("score", "owed", "paid", "left")
    )
    return updates.groupBy("node").agg(*totals)


def _extrapolate_scores(state: DataFrame) -> DataFrame:
    """Apply the score increments from one pass, scaled by the factor that minimises the residual.

    Successive increments soon decay geometrically, so one scaled pass replaces many. The least-squares factor
    is used only if it leaves a smaller L1 residual than a factor of 1, so extrapolation never slows convergence.
    """
    residual_reduction = F.col("owed") - F.col("left")

    def compute_residual(factor: float) -> Column:
        return F.col("owed") - factor * residual_reduction

    least_squares_factor = state.agg(
        F.sum(F.col("owed") * residual_reduction)
        / F.sum(residual_reduction * residual_reduction)
    ).first()[0]
    has_lower_residual = state.agg(
        F.sum(F.abs(compute_residual(least_squares_factor))) < F.sum(F.abs("left"))
    ).first()[0]
    factor = least_squares_factor if has_lower_residual else 1.0
    score = F.col("score") + factor * F.col("paid")
    return state.select(
        "node", score.alias("score"), compute_residual(factor).alias("owed")
    )
