"""Weighted PageRank computed by propagating residuals between blocks of nodes.

A node's score is proportional to its expected visits if one random walk starts at every node and continues with
probability `damping` per step. Each iteration propagates the residual mass until it decays or leaves its block, so
only mass that crosses between blocks needs another iteration. A task sees only intra-block links; all others,
such as most links of a hub, go through a regular join. Joins always shuffle: both sides grow with the graph, and a
broadcast would send one of them through the driver on every iteration.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadplume.operators.blocks import with_block
from roadplume.runtime import materialize, materialize_measured

# The visits gained in the last few iterations, oldest first. Once all are refreshed, future iterations are extrapolated.
_GAIN_COLUMNS = [f"gain_{i}" for i in range(7)]
_LATEST_GAIN_COLUMN = _GAIN_COLUMNS[-1]
_STATE_SCHEMA = ", ".join(
    [
        "block int",
        "node string",
        *(f"{name} double" for name in ("visits", *_GAIN_COLUMNS)),
    ]
)


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each `node` with its `score`, the stationary probability of a random walk with teleportation.

    `nodes` has a string `node`, its total `out_weight` and a sortable `place` that is similar for linked
    nodes; `links` has `node`, `target` and `weight`. Iteration stops when no node gains more than `tolerance`.
    """

    def propagate(state: pd.DataFrame, transitions: pd.DataFrame) -> pd.DataFrame:
        return _propagate_block(state, transitions, tolerance / 100)

    nodes = with_block(nodes.select("node", "out_weight", "place"), ["place", "node"])
    targets = nodes.select(
        col("node").alias("target"), col("block").alias("target_block")
    )
    probability = (col("weight") / col("out_weight") * damping).alias("chance")
    transitions = links.join(nodes.hint("merge"), "node").join(
        targets.hint("merge"), "target"
    )
    transitions = materialize(
        transitions.select("block", "node", "target_block", "target", probability)
    )
    intra_block = transitions.where("block = target_block").groupBy("block")
    cross_block = transitions.where("block != target_block")

    value_cols = ["waiting", "visits", *_GAIN_COLUMNS]
    state = nodes.select(
        "block",
        "node",
        *(lit(float(name == "waiting")).alias(name) for name in value_cols),
    )
    num_new_gains = 0
    while True:
        propagated = (
            state.groupBy("block")
            .cogroup(intra_block)
            .applyInPandas(propagate, _STATE_SCHEMA)
        )
        propagated, metrics = materialize_measured(
            propagated, visits=F.sum("visits"), gained=F.max(F.abs(_LATEST_GAIN_COLUMN))
        )
        if (metrics["gained"] or 0.0) <= tolerance:
            return propagated.select(
                "node", (col("visits") / lit(metrics["visits"])).alias("score")
            )
        num_new_gains += 1
        if num_new_gains == len(_GAIN_COLUMNS):
            propagated = _extrapolate(propagated)
            num_new_gains = 1
        messages = cross_block.join(
            propagated.where(col(_LATEST_GAIN_COLUMN) != 0).hint("merge"),
            ["block", "node"],
        )
        messages = messages.selectExpr(
            "target_block AS block",
            "target AS node",
            f"{_LATEST_GAIN_COLUMN} * chance AS waiting",
        )
        combined = propagated.withColumn("waiting", lit(0.0)).unionByName(
            messages, allowMissingColumns=True
        )
        state = combined.groupBy("block", "node").agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )


def _propagate_block(
    state: pd.DataFrame, transitions: pd.DataFrame, tolerance: float
) -> pd.DataFrame:
    """Propagate one block's residual mass along its intra-block links and record the visits gained."""
    index = pd.Index(state["node"])
    source = index.get_indexer(transitions["node"])
    target = index.get_indexer(transitions["target"])
    probability = transitions["chance"].to_numpy()
    residual = state["waiting"].to_numpy()
    gain = np.zeros(len(state))
    while np.abs(residual).max() > tolerance:
        gain += residual
        residual = np.bincount(
            target, residual[source] * probability, minlength=len(state)
        )
    gain_history = dict(
        zip(_GAIN_COLUMNS, [*(state[name] for name in _GAIN_COLUMNS[1:]), gain])
    )
    return state.drop(columns="waiting").assign(
        visits=state["visits"] + gain, **gain_history
    )


def _extrapolate(state: DataFrame) -> DataFrame:
    """Continue from the minimum-norm combination of recent gains instead of the latest (reduced rank extrapolation).

    Resuming from any of those iterations converges to the same scores, so any linear combination of their
    states with weights that sum to 1 does too. The choice of weights affects only the convergence rate.
    """
    dot_products = state.agg(
        *(F.sum(col(a) * col(b)) for a, b in product(_GAIN_COLUMNS, repeat=2))
    ).first()
    gram = np.reshape(list(dot_products), (len(_GAIN_COLUMNS), len(_GAIN_COLUMNS)))
    weights = np.linalg.solve(
        gram + 1e-12 * np.diag(gram.diagonal()), np.ones(len(_GAIN_COLUMNS))
    )
    weights /= weights.sum()

    def combine_gains(factors: np.ndarray) -> Column:
        return sum(
            col(name) * float(factor) for name, factor in zip(_GAIN_COLUMNS, factors)
        )

    return state.withColumns(
        {
            "visits": col("visits") - combine_gains(weights.cumsum() - weights),
            _LATEST_GAIN_COLUMN: combine_gains(weights),
        }
    )
