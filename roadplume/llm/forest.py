"""Random forest classifier (Breiman, 2001), trained with aggregations and evaluated as a column expression."""

import json
import math
from collections import defaultdict
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    from_json,
    lit,
    posexplode,
    sequence,
    transform,
)

from roadplume.functions.arrays import bind, array_sum
from roadplume.llm.corpus import store, uniform

# Features are integers from 0 to this value, which bounds the size of the histograms collected during training.
MAX_FEATURE_VALUE = 31

_POISSON_CDF = list(
    accumulate(1 / math.e / math.factorial(count) for count in range(6))
)


@dataclass
class Forest:
    """Complete binary trees stored in heap order: the root is node 1, and node n has children 2n and 2n + 1.

    At each internal node, a row goes right if the feature indexed by `features` exceeds the value in `thresholds`.
    `leaves` holds the fraction of positive examples in each leaf.
    """

    depth: int
    features: list[list[int]]
    thresholds: list[list[int]]
    leaves: list[list[float]]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees."""
        tree_ids = sequence(lit(0), lit(len(self.leaves) - 1))

        def predict_all_trees(forest: Column, feature_values: Column) -> Column:
            def predict_tree(tree: Column) -> Column:
                return forest["leaves"][tree][
                    _node(forest, tree, feature_values, self.depth) - 2**self.depth
                ]

            return transform(tree_ids, predict_tree)

        return array_sum(
            bind(
                self.literal(),
                lambda forest: bind(features, partial(predict_all_trees, forest)),
            )
        ) / len(self.leaves)

    def literal(self) -> Column:
        """Return the forest as a constant struct column."""
        schema = "features array<array<int>>, thresholds array<array<int>>, leaves array<array<double>>"
        return from_json(lit(json.dumps(asdict(self), separators=(",", ":"))), schema)


def train_forest(
    examples: DataFrame,
    n_trees: int = 24,
    depth: int = 8,
    feature_fraction: float = 0.4,
) -> Forest:
    """Fit a forest to rows of `features` (an array of small non-negative integers) and a boolean `label`.

    All trees grow by one level per pass. Each tree weights rows with a Poisson bootstrap, and each node considers a
    random `feature_fraction` of the features. Sampling is hash-based, so the result does not depend on row order.
    Ties are broken by lowest feature index and threshold. A forest trained on no examples predicts 0.
    """
    random_value = uniform("features", "label", "tree")
    weight = col("count") * sum(
        (random_value >= cutoff).cast("int") for cutoff in _POISSON_CDF
    )
    examples_per_tree = (
        examples.groupBy("features", "label")
        .count()
        .withColumn("tree", explode(lit(list(range(n_trees)))))
    )
    bootstrap_samples = store(
        examples_per_tree.withColumn("weight", weight).filter(col("weight") > 0)
    )
    weighted_counts = F.sum("weight"), F.sum(col("weight") * col("label").cast("int"))

    # An unsplit node sends every row to its left child, which samples its own feature subset.
    forest = Forest(
        depth,
        *(
            [[value] * 2**depth for _ in range(n_trees)]
            for value in (0, MAX_FEATURE_VALUE, 0.0)
        )
    )

    def find_node_at_level(level: int) -> Column:
        return bind(
            forest.literal(),
            lambda bound_forest: _node(
                bound_forest, col("tree"), col("features"), level
            ),
        )

    for level in range(depth):
        node_samples = bootstrap_samples.withColumn("node", find_node_at_level(level))
        feature_values = node_samples.select(
            "tree",
            "node",
            "label",
            "weight",
            posexplode("features").alias("feature", "value"),
        )
        sampled_features = feature_values.filter(
            uniform("tree", "node", "feature") < feature_fraction
        )
        histograms = defaultdict(list)
        for tree, node, feature, *bin_stats in (
            sampled_features.groupBy("tree", "node", "feature", "value")
            .agg(*weighted_counts)
            .collect()
        ):
            histograms[tree, node, feature].append(bin_stats)
        best_gain = defaultdict(lambda: 1e-9)
        for (tree, node, feature), histogram in sorted(histograms.items()):
            gain, threshold = _find_best_split(sorted(histogram))
            if gain > best_gain[tree, node]:
                (
                    best_gain[tree, node],
                    forest.features[tree][node],
                    forest.thresholds[tree][node],
                ) = (gain, feature, threshold)

    leaf = find_node_at_level(depth) - 2**depth
    for tree, leaf_index, n_rows, n_positives in (
        bootstrap_samples.withColumn("leaf", leaf)
        .groupBy("tree", "leaf")
        .agg(*weighted_counts)
        .collect()
    ):
        forest.leaves[tree][leaf_index] = n_positives / n_rows
    return forest


def _find_best_split(histogram: list[list[int]]) -> tuple[float, int]:
    """Return the best Gini gain and its threshold, given (value, row count, positive count) bins sorted by value."""
    values, row_counts, positive_counts = zip(*histogram)
    row_counts, positive_counts = list(accumulate(row_counts)), list(
        accumulate(positive_counts)
    )

    def compute_gain(index: int) -> float:
        right_score = (positive_counts[-1] - positive_counts[index]) ** 2 / (
            row_counts[-1] - row_counts[index]
        )
        return (
            positive_counts[index] ** 2 / row_counts[index]
            + right_score
            - positive_counts[-1] ** 2 / row_counts[-1]
        )

    if len(values) == 1:
        return 0.0, MAX_FEATURE_VALUE
    split_index = max(range(len(values) - 1), key=compute_gain)
    return (
        compute_gain(split_index),
        (values[split_index] + values[split_index + 1] - 1) // 2,
    )


def _node(forest: Column, tree: Column, feature_values: Column, level: int) -> Column:
    """Traverse a tree with a feature array and return the index of the node reached at `level`."""

    def descend(node: Column, _: Column) -> Column:
        return 2 * node + (
            feature_values[forest["features"][tree][node]]
            > forest["thresholds"][tree][node]
        ).cast("int")

    return aggregate(array_repeat(lit(0), level), lit(1), descend)
