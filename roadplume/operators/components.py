"""Compute connected components by iteratively contracting edge blocks of bounded size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from roadplume.operators.blocks import MIN_BLOCKS, block_count
from roadplume.runtime import materialize, materialize_measured


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `component`: the id of a representative node of each row's connected component.

    `edges` has two long columns, `a` and `b`. Each iteration contracts every block of edges to its local components
    and passes only the edges between those components to the next iteration. Roots are chosen by hash, so the
    number of iterations is logarithmic in the graph's size, regardless of its diameter.
    Blocks are equal-sized range partitions, so the edges of a high-degree node are split like any others.
    """
    label_maps = []
    edges, metrics = materialize_measured(
        edges.select("a", "b").where(col("a") != col("b"))
    )
    while metrics["rows"]:
        num_blocks = max(
            block_count(edges.sparkSession, metrics["rows"]),
            1 if label_maps else MIN_BLOCKS,
        )
        symmetric = edges.unionByName(
            edges.select(col("b").alias("a"), col("a").alias("b"))
        )
        label_partition = partial(_label_local_components, seed=len(label_maps))
        # The last block's roots are final only if one task sees all its edges, so repartition it without a key.
        partitioned = (
            symmetric.repartition(1)
            if num_blocks == 1
            else symmetric.repartitionByRange(num_blocks, "a", "b")
        )
        local_roots = materialize(
            partitioned.mapInArrow(label_partition, "_node long, a long")
        )
        if num_blocks == 1:
            label_maps.append(local_roots.withColumnRenamed("a", "b"))
            break
        label_maps.append(
            materialize(local_roots.groupBy("_node").agg(F.min("a").alias("b")))
        )
        remaining_edges = (
            local_roots.join(label_maps[-1], "_node")
            .where(col("a") != col("b"))
            .select("a", "b")
        )
        edges, metrics = materialize_measured(remaining_edges.distinct())

    labels = None
    for label_map in reversed(label_maps):
        labels = _relabel(label_map.withColumnRenamed("b", "component"), labels)
    return _relabel(df.withColumn("component", col(node_col)), labels)


def _relabel(df: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Replace each `component` that appears as a node in `labels` with that node's component."""
    if labels is None:
        return df
    mapping = labels.select(
        col("_node").alias("component"), col("component").alias("_merged")
    )
    relabelled = df.join(mapping, "component", "left").withColumn(
        "component", coalesce("_merged", "component")
    )
    return relabelled.select(*df.columns)


def _label_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each node in a block with the root of its local component, the node with the lowest hash."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    hash_order = np.argsort(hash_array(hash_array(nodes) + np.uint64(seed)))
    src, dst = np.argsort(hash_order)[node_indices.reshape(2, -1)]
    yield pa.record_batch(
        {
            "_node": nodes[hash_order],
            "a": nodes[hash_order][find_local_roots(len(nodes), src, dst)],
        }
    )


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given undirected edges (`src`, `dst`)."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
