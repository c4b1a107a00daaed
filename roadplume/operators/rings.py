"""Assemble polygons from unordered, possibly reversed boundary arcs."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct

_POLYGONS_TYPE = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))


def assemble_polygons(arcs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key with its `polygons`, each a shell followed by the holes directly inside it.

    Each arc has `coordinates` and the endpoint node ids `head` and `tail`. Within a key, every node must have
    even degree. Arcs are collected only per boundary, which corresponds to one output row.
    """

    @arrow_udf("array<array<array<array<double>>>>")
    def assemble(boundaries: pa.Array) -> pa.Array:
        return pa.array(
            [
                _group_rings_into_polygons(list(_build_rings(boundary.as_py())))
                for boundary in boundaries
            ],
            _POLYGONS_TYPE,
        )

    sorted_arcs = sort_array(collect_list(struct("head", "tail", "coordinates"))).alias(
        "pieces"
    )
    return (
        arcs.groupBy(*key_cols)
        .agg(sorted_arcs)
        .select(*key_cols, assemble("pieces").alias("polygons"))
    )


def _build_rings(arcs: list[dict]) -> Iterator[list]:
    """Traverse connected arcs, yielding a closed ring whenever a node on the current path is revisited."""
    unvisited = defaultdict(dict)
    for arc_idx, arc in enumerate(arcs):
        unvisited[arc["tail"]][arc_idx] = arc["head"], arc["coordinates"][::-1]
        unvisited[arc["head"]][arc_idx] = arc["tail"], arc["coordinates"]
    for node in list(unvisited):
        path, node_offsets = [], {node: 0}
        while unvisited[node]:
            arc_idx, (node, points) = unvisited[node].popitem()
            unvisited[node].pop(arc_idx, None)
            path += points[:-1]
            start = node_offsets.setdefault(node, len(path))
            if start < len(path):
                yield path[start:] + [path[start]]
                del path[start:]
                while next(reversed(node_offsets)) != node:
                    node_offsets.popitem()


def _ring_contains(ring: np.ndarray, point: np.ndarray) -> bool:
    a, b = ring[:-1] - point, ring[1:] - point
    ends_above = b[:, 1] > 0
    is_left = a[:, 0] * b[:, 1] > a[:, 1] * b[:, 0]
    return bool(
        np.count_nonzero(((a[:, 1] > 0) != ends_above) & (is_left == ends_above)) % 2
    )


def _group_rings_into_polygons(rings: list[list]) -> list[list[list]]:
    """Group rings into polygons: a ring within an odd number of others is a hole of its innermost shell."""
    arrays = [np.array(ring) for ring in rings]
    bbox_min = np.array([a.min(axis=0) for a in arrays])
    bbox_max = np.array([a.max(axis=0) for a in arrays])
    enclosing = []
    for idx, ring in enumerate(arrays):
        test_point = (ring[0] + ring[1]) / 2
        candidates = np.flatnonzero(
            ((bbox_min <= bbox_min[idx]) & (bbox_max >= bbox_max[idx])).all(axis=1)
        )
        enclosing.append(
            [
                other
                for other in candidates
                if other != idx and _ring_contains(arrays[other], test_point)
            ]
        )
    polygons = {
        idx: [ring] for idx, ring in enumerate(rings) if len(enclosing[idx]) % 2 == 0
    }
    for idx in sorted(set(range(len(rings))) - set(polygons)):
        shells = [other for other in enclosing[idx] if other in polygons]
        parent_shell = max(shells, key=lambda shell: len(enclosing[shell]), default=idx)
        polygons.setdefault(parent_shell, []).append(rings[idx])
    return list(polygons.values())
