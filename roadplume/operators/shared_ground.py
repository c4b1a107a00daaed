"""Exact intersection areas of overlapping regions.

Regions are split into horizontal bands, and two regions are compared only in bands where they share a tile. Between
consecutive y values at which edges end or cross, the overlap width is linear, so the midpoint rule gives the area.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    greatest,
    sequence,
)

from roadplume.functions.segments import Segment
from roadplume.operators.tiles import TILE_KEYS, explode_tile_rows
from roadplume.runtime import materialize

_MAX_PAIRS_PER_BATCH = 2**20


def compute_intersection_areas(
    edges: DataFrame, key_col: str, tile_size: float = 512.0
) -> DataFrame:
    """Compute each region's intersection `area` with itself and with every nearby `other` region with a larger key.

    A region is defined by the `segment`s of its rings, and its interior follows the even-odd rule.
    """

    @arrow_udf("double")
    def compute_band_area(
        edges_a: pa.Array, edges_b: pa.Array, tile_y: pa.Array
    ) -> pa.Array:
        rows = zip(
            _unpack_segments(edges_a),
            _unpack_segments(edges_b),
            tile_y.to_numpy() * tile_size,
        )
        return pa.array(
            [
                _intersection_area(a, b, south, south + tile_size)
                for a, b, south in rows
            ],
            pa.float64(),
        )

    non_horizontal_edges = edges.filter(Segment.unpack().ay != Segment.unpack().by)
    bands = materialize(
        explode_tile_rows(non_horizontal_edges, tile_size)
        .groupBy(key_col, "tile_y")
        .agg(collect_list("segment"), F.min("first_tile_x"), F.max("last_tile_x"))
        .toDF(key_col, "tile_y", "edges", "west", "east")
    )
    tiles = bands.select(
        key_col, "tile_y", "west", explode(sequence("west", "east")).alias("tile_x")
    )
    other_tiles = tiles.withColumnsRenamed(
        {key_col: "other", "west": "other_west"}
    ).hint("merge")
    dedup_condition = (col(key_col) <= col("other")) & (
        col("tile_x") == greatest("west", "other_west")
    )
    return (
        tiles.join(other_tiles, TILE_KEYS)
        .filter(dedup_condition)
        .join(bands.select(key_col, "tile_y", "edges"), [key_col, "tile_y"])
        .join(
            bands.selectExpr(f"`{key_col}` AS other", "tile_y", "edges AS other_edges"),
            ["other", "tile_y"],
        )
        .groupBy(key_col, "other")
        .agg(F.sum(compute_band_area("edges", "other_edges", "tile_y")).alias("area"))
    )


def _unpack_segments(segment_lists: pa.Array) -> list[np.ndarray]:
    """Convert each list of segments to a NumPy array with rows ax, ay, bx, by."""
    endpoints = np.stack(
        [column.to_numpy() for column in segment_lists.flatten().flatten()]
    )
    return np.split(
        endpoints, np.cumsum(segment_lists.value_lengths().to_numpy())[:-1], axis=1
    )


def _intersection_area(
    edges_a: np.ndarray, edges_b: np.ndarray, south: float, north: float
) -> float:
    ax, ay, bx, by = np.hstack([edges_a, edges_b])
    slope = (bx - ax) / (by - ay)
    min_y = np.minimum(ay, by).clip(south)
    max_y = np.maximum(ay, by).clip(max=north)
    x_at_south = ax + slope * (south - ay)
    batch_size = max(1, _MAX_PAIRS_PER_BATCH // len(ax))
    event_ys = [min_y, max_y]
    for start in range(0, len(ax), batch_size):
        batch = np.s_[start : start + batch_size, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            cross_y = south + (x_at_south - x_at_south[batch]) / (slope[batch] - slope)
        event_ys.append(
            cross_y[
                (cross_y > np.maximum(min_y, min_y[batch]))
                & (cross_y < np.minimum(max_y, max_y[batch]))
            ]
        )

    event_ys = np.unique(np.concatenate(event_ys))
    area = 0.0
    for start in range(0, len(event_ys) - 1, batch_size):
        bounds = event_ys[start : start + batch_size + 1]
        mid_y = (bounds[:-1, None] + bounds[1:, None]) / 2
        x = np.where(
            (min_y <= mid_y) & (mid_y < max_y), ax + slope * (mid_y - ay), np.nan
        )
        is_edge_a = np.argsort(x, axis=1) < edges_a.shape[1]
        in_both = np.logical_xor.accumulate(
            is_edge_a, axis=1
        ) & np.logical_xor.accumulate(~is_edge_a, axis=1)
        area += np.nansum(
            np.diff(np.sort(x, axis=1)) * in_both[:, :-1] * np.diff(bounds)[:, None]
        )
    return area
