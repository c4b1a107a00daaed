"""Exact nearest-line joins, with and without a distance limit."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    greatest,
    hypot,
    lit,
    shiftright,
    struct,
)

from roadplume.functions.arrays import bind
from roadplume.functions.segments import Segment, axis_distance
from roadplume.operators.proximity import with_nearby_segments
from roadplume.operators.tiles import TILE_KEYS, tile_centre, with_tile
from roadplume.runtime import broadcast_if_small, materialize, materialize_measured

# Distances within this tolerance of the minimum are ties, which are broken by the smallest label.
TIE_TOLERANCE = 1e-6
# Each search tile splits into 2**3 by 2**3 child tiles.
_SPLIT_BITS = 3
_PARENT_KEYS = ["parent_x", "parent_y"]


def _nearest_candidate(candidates: Column) -> Column:
    """Return the nearest candidate in an array of (label, distance) structs, or null if there are none."""

    def select_nearest(items: Column) -> Column:
        tie_threshold = array_min(items["distance"]) + TIE_TOLERANCE
        return bind(
            tie_threshold,
            lambda limit: array_min(
                F.filter(items, lambda item: item["distance"] <= limit)
            ),
        )

    return bind(candidates, select_nearest)


def _deduplicate_segments(segments: DataFrame, key: str) -> DataFrame:
    """Deduplicate segments, keeping the smallest label since it always wins the tie-break."""
    return materialize(segments.groupBy("segment").agg(F.min(key).alias("label")))


def snap_to_lines(
    points: DataFrame, segments: DataFrame, key: str, radius: float
) -> DataFrame:
    """Add the `key` of the nearest line strictly closer than `radius`, or null if there is none."""
    nearby = with_nearby_segments(
        points, _deduplicate_segments(segments, key), col("label"), radius
    )
    return nearby.select(
        *points.columns, _nearest_candidate(col("nearby"))["label"].alias(key)
    )


def join_nearest_line(
    points: DataFrame, segments: DataFrame, key: str, tile_size: float = 64.0
) -> DataFrame:
    """Add the `key` and `distance` of the nearest line, at any distance, to each point. Points must be distinct.

    The search starts with one root tile covering all points, with every segment as a candidate. Tiles containing
    points are repeatedly subdivided, and each child keeps only the candidates that can be nearest somewhere in
    it: those at most one tile diagonal farther from its centre than the closest. A candidate is joined to at most
    64 child tiles per step, and a point is compared only with the remaining candidates of its leaf tile.
    """
    tiled, extent = materialize_measured(
        with_tile(points, tile_size),
        west=F.min("tile_x"),
        south=F.min("tile_y"),
        span=greatest(
            F.max("tile_x") - F.min("tile_x"), F.max("tile_y") - F.min("tile_y")
        ),
    )
    west = extent["west"] or 0
    south = extent["south"] or 0
    tiled = tiled.withColumns(
        {"tile_x": col("tile_x") - west, "tile_y": col("tile_y") - south}
    )
    leaves, leaf_metrics = materialize_measured(tiled.select(*TILE_KEYS).distinct())

    def get_centre(size: float) -> tuple[Column, Column]:
        x, y = tile_centre(size)
        return x + west * tile_size, y + south * tile_size

    root = (lit(0).cast("bigint").alias(name) for name in TILE_KEYS)
    candidates = _deduplicate_segments(segments, key).select(
        *root, "label", Segment.unpack().axis().alias("axis")
    )
    num_steps = max(1, math.ceil((extent["span"] or 0).bit_length() / _SPLIT_BITS))
    for step in range(1, num_steps + 1):
        shift = (num_steps - step) * _SPLIT_BITS
        tiles = leaves.select(
            *(shiftright(name, shift).alias(name) for name in TILE_KEYS)
        )
        max_tiles = min(leaf_metrics["rows"], 4 ** (step * _SPLIT_BITS))
        size = tile_size * 2**shift
        pruned = _prune_candidates(
            candidates,
            tiles.distinct() if shift else tiles,
            max_tiles,
            size,
            get_centre(size),
        )
        candidates, candidate_metrics = materialize_measured(pruned)

    centre_x, centre_y = get_centre(tile_size)
    distance = axis_distance(col("axis"), col("x"), col("y"))
    upper_bound = (
        col("best")
        + hypot(col("x") - centre_x, col("y") - centre_y)
        + 2 * TIE_TOLERANCE
    )
    return (
        tiled.join(broadcast_if_small(candidates, candidate_metrics["rows"]), TILE_KEYS)
        .filter(distance <= upper_bound)
        .groupBy(*points.columns, "label")
        .agg(F.min(distance).alias("distance"))
        .groupBy(*points.columns)
        .agg(
            _nearest_candidate(collect_list(struct("label", "distance"))).alias(
                "winner"
            )
        )
        .select(*points.columns, col("winner.label").alias(key), "winner.distance")
    )


def _prune_candidates(
    candidates: DataFrame,
    tiles: DataFrame,
    max_tiles: int,
    tile_size: float,
    centre: tuple[Column, Column],
) -> DataFrame:
    """Propagate each parent tile's candidates to its child tiles, keeping those that can still be nearest."""
    parent_candidates = candidates.select(
        *(col(key).alias(name) for key, name in zip(TILE_KEYS, _PARENT_KEYS)),
        "label",
        "axis"
    )
    child_tiles = tiles.withColumns(
        {
            name: shiftright(key, _SPLIT_BITS)
            for key, name in zip(TILE_KEYS, _PARENT_KEYS)
        }
    )
    distance = axis_distance(col("axis"), *centre)
    min_distances = (
        parent_candidates.join(broadcast_if_small(child_tiles, max_tiles), _PARENT_KEYS)
        .groupBy(*_PARENT_KEYS, *TILE_KEYS)
        .agg(F.min(distance).alias("best"))
    )
    return (
        parent_candidates.join(
            broadcast_if_small(min_distances, max_tiles), _PARENT_KEYS
        )
        .filter(
            distance <= col("best") + (tile_size * math.sqrt(2) + 2 * TIE_TOLERANCE)
        )
        .select(*TILE_KEYS, "label", "axis", "best")
    )
