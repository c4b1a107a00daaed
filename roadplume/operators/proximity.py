"""Exact distance joins between many points and many lines.

Only the lines are replicated across tiles. Each point belongs to one tile, so it matches each line at most once,
and the points are not shuffled as long as the tiled lines are small enough to broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    explode,
    struct,
    transform,
    when,
)

from roadplume.functions.hexgrid import HexGrid
from roadplume.functions.segments import Segment, axis_distance
from roadplume.operators.lookup import Lookup
from roadplume.operators.tiles import TILE_KEYS, cover, tile_centre, with_tile
from roadplume.runtime import materialize_lookup_table


def _distance_to_axis(axis: Column) -> Column:
    return axis_distance(axis, col("x"), col("y"))


def _tiled_axes(segments: DataFrame, radius: float, size: float) -> DataFrame:
    """Replicate each segment's `axis` to the tiles that may be within `radius`; `fills` flags those fully within it."""
    half_diagonal = size * (math.sqrt(0.5) + 1e-6)
    centre_distance = axis_distance(col("axis"), *tile_centre(size))
    return (
        cover(segments.withColumn("axis", Segment.unpack().axis()), size, radius)
        .filter(centre_distance < radius + half_diagonal)
        .withColumn("fills", centre_distance < radius - half_diagonal)
    )


def join_near_segments(
    points: DataFrame,
    segments: DataFrame,
    key_col: str,
    radius: float,
    tile_size: float | None = None,
) -> DataFrame:
    """Join each point to every segment strictly closer than `radius`, adding `key_col`, `axis` and `distance`.

    `tile_size` defaults to half the radius. Larger tiles give the same result with less segment replication.
    """
    size = tile_size or radius / 2
    index = Lookup(
        _tiled_axes(segments, radius, size).select(
            *TILE_KEYS, key_col, "axis", "fills"
        ),
        TILE_KEYS,
    )
    distance = _distance_to_axis(col("axis"))
    pairs = index.join(with_tile(points, size)).filter(
        col("fills") | (distance < radius)
    )
    return pairs.select(*points.columns, key_col, "axis", distance.alias("distance"))


def sum_near_segments(
    points: DataFrame,
    segments: DataFrame,
    key_col: str,
    radius: float,
    group_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Sum `sum_cols` by `key_col` and `group_col` over the points strictly closer than `radius` to each segment.

    Each key must identify a single segment. Tiles fully within the radius are pre-aggregated, so only points in
    boundary tiles form individual pairs. Pairs are repartitioned by `group_col` before aggregation. Otherwise, a
    join task would hold every group of a hot tile once per nearby segment.
    """
    size = radius / 3
    sums = [F.sum(name).alias(name) for name in sum_cols]
    index = Lookup(
        _tiled_axes(segments, radius, size).select(
            *TILE_KEYS, key_col, "axis", "fills"
        ),
        TILE_KEYS,
    )
    tiled_points = with_tile(points, size)
    interior = index.join(
        tiled_points.groupBy(*TILE_KEYS, group_col).agg(*sums)
    ).filter("fills")
    boundary = index.join(tiled_points).filter(
        ~col("fills") & (_distance_to_axis(col("axis")) < radius)
    )
    pairs = interior.select(key_col, group_col, *sum_cols).unionAll(
        boundary.select(key_col, group_col, *sum_cols)
    )
    # Rebalance on a hash: with the raw column, the aggregation would reuse this shuffle and prevent skew splitting.
    return (
        pairs.withColumn("_hash", F.hash(group_col))
        .hint("rebalance", "_hash")
        .groupBy(key_col, group_col)
        .agg(*sums)
    )


def join_near_lines(
    points: DataFrame, segments: DataFrame, key_col: str, radius: float
) -> DataFrame:
    """Join each point to the `key_col` of every line strictly closer than `radius`, with one row per pair."""
    size = radius / 2
    lines = (
        _tiled_axes(segments, radius, size)
        .groupBy(*TILE_KEYS, key_col)
        .agg(when(~F.max("fills"), collect_list("axis")).alias("axes"))
    )
    is_near = col("axes").isNull() | exists(
        "axes", lambda axis: _distance_to_axis(axis) < radius
    )
    pairs = (
        Lookup(lines, TILE_KEYS, nested="axes")
        .join(with_tile(points, size))
        .filter(is_near)
    )
    return pairs.select(*points.columns, key_col)


def with_nearby_segments(
    points: DataFrame, segments: DataFrame, label: Column, radius: float
) -> DataFrame:
    """Add `nearby`, an array with a (label, distance) struct for each segment strictly closer than `radius`.

    Returns exactly one row per point. The array is empty or null if no segment is within the radius.
    """
    entry = struct(label.alias("label"), "axis")
    tiles = (
        _tiled_axes(segments, radius, radius)
        .groupBy(*TILE_KEYS)
        .agg(collect_list(entry).alias("entries"))
    )

    def to_labelled_distance(item: Column) -> Column:
        return struct(
            item["label"].alias("label"),
            _distance_to_axis(item["axis"]).alias("distance"),
        )

    nearby = F.filter(
        transform("entries", to_labelled_distance),
        lambda item: item["distance"] < radius,
    )
    joined = with_tile(points, radius).join(
        materialize_lookup_table(tiles, nested="entries"), TILE_KEYS, "left"
    )
    return joined.select(*points.columns, nearby.alias("nearby"))


def cells_near_lines(
    segments: DataFrame, key_col: str, radius: float, grid: HexGrid
) -> DataFrame:
    """Return one (key_col, q, r) row per line and grid cell whose centre is strictly closer to it than `radius`."""
    segment = Segment.unpack()
    q = col("q")
    r = col("r")
    min_y, max_y = segment.y_range()
    x, y = grid.centre(q, r)
    min_x, max_x = segment.x_range_within(y - radius, y + radius)
    return (
        segments.withColumn("axis", segment.axis())
        .withColumn("r", explode(grid.rows_between(min_y - radius, max_y + radius)))
        .withColumn(
            "q", explode(grid.columns_between(r, min_x - radius, max_x + radius))
        )
        .filter(axis_distance(col("axis"), x, y) < radius)
        .select(key_col, "q", "r")
        .distinct()
    )
