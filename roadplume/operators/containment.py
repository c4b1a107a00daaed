"""Exact point-in-polygon joins for many areas of any size, including holes and islands.

An area is defined by the edges of its closed rings, in any order and direction, and containment follows the
even-odd rule. An area is never collected into a single row. Each tile stores only the edges that intersect
it and the parity of the border crossings further east, which is all that ray casting needs for a point in
that tile.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    exists,
    explode,
    floor,
    greatest,
    lag,
    lit,
    log,
    sequence,
    struct,
    when,
)

from roadplume.functions.hexgrid import HexGrid
from roadplume.functions.segments import Segment
from roadplume.operators.lookup import Lookup
from roadplume.operators.tiles import TILE_KEYS, cover, explode_tile_rows, with_tile

# About 100 m.
DEGREE_TILE = 2.0**-10
# A point within this distance of a slanted edge counts as on it; rounding error for degree coordinates is smaller.
BORDER_TOLERANCE = 1e-13

# An area spanning more than _MAX_TILES_ACROSS tiles moves up a level, where tiles are _LEVEL_FACTOR times as wide.
_MAX_TILES_ACROSS = 256
_LEVEL_FACTOR = 8.0


def _tile_size(base_size: float) -> Column:
    return F.pow(_LEVEL_FACTOR, "level") * base_size


def _in_tile(x: Column, y: Column, base_size: float) -> Column:
    size = _tile_size(base_size)
    return (floor(x / size) == col("tile_x")) & (floor(y / size) == col("tile_y"))


def _with_level(edges: DataFrame, keys: Sequence[str], base_size: float) -> DataFrame:
    (west, east), (south, north) = (
        Segment.unpack().x_range(),
        Segment.unpack().y_range(),
    )
    extent = greatest(F.max(east) - F.min(west), F.max(north) - F.min(south))
    extent_ratio = greatest(extent / (base_size * _MAX_TILES_ACROSS), lit(1.0))
    levels = edges.groupBy(*keys).agg(
        ceil(log(_LEVEL_FACTOR, extent_ratio)).cast("int").alias("level")
    )
    # The extra shuffle of these few rows lets AQE split the skewed partition when one area has most of the edges.
    large_areas = levels.filter("level > 0").repartition("level", *keys)
    return edges.join(large_areas, list(keys), "left").fillna(0, "level")


def _area_tiles(edges: DataFrame, keys: Sequence[str], base_size: float) -> DataFrame:
    """Return one row per area and tile it touches, with its `edges` there and the crossing parity `is_odd` to the east.

    A chain of edges east of a tile crosses a ray an odd number of times if exactly one of its endpoints is above
    the ray. Endpoints above the tile row are above every ray and are included in the parity. An endpoint within
    the row is shared with one of the tile's own edges, and its y coordinate is stored in the tile's `handovers`.
    """
    size = _tile_size(base_size)
    edge = Segment.unpack()
    endpoints = (edge.ax, edge.ay), (edge.bx, edge.by)
    start_above, end_above = (floor(y / size) > col("tile_y") for _, y in endpoints)
    exits_row = (col("tile_x") == col("first_tile_x")) & (start_above != end_above)
    east_endpoint_ys = (
        when((floor(y / size) == col("tile_y")) & (floor(x / size) > col("tile_x")), y)
        for x, y in endpoints
    )
    min_y, max_y = edge.y_range()
    border_tiles = (
        explode_tile_rows(_with_level(edges, keys, base_size), size)
        .withColumn("tile_x", explode(sequence("first_tile_x", "last_tile_x")))
        .groupBy(*keys, "level", *TILE_KEYS)
        .agg(
            collect_list(
                struct("segment.*", min_y.alias("low"), max_y.alias("high"))
            ).alias("edges"),
            concat(*map(collect_list, east_endpoint_ys)).alias("handovers"),
            count_if(exits_row).alias("exits"),
        )
    )
    east_to_west = Window.partitionBy(*keys, "tile_y").orderBy(desc("tile_x"))
    tiles_with_parity = border_tiles.withColumns(
        {
            "is_odd": (F.sum("exits").over(east_to_west) - col("exits")) % 2 == 1,
            "border_x": col("tile_x"),
            "next_border_x": lag("tile_x").over(east_to_west),
        }
    )
    # Where the parity is odd, the tiles up to the next border tile are entirely inside the area.
    fill_end_x = when(col("is_odd"), col("next_border_x") - 1).otherwise(
        col("border_x")
    )
    filled_tiles = tiles_with_parity.withColumn(
        "tile_x", explode(sequence("border_x", fill_end_x))
    )
    is_border = col("tile_x") == col("border_x")
    border_cols = (
        when(is_border, col(name)).otherwise(array()).alias(name)
        for name in ("edges", "handovers")
    )
    return filled_tiles.select(*keys, "level", *TILE_KEYS, "is_odd", *border_cols)


def _is_on_border(x: Column, y: Column) -> Column:
    def contains_point(edge: Column) -> Column:
        return y.between(edge["low"], edge["high"]) & Segment.unpack(edge).holds(
            x, y, BORDER_TOLERANCE
        )

    return exists("edges", contains_point)


def _is_in_odd_rings(x: Column, y: Column) -> Column:
    """Apply the ray casting test to a point in the row's tile. The result is undefined for points on the border."""

    def crosses_ray(edge: Column) -> Column:
        return y.between(edge["low"], edge["high"]) & Segment.unpack(edge).crosses_ray(
            x, y
        )

    crossings = F.size(F.filter("edges", crosses_ray)) + F.size(
        F.filter("handovers", lambda end_y: end_y > y)
    )
    return when(F.size("edges") > 0, col("is_odd") != (crossings % 2 == 1)).otherwise(
        col("is_odd")
    )


class AreaIndex:
    """A reusable spatial index of areas for batch or streaming joins with points."""

    def __init__(
        self, edges: DataFrame, keys: Sequence[str], tile_size: float = DEGREE_TILE
    ):
        size = _tile_size(tile_size)
        corners = {axis: col(f"tile_{axis}") * size for axis in "xy"}
        extent = {
            axis: array(F.min(corner), F.max(corner + size))
            for axis, corner in corners.items()
        }
        tiles = _area_tiles(edges, keys, tile_size)
        self._tiles = Lookup(
            tiles,
            ["level", *TILE_KEYS],
            nested="edges",
            levels=collect_set("level"),
            **extent,
        )
        self._levels = sorted(self._tiles.facts["levels"]) or [0]
        self.keys, self.is_broadcast = list(keys), self._tiles.is_broadcast
        self._tile_size = tile_size

    def join(self, points: DataFrame, share_crowded: bool = False) -> DataFrame:
        """Join each point to the keys of every area that covers it, adding an `on_border` flag.

        `share_crowded` salts skewed tiles to spread their points across tasks, as in `Lookup.join`.
        """
        x, y = col("x"), col("y")
        in_extent = x.between(*self._tiles.facts["x"]) & y.between(
            *self._tiles.facts["y"]
        )
        # Wrap the border test in a generator so it is evaluated once, although the filter and the output both use it.
        on_border = explode(array((F.size("edges") > 0) & _is_on_border(x, y)))
        pairs = self._candidates(
            points.filter(in_extent), with_tile, share_crowded
        ).withColumn("on_border", on_border)
        covered = pairs.filter(col("on_border") | _is_in_odd_rings(x, y))
        return covered.select(*points.columns, *self.keys, "on_border")

    def join_lines(self, segments: DataFrame, key: str) -> DataFrame:
        """Return the distinct pairs of a line's `key` and an area's keys where the two intersect."""
        segment = Segment.unpack()
        starts_inside = _in_tile(
            segment.ax, segment.ay, self._tile_size
        ) & _is_in_odd_rings(segment.ax, segment.ay)
        intersects_border = exists(
            "edges", lambda edge: segment.meets(Segment.unpack(edge))
        )
        return (
            self._candidates(segments, cover)
            .filter(starts_inside | intersects_border)
            .select(key, *self.keys)
            .distinct()
        )

    def join_borders(self, segments: DataFrame) -> DataFrame:
        """Join each segment to the area keys and `edge` of every border edge it intersects. May return duplicates."""
        pairs = self._candidates(segments, cover).withColumn("edge", explode("edges"))
        return pairs.filter(Segment.unpack().meets(Segment.unpack("edge"))).select(
            *segments.columns, *self.keys, "edge"
        )

    def _candidates(
        self,
        df: DataFrame,
        assign_tiles: Callable[[DataFrame, Column], DataFrame],
        share_crowded: bool = False,
    ) -> DataFrame:
        rows_by_level = df.withColumn("level", explode(lit(self._levels)))
        return self._tiles.join(
            assign_tiles(rows_by_level, _tile_size(self._tile_size)), share_crowded
        )


def cells_in_areas(edges: DataFrame, keys: Sequence[str], grid: HexGrid) -> DataFrame:
    """Return one row (keys, q, r) per area and grid cell whose centre is inside it. Edges are in the grid's frame."""
    base_size = 2.0 ** round(math.log2(grid.edge * 4))
    size, r = _tile_size(base_size), col("r")
    west = col("tile_x") * size
    south = col("tile_y") * size
    x, y = grid.centre(col("q"), r)
    return (
        _area_tiles(edges, keys, base_size)
        .withColumn("r", explode(grid.rows_between(south, south + size)))
        .withColumn("q", explode(grid.columns_between(r, west, west + size)))
        .filter(
            _in_tile(x, y, base_size) & _is_in_odd_rings(x, y) & ~_is_on_border(x, y)
        )
        .select(*keys, "q", "r")
    )
