"""Square tiling that turns a spatial join into an equi-join followed by an exact predicate.

All spatial operators expect points to have columns `x` and `y`. Lines and boundaries are tables with
one packed `segment` per row, so that a long line can be distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
)

from roadplume.functions.frame import DEGREES, Frame
from roadplume.functions.geometry import line_segments
from roadplume.functions.segments import Segment

TILE_KEYS = ["tile_x", "tile_y"]

# Padding for tile covers, as a fraction of the tile size, so that rounding errors cannot drop a tile.
_EPSILON = 1e-6

Size = float | Column


def explode_segments(
    lines: DataFrame, *keep_cols: str, line: str = "coordinates", frame: Frame = DEGREES
) -> DataFrame:
    """Explode lines into one row per segment: `keep_cols`, a 0-based `segment_no` and `segment` projected to `frame`."""
    segments = line_segments(frame.project_line(col(line)))
    return lines.select(*keep_cols, posexplode(segments).alias("segment_no", "segment"))


def with_tile(points: DataFrame, size: Size) -> DataFrame:
    """Add the `tile_x` and `tile_y` of the tile containing each point."""
    return points.withColumns(
        {"tile_x": floor(col("x") / size), "tile_y": floor(col("y") / size)}
    )


def tile_centre(size: Size) -> tuple[Column, Column]:
    return (col("tile_x") + 0.5) * size, (col("tile_y") + 0.5) * size


def explode_nearby_tiles(df: DataFrame, max_offset: int) -> DataFrame:
    """Replicate each row to every tile at most `max_offset` tiles from its own along each axis.

    Spark's size estimate ignores the replication, so a merge hint keeps the next join from broadcasting.
    """
    for key_col in TILE_KEYS:
        df = df.withColumn(
            key_col,
            explode(sequence(col(key_col) - max_offset, col(key_col) + max_offset)),
        )
    return df.hint("merge")


def explode_tile_rows(
    segments: DataFrame, size: Size, margin: float = 0.0
) -> DataFrame:
    """Replicate each segment to every tile row within `margin`, adding `first_tile_x` and `last_tile_x`."""
    segment = Segment.unpack()
    padding = size * _EPSILON + margin
    min_y, max_y = segment.y_range()
    min_x, max_x = segment.x_range_within(
        col("tile_y") * size - padding, (col("tile_y") + 1) * size + padding
    )
    tile_rows = sequence(
        floor((min_y - padding) / size), floor((max_y + padding) / size)
    )
    x_bounds = {
        "first_tile_x": floor((min_x - padding) / size),
        "last_tile_x": floor((max_x + padding) / size),
    }
    return segments.withColumn("tile_y", explode(tile_rows)).withColumns(x_bounds)


def cover(segments: DataFrame, size: Size, margin: float = 0.0) -> DataFrame:
    """Replicate each segment to every tile within `margin` of it.

    The number of tiles scales with the segment's length, not the area of its bounding box.
    """
    tiles = explode(sequence("first_tile_x", "last_tile_x"))
    return (
        explode_tile_rows(segments, size, margin)
        .withColumn("tile_x", tiles)
        .drop("first_tile_x", "last_tile_x")
    )


def z_order(x: Column, y: Column, size: float) -> Column:
    """Return the Z-order (Morton) code of a point's tile as a long. Sorting by it keeps nearby tiles together."""

    def spread_bits(coordinate: Column) -> Column:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return conv(
            F.bin(pmod(floor(coordinate / size) + 2**29, lit(2**30))), 4, 10
        ).cast("bigint")

    return spread_bits(x) * 2 + spread_bits(y)
