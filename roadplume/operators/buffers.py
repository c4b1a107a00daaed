"""Build buffer polygons for curved, closed and self-intersecting lines.

A line's buffer is approximated by the union of equal-radius discs spaced closely along it. The boundary of that
union consists of the arcs that no other disc covers. Each arc and its centre span a sector that no other sector
overlaps, so the rings cannot cross, regardless of the line's shape.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    atan2,
    ceil,
    col,
    cos,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    pmod,
    sequence,
    sin,
    struct,
    transform,
    when,
    xxhash64,
)

from roadplume.functions.segments import (
    ARC_STEP,
    DISC_RADIUS_STEPS,
    DISC_SPACING_STEPS,
    Segment,
)
from roadplume.operators.rings import assemble_polygons
from roadplume.operators.tiles import TILE_KEYS, explode_nearby_tiles, with_tile

_TWO_PI = 2 * math.pi


def buffer_lines(segments: DataFrame, key: str, radius: float) -> DataFrame:
    """Return one row per line with its buffer `rings`, exterior ring first, accurate to within 1% of the radius."""
    step = radius / DISC_RADIUS_STEPS
    num_sides = ceil((col("end") - col("start")) / ARC_STEP)
    angles = transform(
        sequence(lit(0), num_sides),
        lambda i: col("start") + (col("end") - col("start")) * i / num_sides,
    )
    vertices = transform(
        angles,
        lambda angle: array(
            col("x") * step + cos(angle) * radius, col("y") * step + sin(angle) * radius
        ),
    )
    arcs = _uncovered_arcs(_disc_centres(segments, key, step), key).withColumn(
        "coordinates", vertices
    )
    return assemble_polygons(arcs, [key]).select(key, col("polygons")[0].alias("rings"))


def _disc_centres(segments: DataFrame, key: str, step: float) -> DataFrame:
    """Return the distinct disc centres (x, y) along each line, snapped to a grid and in units of `step`."""
    segment = Segment.unpack()
    num_intervals = greatest(
        ceil(segment.length() / (step * DISC_SPACING_STEPS)), lit(1)
    )
    x, y = segment.at(col("disc_no") / num_intervals)
    discs = segments.withColumn("disc_no", explode(sequence(lit(0), num_intervals)))
    return discs.select(
        key, floor(x / step + 0.5).alias("x"), floor(y / step + 0.5).alias("y")
    ).distinct()


def _uncovered_arcs(discs: DataFrame, key: str) -> DataFrame:
    """Return the arcs of each disc that no other disc covers, counter-clockwise from angle `start` to `end`.

    `head` and `tail` identify an arc's endpoints by hashing the two discs that intersect there. Each disc is also
    joined to itself at angle 0, so an isolated disc yields one arc.
    """
    tiled = with_tile(discs, 2 * DISC_RADIUS_STEPS)
    neighbours = explode_nearby_tiles(tiled, 1).select(
        key, *TILE_KEYS, struct("x", "y").alias("other")
    )
    dx = col("other.x") - col("x")
    dy = col("other.y") - col("y")
    distance = hypot(dx, dy)
    half_angle = when(distance > 0, acos(distance / (2 * DISC_RADIUS_STEPS))).otherwise(
        0.0
    )
    covered_arcs = (
        tiled.join(neighbours, [key, *TILE_KEYS])
        .filter(distance < 2 * DISC_RADIUS_STEPS)
        .withColumn("end", pmod(atan2(dy, dx) - half_angle, lit(_TWO_PI)))
        .withColumn(
            "until", struct((col("end") + half_angle * 2).alias("angle"), "other")
        )
    )
    disc_window = Window.partitionBy(key, "x", "y").orderBy("end", "until")
    preceding_max = F.max("until").over(
        disc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overall_max = F.max("until").over(
        disc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    wrapped_max = col("last").withField("angle", col("last.angle") - _TWO_PI)
    return (
        covered_arcs.withColumns({"earlier": preceding_max, "last": overall_max})
        .withColumn("free", greatest("earlier", wrapped_max))
        .filter(col("free.angle") < col("end"))
        .select(
            key,
            "x",
            "y",
            col("free.angle").alias("start"),
            "end",
            xxhash64("free.other.x", "free.other.y", "x", "y").alias("head"),
            xxhash64("x", "y", "other.x", "other.y").alias("tail"),
        )
    )
