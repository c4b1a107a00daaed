"""Exact spatial joins between segments, and between lines and areas."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    lead,
    least,
    lit,
    transform,
    try_divide,
    when,
)

from roadplume.functions.frame import Frame
from roadplume.functions.segments import Segment, clamp_share
from roadplume.operators.containment import DEGREE_TILE, AreaIndex
from roadplume.operators.lookup import Lookup
from roadplume.operators.tiles import TILE_KEYS, cover
from roadplume.runtime import materialize


def join_intersecting_segments(
    large_df: DataFrame, small_df: DataFrame, tile_size: float = DEGREE_TILE
) -> DataFrame:
    """Return the distinct pairs of rows whose segments intersect. The segment from `small_df` is named `other`."""
    index = Lookup(
        cover(small_df, tile_size).withColumnRenamed("segment", "other"), TILE_KEYS
    )
    pairs = index.join(cover(large_df, tile_size)).filter(
        Segment.unpack().meets(Segment.unpack("other"))
    )
    return pairs.drop(*TILE_KEYS).distinct()


def _intersection_fractions(segment: Segment, edge: Segment) -> Column:
    """Locate an intersecting edge as fractions along the segment: the two overlap bounds, then the crossing point."""
    start_side = edge.side(segment.ax, segment.ay)
    end_side = edge.side(segment.bx, segment.by)
    overlap = array(
        segment.share_at(edge.ax, edge.ay), segment.share_at(edge.bx, edge.by)
    )
    return transform(
        array_append(overlap, try_divide(start_side, start_side - end_side)),
        clamp_share,
    )


def first_intersection_fraction(segment: Segment, edge: Segment) -> Column:
    """Return the fraction along a segment at which it first touches an intersecting edge."""
    fractions = _intersection_fractions(segment, edge)
    is_parallel = edge.side(segment.ax, segment.ay) == edge.side(segment.bx, segment.by)
    return when(is_parallel, least(fractions[0], fractions[1])).otherwise(fractions[2])


def clip_lines(
    segments: DataFrame, key: str, areas: AreaIndex, frame: Frame
) -> DataFrame:
    """Return one row per intersecting line and area, with the line's `covered_length` measured in `frame`.

    Segments and areas are in degrees. Each segment is split at every border intersection, so that every piece
    lies entirely inside, outside or on the border of each area and can be classified by its midpoint.
    """
    segments = materialize(segments.select(key, "segment_no", "segment"))
    segment = Segment.unpack()
    fractions = _intersection_fractions(segment, Segment.unpack("edge"))
    intersections = materialize(
        areas.join_borders(segments)
        .withColumn("start", explode(fractions))
        .drop("edge")
    )
    split_points = (
        segments.withColumn("start", lit(0.0))
        .unionByName(intersections.drop(*areas.keys))
        .distinct()
    )

    segment_window = Window.partitionBy(key, "segment_no").orderBy("start")
    x, y = segment.at((col("start") + col("end")) / 2)
    segment_length = Segment(
        *frame.project(segment.ax, segment.ay), *frame.project(segment.bx, segment.by)
    ).length()
    pieces = split_points.withColumn(
        "end", lead("start", default=1.0).over(segment_window)
    ).select(
        key,
        x.alias("x"),
        y.alias("y"),
        (segment_length * (col("end") - col("start"))).alias("length"),
    )
    covered = areas.join(pieces).select(key, *areas.keys, "length")
    touched = intersections.select(key, *areas.keys, lit(0.0).alias("length"))
    return (
        covered.unionByName(touched)
        .groupBy(key, *areas.keys)
        .agg(F.sum("length").alias("covered_length"))
    )
