"""Column expressions for planar geometries stored in a single row.

Geometries are nested arrays as in GeoJSON: a point is [x, y], a line or ring is an array of points, a polygon
is an array of closed rings with the shell first, and a multipolygon is an array of polygons.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    collect_list,
    element_at,
    exists,
    flatten,
    get,
    hypot,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from roadplume.functions.arrays import bind, map_adjacent_pairs, array_sum
from roadplume.functions.frame import DEGREES, Frame
from roadplume.functions.segments import Segment, axis_distance


def point(x: Column, y: Column) -> Column:
    """Return [x, y], or null if a coordinate is null."""
    return when(x.isNotNull() & y.isNotNull(), array(x, y))


def collect_line(sort_key: Column, vertex: Column) -> Column:
    """Aggregate a group's points into a line, ordered by `sort_key`."""
    return sort_array(
        collect_list(struct(sort_key.alias("order"), vertex.alias("vertex")))
    )["vertex"]


def remove_repeated_points(line: Column) -> Column:
    """Remove consecutive duplicate points from a line."""
    return bind(
        line,
        lambda points: F.filter(
            points, lambda vertex, i: ~vertex.eqNullSafe(get(points, i - 1))
        ),
    )


def line_segments(line: Column) -> Column:
    """Return the segments of a line or ring as an array of structs."""
    return bind(
        line,
        lambda points: map_adjacent_pairs(
            points, lambda a, b: Segment.between(a, b).pack()
        ),
    )


def line_length(line: Column, frame: Frame = DEGREES) -> Column:
    """Return the total length of a line in frame units."""

    def segment_length(a: Column, b: Column) -> Column:
        return hypot((b[0] - a[0]) * frame.x_scale, (b[1] - a[1]) * frame.y_scale)

    return array_sum(map_adjacent_pairs(line, segment_length))


def perimeter(polygons: Column, frame: Frame = DEGREES) -> Column:
    """Return the total length of a multipolygon's rings, including holes."""
    return array_sum(
        transform(flatten(polygons), lambda ring: line_length(ring, frame))
    )


def ring_area(ring: Column, frame: Frame = DEGREES) -> Column:
    """Compute the absolute shoelace area, relative to the first vertex to preserve precision far from the origin."""

    def twice_signed_area(points: Column) -> Column:
        x, y = points[0][0], points[0][1]
        return array_sum(
            map_adjacent_pairs(points, lambda a, b: Segment.between(a, b).side(x, y))
        )

    return F.abs(bind(ring, twice_signed_area)) * (frame.x_scale * frame.y_scale / 2)


def area(polygons: Column, frame: Frame = DEGREES) -> Column:
    """Return the area of a multipolygon, excluding holes."""

    def signed_ring_area(ring: Column, index: Column) -> Column:
        return ring_area(ring, frame) * when(index == 0, 1.0).otherwise(-1.0)

    return array_sum(
        flatten(transform(polygons, lambda rings: transform(rings, signed_ring_area)))
    )


def bounds(points: Column) -> tuple[Column, Column, Column, Column]:
    """Return the bounding box of an array of points as (min_x, min_y, max_x, max_y)."""
    xs = transform(points, lambda vertex: vertex[0])
    ys = transform(points, lambda vertex: vertex[1])
    return array_min(xs), array_min(ys), array_max(xs), array_max(ys)


def line_distance(line: Column, x: Column, y: Column) -> Column:
    """Return the shortest distance from a point to any segment of a line."""
    axes = map_adjacent_pairs(line, lambda a, b: Segment.between(a, b).axis())
    return array_min(transform(axes, lambda axis: axis_distance(axis, x, y)))


def line_intersects(line: Column, x: Column, y: Column) -> Column:
    """Check whether a point lies on a line. Return null if a coordinate is null."""
    on_segments = map_adjacent_pairs(
        line, lambda a, b: Segment.between(a, b).holds(x, y)
    )
    return when(x.isNotNull() & y.isNotNull(), array_contains(on_segments, True))


def is_line_endpoint(line: Column, x: Column, y: Column) -> Column:
    """Check whether a point is an endpoint of an open line. A closed line has no endpoints."""
    first = line[0]
    last = element_at(line, -1)
    query_point = point(x, y)
    return (query_point == first) != (query_point == last)


def line_contains(line: Column, x: Column, y: Column) -> Column:
    """Check whether a point lies in the interior of a line, which excludes its endpoints."""
    return line_intersects(line, x, y) & ~is_line_endpoint(line, x, y)


def _is_on_boundary(rings: Column, x: Column, y: Column) -> Column:
    return exists(rings, lambda ring: line_intersects(ring, x, y))


def _is_inside_even_odd(rings: Column, x: Column, y: Column) -> Column:
    edges = flatten(transform(rings, line_segments))
    is_inside = aggregate(
        edges,
        lit(False),
        lambda acc, edge: acc != Segment.unpack(edge).crosses_ray(x, y),
    )
    return when(x.isNotNull(), is_inside)


def polygon_contains(rings: Column, x: Column, y: Column) -> Column:
    """Check whether a point is inside a polygon (even-odd rule), excluding its boundary."""
    return _is_inside_even_odd(rings, x, y) & ~_is_on_boundary(rings, x, y)


def polygon_intersects(rings: Column, x: Column, y: Column) -> Column:
    """Check whether a point is inside a polygon (even-odd rule) or on its boundary."""
    return _is_inside_even_odd(rings, x, y) | _is_on_boundary(rings, x, y)


def polygon_intersection(rings: Column, x: Column, y: Column) -> Column:
    """Return the point if it intersects the polygon, otherwise null."""
    return when(polygon_intersects(rings, x, y), array(x, y))
