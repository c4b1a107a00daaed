"""Line segment geometry. The expressions used in joins are plain arithmetic and support codegen."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    coalesce,
    col,
    concat,
    cos,
    greatest,
    hypot,
    least,
    lit,
    sequence,
    signum,
    sin,
    transform,
    try_divide,
    when,
)

from roadplume.functions.arrays import bind

# Number of equal sides approximating each semicircular end cap of a buffer, with vertices on the circle.
CAP_SIDES = 16
_CAP_STEP = math.pi / CAP_SIDES

# A polyline's buffer is a union of discs. Their centres snap to a lattice, which bounds a disc's neighbour count
# regardless of vertex density. The radius, in lattice steps, is not an integer, so that no three
# lattice circles intersect at the same point.
DISC_RADIUS_STEPS = 150 + 1 / math.pi
DISC_SPACING_STEPS = 20
ARC_STEP = math.pi / 32


def clamp_share(share: Column) -> Column:
    """Clamp a fraction of a segment to [0, 1]."""
    return least(greatest(share, lit(0.0)), lit(1.0))


class Segment(NamedTuple):
    """The segment from (ax, ay) to (bx, by), as four Columns. The endpoints may coincide."""

    ax: Column
    ay: Column
    bx: Column
    by: Column

    @classmethod
    def between(cls, start: Column, end: Column) -> "Segment":
        """Create a segment from two [x, y] points."""
        return cls(start[0], start[1], end[0], end[1])

    @classmethod
    def unpack(cls, packed: Column | str = "segment") -> "Segment":
        """Create a segment from a struct produced by `pack`."""
        struct = col(packed) if isinstance(packed, str) else packed
        return cls(*(struct[name] for name in cls._fields))

    def pack(self) -> Column:
        """Pack the four coordinates into a struct."""
        return F.struct(*(value.alias(name) for name, value in zip(self._fields, self)))

    def length(self) -> Column:
        return hypot(self.bx - self.ax, self.by - self.ay)

    def at(self, share: Column) -> tuple[Column, Column]:
        """Interpolate the point at fraction `share` from a (0) to b (1)."""
        return (
            self.ax + (self.bx - self.ax) * share,
            self.ay + (self.by - self.ay) * share,
        )

    def share_at(self, x: Column, y: Column) -> Column:
        """Project a point onto the line as a fraction from a (0) to b (1). Return null for a zero-length segment."""
        dx, dy = self.bx - self.ax, self.by - self.ay
        return try_divide((x - self.ax) * dx + (y - self.ay) * dy, dx * dx + dy * dy)

    def side(self, x: Column, y: Column) -> Column:
        """Return the cross product: positive for a point left of the line from a to b, negative if right, 0 on it."""
        return (self.bx - self.ax) * (y - self.ay) - (self.by - self.ay) * (x - self.ax)

    def x_range(self) -> tuple[Column, Column]:
        return least(self.ax, self.bx), greatest(self.ax, self.bx)

    def y_range(self) -> tuple[Column, Column]:
        return least(self.ay, self.by), greatest(self.ay, self.by)

    def x_range_within(self, min_y: Column, max_y: Column) -> tuple[Column, Column]:
        """Return the minimum and maximum x of the segment clipped to a horizontal band."""

        def x_at(y: Column, default_fraction: float) -> Column:
            share = coalesce(
                try_divide(y - self.ay, self.by - self.ay), lit(default_fraction)
            )
            return self.ax + (self.bx - self.ax) * clamp_share(share)

        endpoint_xs = x_at(min_y, 0.0), x_at(max_y, 1.0)
        return least(*endpoint_xs), greatest(*endpoint_xs)

    def holds(self, x: Column, y: Column, tolerance: float = 0.0) -> Column:
        """Check whether a point lies on the segment. The check is exact for endpoints and axis-aligned segments."""
        threshold = self.length() * tolerance if tolerance else lit(0.0)
        return (
            x.between(*self.x_range())
            & y.between(*self.y_range())
            & (F.abs(self.side(x, y)) <= threshold)
        )

    def crosses_ray(self, x: Column, y: Column) -> Column:
        """Check whether a ray cast east from a point crosses the segment, counting a shared vertex once."""
        is_upward = self.by > y
        return ((self.ay > y) != is_upward) & ((self.side(x, y) > 0) == is_upward)

    def meets(self, other: "Segment") -> Column:
        """Check whether two segments intersect."""

        def overlap(
            first: tuple[Column, Column], second: tuple[Column, Column]
        ) -> Column:
            return (first[0] <= second[1]) & (second[0] <= first[1])

        def straddles(line: Segment, segment: Segment) -> Column:
            return (
                signum(line.side(segment.ax, segment.ay))
                * signum(line.side(segment.bx, segment.by))
                <= 0
            )

        bboxes_overlap = overlap(self.x_range(), other.x_range()) & overlap(
            self.y_range(), other.y_range()
        )
        return bboxes_overlap & straddles(self, other) & straddles(other, self)

    def axis(self) -> Column:
        """Return the start point, unit direction and half length, the cheapest form for computing distances.

        The direction of a zero-length segment defaults to east.
        """
        length = self.length()
        return F.struct(
            self.ax.alias("x"),
            self.ay.alias("y"),
            coalesce(try_divide(self.bx - self.ax, length), lit(1.0)).alias("ux"),
            coalesce(try_divide(self.by - self.ay, length), lit(0.0)).alias("uy"),
            (length / 2).alias("half"),
        )

    def buffer_ring(self, radius: float) -> Column:
        """Return the segment's buffer as a closed ring of 35 points, or 33 for a zero-length segment."""
        heading = atan2(self.by - self.ay, self.bx - self.ax)
        vertex_indices = sequence(
            lit(0), when(self.length() > 0, CAP_SIDES).otherwise(CAP_SIDES - 1)
        )

        def build_cap(x: Column, y: Column, angle_offset: float) -> Column:
            angles = transform(
                vertex_indices, lambda i: heading + angle_offset + i * _CAP_STEP
            )
            return transform(
                angles,
                lambda angle: array(x + cos(angle) * radius, y + sin(angle) * radius),
            )

        boundary = concat(
            build_cap(self.bx, self.by, -math.pi / 2),
            build_cap(self.ax, self.ay, math.pi / 2),
        )
        return when(
            heading.isNotNull(),
            bind(boundary, lambda ring: concat(ring, F.slice(ring, 1, 1))),
        )


def _offsets(axis: Column, x: Column, y: Column) -> tuple[Column, Column]:
    """Return a point's axial offset past the segment's nearer endpoint and its perpendicular offset from the axis."""
    dx = x - axis["x"]
    dy = y - axis["y"]
    ux = axis["ux"]
    uy = axis["uy"]
    half_length = axis["half"]
    axial_offset = greatest(
        F.abs(dx * ux + dy * uy - half_length) - half_length, lit(0.0)
    )
    return axial_offset, F.abs(dy * ux - dx * uy)


def axis_distance(axis: Column, x: Column, y: Column) -> Column:
    """Return the shortest distance from a point to a segment given by `Segment.axis`."""
    return hypot(*_offsets(axis, x, y))


def axis_position(axis: Column, x: Column, y: Column) -> Column:
    """Return the distance from the start of a segment given by `Segment.axis` to its closest point to (x, y)."""
    projection = (x - axis["x"]) * axis["ux"] + (y - axis["y"]) * axis["uy"]
    return least(greatest(projection, lit(0.0)), 2 * axis["half"])


def buffer_reach(axis: Column, x: Column, y: Column) -> Column:
    """Return the radius at which `Segment.buffer_ring` passes through a point.

    The point is strictly inside every buffer with a larger radius, so containment checks need not traverse the ring.
    """
    axial_offset, perpendicular_offset = _offsets(axis, x, y)
    angle_from_side_midpoint = (
        atan2(perpendicular_offset, axial_offset) % _CAP_STEP - _CAP_STEP / 2
    )
    cap_radius = (
        hypot(axial_offset, perpendicular_offset)
        * cos(angle_from_side_midpoint)
        / math.cos(_CAP_STEP / 2)
    )
    return when(axial_offset > 0, cap_radius).otherwise(perpendicular_offset)
