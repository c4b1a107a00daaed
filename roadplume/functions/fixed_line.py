"""Distances and spatial predicates against a constant line, evaluated per row without a join or a shuffle."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    expr,
    least,
    lit,
    struct,
    transform,
    when,
)

from roadplume.functions import geometry
from roadplume.functions.arrays import bind
from roadplume.functions.frame import DEGREES, Frame
from roadplume.functions.segments import Segment, axis_distance

Points = Sequence[Sequence[float]]

# Lines with up to this many segments are unrolled into a single expression that supports codegen.
_MAX_UNROLLED_SEGMENTS = 16
# Padding in degrees for pre-filters, so that rounding errors cannot reject a match.
_TOLERANCE = 1e-9


def _line_literal(points: Points) -> Column:
    return expr(
        "array({})".format(
            ", ".join(f"array({float(x)!r}D, {float(y)!r}D)" for x, y in points)
        )
    )


@dataclass(frozen=True)
class FixedLine:
    """A constant line of two or more [lon, lat] points, measured in a coordinate frame.

    An empty line represents one that was not found: no position matches it and distances to it are null.
    """

    points: Points
    frame: Frame = DEGREES

    def exists(self) -> Column:
        return lit(bool(self.points))

    def literal(self) -> Column:
        """Return the line as an array literal in degrees, or null if it is empty."""
        return (
            _line_literal(self.points)
            if self.points
            else lit(None).cast("array<array<double>>")
        )

    def segments(self) -> list[Segment]:
        """Return the line's segments, projected into the frame."""
        if not self.points:
            return [Segment(*[lit(None).cast("double")] * 4)]
        return [Segment(*map(lit, (*a, *b))) for a, b in pairwise(self._projected())]

    def box_holds(self, lon: Column, lat: Column, margin: float = 0.0) -> Column:
        """Check whether a position is in the line's bounding box padded by `margin`. Supports predicate pushdown."""
        if not self.points:
            return lit(False)
        lons, lats = zip(*self.points)
        lon_margin = margin / self.frame.x_scale + _TOLERANCE
        lat_margin = margin / self.frame.y_scale + _TOLERANCE
        in_lon_range = lon.between(min(lons) - lon_margin, max(lons) + lon_margin)
        return in_lon_range & lat.between(
            min(lats) - lat_margin, max(lats) + lat_margin
        )

    def distance(self, lon: Column, lat: Column) -> Column:
        """Return the shortest distance from a position to the line, or null if a coordinate is null."""
        x, y = self.frame.project(lon, lat)
        if len(self.points) > _MAX_UNROLLED_SEGMENTS + 1:
            return when(
                lon.isNotNull() & lat.isNotNull(), self._distance_by_stretch(x, y)
            )
        distances = [axis_distance(segment.axis(), x, y) for segment in self.segments()]
        return least(*distances) if len(distances) > 1 else distances[0]

    def is_closer(self, lon: Column, lat: Column, distance: float) -> Column:
        """Check whether a position is strictly closer to the line than `distance`."""
        return self.box_holds(lon, lat, distance) & (self.distance(lon, lat) < distance)

    def intersects(self, lon: Column, lat: Column) -> Column:
        """Check whether a position lies on the line. Return null if a coordinate is null."""
        on_line = self.box_holds(lon, lat) & geometry.line_intersects(
            self.literal(), lon, lat
        )
        return when(lon.isNotNull() & lat.isNotNull(), on_line)

    def _projected(self) -> list[tuple[float, float]]:
        return [self.frame.project(float(lon), float(lat)) for lon, lat in self.points]

    def _distance_by_stretch(self, x: Column, y: Column) -> Column:
        """Compute the distance to a long line by splitting it into about sqrt(n) sections.

        A section deviates by at most `bulge` from the chord between its endpoints, so the distance to the chord
        gives lower and upper bounds on the distance to the section. Sections that cannot be the nearest are pruned.
        """
        points = self._projected()
        size = math.isqrt(len(points))
        sections = array(
            *(
                _build_section_struct(points[i : i + size + 1])
                for i in range(0, len(points) - 1, size)
            )
        )

        def chord_distance(section: Column) -> Column:
            return axis_distance(section["chord"], x, y)

        def min_distance(upper_bound: Column) -> Column:
            candidates = F.filter(
                sections,
                lambda section: chord_distance(section) - section["bulge"]
                <= upper_bound,
            )
            return array_min(
                transform(
                    candidates["line"], lambda line: geometry.line_distance(line, x, y)
                )
            )

        return bind(
            array_min(transform(sections, lambda s: chord_distance(s) + s["bulge"])),
            min_distance,
        )


def _build_section_struct(points: Points) -> Column:
    start = complex(*points[0])
    end = complex(*points[-1])

    def chord_distance(vertex: complex) -> float:
        fraction = ((vertex - start) / (end - start)).real if end != start else 0.0
        return abs(vertex - start - (end - start) * min(max(fraction, 0.0), 1.0))

    return struct(
        Segment(*map(lit, (*points[0], *points[-1]))).axis().alias("chord"),
        lit(max(chord_distance(complex(*vertex)) for vertex in points)).alias("bulge"),
        _line_literal(points).alias("line"),
    )
