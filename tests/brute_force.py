"""Brute-force reference implementations for testing the geometry operators."""

import math
import random
from fractions import Fraction
from itertools import pairwise


def segment_distance(point, a, b) -> float:
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = (
        ((point[0] - a[0]) * dx + (point[1] - a[1]) * dy) / (dx * dx + dy * dy)
        if dx or dy
        else 0.0
    )
    t = min(max(t, 0.0), 1.0)
    return math.dist(point, (a[0] + t * dx, a[1] + t * dy))


def line_distance(point, line) -> float:
    return min(segment_distance(point, a, b) for a, b in pairwise(line))


def locate_point(point, rings) -> str:
    """Classify a point as 'border', 'inside' or 'outside' by ray casting with exact arithmetic."""
    x, y = map(Fraction, point)
    crossings = 0
    for a, b in (edge for ring in rings for edge in pairwise(ring)):
        if min(a[1], b[1]) <= point[1] <= max(a[1], b[1]):
            ax, ay, bx, by = map(Fraction, (*a, *b))
            if (bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(
                ax, bx
            ):
                return "border"
            crossings += (ay > y) != (by > y) and x < ax + (y - ay) / (by - ay) * (
                bx - ax
            )
    return "inside" if crossings % 2 else "outside"


def douglas_peucker(line, tolerance: float) -> list:
    distances = [segment_distance(point, line[0], line[-1]) for point in line]
    if max(distances) <= tolerance:
        return line if len(line) < 3 else [line[0], line[-1]]
    split_index = distances.index(max(distances))
    return douglas_peucker(line[: split_index + 1], tolerance)[:-1] + douglas_peucker(
        line[split_index:], tolerance
    )


def random_walk(
    rng: random.Random, num_points: int, step: float, spread: float
) -> list[tuple[float, float]]:
    line = [(rng.uniform(-spread, spread), rng.uniform(-spread, spread))]
    for _ in range(num_points - 1):
        line.append(
            (
                line[-1][0] + rng.uniform(-step, step),
                line[-1][1] + rng.uniform(-step, step),
            )
        )
    return line


def jts_geometry(spark, wkt: str):
    """Parse WKT with JTS, an independent geometry library that ships with Spark."""
    return spark._jvm.org.locationtech.jts.io.WKTReader().read(wkt)


def line_text(line) -> str:
    return "LINESTRING ({})".format(", ".join(f"{x} {y}" for x, y in line))


def jts_buffer(spark, line, radius: float):
    """Buffer a line by `radius`, one half at a time because JTS leaves spurious holes in small closed lines."""
    halves = line[: len(line) // 2 + 1], line[len(line) // 2 - 1 :]
    first, second = (
        jts_geometry(spark, line_text(half)).buffer(radius, 32) for half in halves
    )
    return first.union(second)
