"""Tests for planar geometry, projection and hex grid column expressions."""

import math
import random

import pytest
from pyspark.sql.functions import array, call_function, col, expr, reverse, transform

from roadplume.functions import geometry
from roadplume.functions.fixed_line import FixedLine
from roadplume.functions.frame import (
    CITY_FRAME,
    DEGREES,
    MERCATOR_RADIUS,
    Frame,
    web_mercator,
)
from roadplume.functions.hexgrid import HexGrid, cell_id
from roadplume.functions.segments import Segment, buffer_reach
from roadplume.functions.sql import register_functions
from roadplume.functions.wkt import polygon_wkt
from tests import brute_force
from tests.builders import lines, table
from tests.compare import assert_rows

SHELL = [(0, 0), (8, 0), (8, 8), (4, 4), (0, 8), (0, 0)]
HOLE = [(1, 1), (1, 3), (3, 3), (3, 1), (1, 1)]


def points(spark, positions):
    return table(spark, positions, "x double, y double")


def xy():
    return col("x"), col("y")


def literal(line):
    return FixedLine(line).literal()


@pytest.fixture(scope="module", params=["columns", "sql"])
def geo(request, spark):
    """Look up geometry functions by name, parametrized over the Column API and registered SQL functions."""
    if request.param == "columns":
        return {
            "distance": geometry.line_distance,
            "line_intersects": geometry.line_intersects,
            "line_contains": geometry.line_contains,
            "contains": geometry.polygon_contains,
            "intersects": geometry.polygon_intersects,
            "intersection": geometry.polygon_intersection,
        }.get
    register_functions(spark)
    return lambda name: lambda shape, x, y: call_function(
        f"geo_{name}", shape, call_function("geo_point", x, y)
    )


def test_point_line_distance_and_predicates(spark, geo):
    expected = [
        (5.0, 3.0, 3.0, False, False),
        (13.0, 4.0, 5.0, False, False),
        (12.0, 0.0, 2.0, False, False),
        (5.0, 0.0, 0.0, True, True),
        (0.0, 0.0, 0.0, True, False),
        (None, 7.0, None, None, None),
        (99.0, None, None, None, None),
    ]
    line = literal([(0, 0), (10, 0), (10, 0)])
    relations = (
        geo(name)(line, *xy())
        for name in ("distance", "line_intersects", "line_contains")
    )
    assert_rows(points(spark, expected).select("*", *relations), expected)


def test_closed_line_contains_its_start_point(spark, geo):
    assert (
        points(spark, [(0, 0)])
        .select(geo("line_contains")(literal(SHELL), *xy()))
        .first()[0]
    )


def test_point_in_polygon_with_hole(spark, geo):
    positions = [(x / 2, y / 2) for x in range(-1, 18) for y in range(-1, 18)]
    expected = [(None, 20.0, None, None, None), (2.0, None, None, None, None)]
    for point in positions:
        location = brute_force.locate_point(point, [SHELL, HOLE])
        expected.append(
            (
                *point,
                location == "inside",
                location != "outside",
                None if location == "outside" else point,
            )
        )
    rings = array(literal(SHELL), literal(HOLE))
    relations = (
        geo(name)(rings, *xy()) for name in ("contains", "intersects", "intersection")
    )
    assert_rows(points(spark, expected).select("*", *relations), expected)


def test_area_and_perimeter_ignore_ring_orientation(spark):
    shapes = (
        array(array(literal(SHELL[::direction]), literal(HOLE)))
        for direction in (1, -1)
    )
    measures = [
        measure(shape)
        for shape in shapes
        for measure in (geometry.area, geometry.perimeter)
    ]
    assert_rows(spark.range(1).select(measures), [(44.0, 32 + 8 * math.sqrt(2)) * 2])


@pytest.mark.parametrize(
    "line, corners",
    [([(0, 0), (10, 0)], 35), ([(3, 9), (-4, 2.5)], 35), ([(1, 1), (1, 1)], 33)],
)
def test_segment_buffer_matches_jts(spark, line, corners):
    register_functions(spark)
    ring = Segment.between(col("coordinates")[0], col("coordinates")[1]).buffer_ring(
        2.0
    )
    sql_exprs = [
        expr(f"{name}(geo_buffer(coordinates, 2))")
        for name in ("geo_polygon_wkt", "geo_area")
    ]
    row = (
        lines(spark, [(1, line)])
        .select(polygon_wkt(array(ring)), geometry.ring_area(ring), *sql_exprs)
        .first()
    )
    expected = brute_force.jts_geometry(spark, brute_force.line_text(line)).buffer(2.0)
    for wkt, area in (row[:2], row[2:]):
        actual = brute_force.jts_geometry(spark, wkt)
        assert actual.getNumPoints() == corners
        assert actual.buffer(1e-9).covers(expected) and expected.buffer(1e-9).covers(
            actual
        )
        assert area == pytest.approx(expected.getArea())


@pytest.mark.parametrize("line", [[(0, 0), (300, 170)], [(5, 5), (5, 5)]])
def test_buffer_reach_matches_buffer_ring_near_boundary(spark, line):
    rng = random.Random(1)
    polar = [
        (rng.choice(line), rng.uniform(173, 176), rng.uniform(0, 7))
        for _ in range(2000)
    ]
    near_boundary = [
        (x + radius * math.cos(angle), y + radius * math.sin(angle))
        for (x, y), radius, angle in polar
    ]
    segment = FixedLine(line).segments()[0]
    ring = spark.range(1).select(segment.buffer_ring(175.0)).first()[0]
    result_df = points(spark, near_boundary).select(
        "*", buffer_reach(segment.axis(), *xy()) < 175
    )
    assert_rows(
        result_df,
        [
            (*point, brute_force.locate_point(point, [ring]) == "inside")
            for point in near_boundary
        ],
    )


@pytest.mark.parametrize("size", [2, 17, 18, 1200])
def test_fixed_line_distance_for_short_and_long_lines(spark, size):
    rng = random.Random(size)
    line = brute_force.random_walk(rng, size, step=3, spread=1)
    query_points = [*brute_force.random_walk(rng, 100, step=20, spread=1), *line[::50]]
    expected = [
        (*point, brute_force.line_distance(point, line), point in line)
        for point in query_points
    ]
    fixed = FixedLine(line)
    result_df = points(spark, [*query_points, (None, 1e6)]).select(
        "*", fixed.distance(*xy()), fixed.intersects(*xy())
    )
    assert_rows(result_df, [*expected, (None, 1e6, None, None)])


def test_hex_grid_assigns_nearest_cell_and_breaks_ties_eastward(spark):
    grid = HexGrid(2.0, DEGREES)
    rng = random.Random(2)
    centres = {
        (q, r): (2 * math.sqrt(3) * (q + r / 2), 3.0 * r)
        for q in range(-9, 10)
        for r in range(-6, 7)
    }
    ties = [(0.0, 3.0), (0.0, -3.5), (0.0, 2.0), (0.0, -2.0), (0.0, 4.0)]
    query_points = [
        *((rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(500)),
        *centres.values(),
        *ties,
    ]

    def find_nearest_cell(point):
        return min(
            centres,
            key=lambda cell: (
                round(math.dist(point, centres[cell]), 9),
                -centres[cell][0],
            ),
        )

    expected = [
        *((*point, *find_nearest_cell(point)) for point in query_points),
        (None, 1.0, None, None),
    ]
    assert_rows(points(spark, expected).select("*", *grid.cell(*xy())), expected)


def test_cell_ids_preserve_coordinate_order(spark):
    cells = [(q, r) for q in (-200_000, -1, 0, 5) for r in (-130_000, -1, 0, 44_000)]
    sorted_df = table(spark, cells[::-1], "q long, r long").orderBy(
        cell_id(col("q"), col("r"))
    )
    assert list(map(tuple, sorted_df.collect())) == cells


def test_web_mercator_round_trips_and_returns_null_near_poles(spark):
    valid_row, polar_row = (
        points(spark, [(20.46, -44.8), (3.0, 85.07)])
        .select(web_mercator(*xy()))
        .collect()
    )
    x, y = (value / MERCATOR_RADIUS for value in valid_row[0])
    assert (math.degrees(x), math.degrees(math.atan(math.sinh(y)))) == pytest.approx(
        (20.46, -44.8), abs=1e-12
    )
    assert polar_row[0] is None


def test_sql_projections_match_column_functions(spark):
    frame = Frame.around(-70.6, -33.4)
    line = col("coordinates")
    register_functions(spark, frame)
    flipped = transform(line, lambda point: reverse(web_mercator(point[0], point[1])))
    lines_df = lines(spark, [(1, [(-70.5, -33.5), (-71, 89)]), (2, None)])
    sql_df = lines_df.selectExpr(
        "geo_to_metres(coordinates)", "geo_flip(geo_to_mercator(coordinates))"
    )
    assert_rows(sql_df, lines_df.select(frame.project_line(line), flipped).collect())


def test_frame_around_city_matches_city_scale_and_round_trips():
    frame = Frame.around(20.46, 44.8)
    assert frame.x_scale == pytest.approx(CITY_FRAME.x_scale, abs=1)
    assert frame.unproject(*frame.project(20.5, 44.7)) == pytest.approx((20.5, 44.7))
