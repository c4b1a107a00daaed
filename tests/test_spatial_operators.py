"""Tests for spatial joins, ring assembly and buffers against brute-force reference results."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array, transform

from roadplume.functions.frame import DEGREES
from roadplume.functions.geometry import area
from roadplume.functions.hexgrid import HexGrid
from roadplume.functions.wkt import multipolygon_wkt, polygon_wkt
from roadplume.operators.buffers import buffer_lines
from roadplume.operators.containment import AreaIndex, cells_in_areas
from roadplume.operators.nearest import join_nearest_line, snap_to_lines
from roadplume.operators.overlay import clip_lines
from roadplume.operators.proximity import join_near_lines
from roadplume.operators.rings import assemble_polygons
from roadplume.operators.tiles import cover, explode_segments
from roadplume.runtime import BROADCAST_LIMIT_CONF_KEY
from tests.brute_force import (
    jts_geometry,
    line_distance,
    line_text,
    locate_point,
    random_walk,
)
from tests.builders import lines, table
from tests.compare import assert_rows


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure):
    if request.param == "shuffled":
        configure(
            {
                BROADCAST_LIMIT_CONF_KEY: "0",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )


def segments(spark, coordinates_by_id):
    return explode_segments(lines(spark, coordinates_by_id), "id")


def points(spark, positions):
    return table(spark, positions, "x double, y double")


def make_lines_and_points():
    """Return lines (including duplicate, zero-length and long diagonal ones) and both nearby and distant query points."""
    rng = random.Random(4)
    polylines = [
        random_walk(rng, rng.randrange(2, 9), step=120, spread=900) for _ in range(25)
    ]
    polylines += [
        polylines[3],
        polylines[4][::-1],
        [(50.0, 50.0)] * 2,
        [(-9000.0, -7000.0), (9000.0, 7100.0)],
    ]
    query_points = [
        (rng.uniform(-1200, 1200), rng.uniform(-1200, 1200)) for _ in range(600)
    ]
    return dict(enumerate(polylines)), [*query_points, polylines[3][1], (4e6, -9e6)]


def brute_force_nearest(point, lines_by_id):
    distances = {key: line_distance(point, line) for key, line in lines_by_id.items()}
    return min(
        (key, distance)
        for key, distance in distances.items()
        if distance <= min(distances.values()) + 1e-6
    )


def test_join_near_lines_returns_each_match_once(spark, either_join):
    lines_by_id, query_points = make_lines_and_points()
    expected = [
        (*point, key)
        for point in query_points
        for key, line in lines_by_id.items()
        if line_distance(point, line) < 150
    ]
    assert_rows(
        join_near_lines(
            points(spark, query_points),
            segments(spark, lines_by_id.items()),
            "id",
            150.0,
        ),
        expected,
    )


def test_join_near_lines_excludes_points_exactly_at_radius(spark):
    points_df = points(spark, [(5, 150), (5, 149.999), (100, 120)])
    assert_rows(
        join_near_lines(
            points_df, segments(spark, [(1, [(0, 0), (10, 0)])]), "id", 150.0
        ),
        [(5.0, 149.999, 1)],
    )


def test_join_nearest_line_matches_at_any_distance(spark, either_join):
    lines_by_id, query_points = make_lines_and_points()
    result_df = join_nearest_line(
        points(spark, query_points), segments(spark, lines_by_id.items()), "id"
    )
    assert_rows(
        result_df,
        [(*point, *brute_force_nearest(point, lines_by_id)) for point in query_points],
    )


def test_snap_to_lines_returns_one_row_per_input_point(spark, either_join):
    lines_by_id, query_points = make_lines_and_points()
    nearest_matches = [
        (point, *brute_force_nearest(point, lines_by_id)) for point in query_points
    ] * 2
    result_df = snap_to_lines(
        points(spark, query_points * 2),
        segments(spark, lines_by_id.items()),
        "id",
        60.0,
    )
    assert_rows(
        result_df,
        [
            (*point, key if distance < 60 else None)
            for point, key, distance in nearest_matches
        ],
    )


def test_diagonal_tile_count_is_linear_in_length(spark):
    assert (
        1000
        <= cover(segments(spark, [(1, [(0.3, 0.1), (1000, 1000)])]), 1.0).count()
        <= 3000
    )


def make_edge_case_polygons():
    """Return self-intersecting polygons with vertices on tile boundaries, one with a hole, and a very large one."""
    rng = random.Random(5)
    vertex_lists = (
        [(rng.randrange(-12, 13), rng.randrange(-12, 13)) for _ in range(7)]
        for _ in range(12)
    )
    polygons = {key: [[*ring, ring[0]]] for key, ring in enumerate(vertex_lists)}
    polygons[20] = [
        [(-size, -size), (size, -size), (size, size), (-size, size), (-size, -size)]
        for size in (12, 8, 2)
    ]
    polygons[21] = [
        [(-90_000, -90_000), (90_000, 90_000), (-90_000, 90_000), (-90_000, -90_000)]
    ]
    return polygons


def edges(spark, polygons):
    return segments(
        spark, [(key, ring) for key, rings in polygons.items() for ring in rings]
    )


@pytest.mark.parametrize("tile_size", [1.0, 3.7])
def test_point_in_polygon_join_includes_and_flags_boundary_points(
    spark, either_join, tile_size
):
    polygons = make_edge_case_polygons()
    query_points = [(x / 2, y / 2) for x in range(-27, 28) for y in range(-27, 28, 3)]
    locations = (
        (point, key, locate_point(point, rings))
        for point in query_points
        for key, rings in polygons.items()
    )
    expected = [
        (*point, key, location == "border")
        for point, key, location in locations
        if location != "outside"
    ]
    assert_rows(
        AreaIndex(edges(spark, polygons), ["id"], tile_size).join(
            points(spark, query_points)
        ),
        expected,
    )


def test_cells_in_areas_returns_cells_with_centre_inside_polygon(spark):
    polygons = {
        key: rings for key, rings in make_edge_case_polygons().items() if key != 21
    }
    grid = HexGrid(0.73, DEGREES)
    cells = [(q, r) for q in range(-16, 17) for r in range(-12, 13)]
    centres = {
        (q, r): ((q + r / 2) * grid.column_step, r * grid.row_step) for q, r in cells
    }
    expected = [
        (key, *cell)
        for cell in centres
        for key in polygons
        if locate_point(centres[cell], polygons[key]) == "inside"
    ]
    assert_rows(cells_in_areas(edges(spark, polygons), ["id"], grid), expected)


def test_line_polygon_intersections_match_jts(spark):
    rng = random.Random(6)
    rings = [
        [(0, 0), (8, 0), (8, 8), (4, 4), (0, 8), (0, 0)],
        [(1, 1), (1, 3), (3, 3), (3, 1), (1, 1)],
    ]
    grid_points = [(x, y) for x in range(-2, 11) for y in range(-2, 11)]
    polylines = [rng.sample(grid_points, 2) for _ in range(120)]
    polylines += [
        [(5, 5), (9, 9)],
        [(4, 4), (4, 9)],
        [(1.5, 2), (2.5, 2)],
        [(8, 2), (8, 3)],
        [(5, 1), (6, 2), (7, 1)],
    ]
    polygon = jts_geometry(
        spark, "POLYGON ({})".format(", ".join(line_text(ring)[11:] for ring in rings))
    )
    intersections = {
        key: polygon.intersection(jts_geometry(spark, line_text(line)))
        for key, line in enumerate(polylines)
    }
    expected = [
        (key, 7, geometry.getLength())
        for key, geometry in intersections.items()
        if not geometry.isEmpty()
    ]

    index = AreaIndex(
        edges(spark, {7: rings}).withColumnRenamed("id", "area"), ["area"], 2.0
    )
    assert_rows(
        clip_lines(segments(spark, enumerate(polylines)), "id", index, DEGREES),
        expected,
    )
    assert_rows(
        index.join_lines(segments(spark, enumerate(polylines)), "id"),
        [row[:2] for row in expected],
    )


def test_rings_are_assembled_from_unordered_and_reversed_segments(spark):
    rng = random.Random(7)

    def make_square_edges(key, west, south, size):
        vertices = [
            (west, south),
            (west + size, south),
            (west + size, south + size),
            (west, south + size),
        ]
        square_edges = [
            [vertices[n - 1], vertices[n]][:: rng.choice([1, -1])] for n in range(4)
        ]
        return [(key, hash(edge[0]), hash(edge[1]), edge) for edge in square_edges]

    nested_edges = [
        edge
        for inset in range(4)
        for edge in make_square_edges(1, inset, inset, 10 - 2 * inset)
    ] + make_square_edges(1, 20, 0, 3)
    shared_vertex_edges = make_square_edges(2, 0, 0, 2) + make_square_edges(2, 2, 2, 3)
    rows = rng.sample(nested_edges + shared_vertex_edges, 28)
    schema = "id long, head long, tail long, coordinates array<array<double>>"
    polygons = col("polygons")
    summary_df = assemble_polygons(table(spark, rows, schema), ["id"]).select(
        "id",
        sort_array(transform(polygons, F.size)),
        area(polygons),
        multipolygon_wkt(polygons),
    )
    actual = [
        (*row[:3], jts_geometry(spark, row[3]).isValid())
        for row in summary_df.collect()
    ]
    assert_rows(
        actual,
        [(1, [1, 2, 2], 100.0 - 64 + 36 - 16 + 9, True), (2, [1, 1], 13.0, True)],
    )


def test_line_buffers_are_valid_and_match_jts_within_tolerance(spark):
    rng = random.Random(8)

    def make_circle(radius):
        return [
            (radius * math.cos(n * math.pi / 90), radius * math.sin(n * math.pi / 90))
            for n in range(181)
        ]

    polylines = [
        [(7.5, 7.5), (7.5, 7.5)],
        [(0.49, 0.49), (0.51, 0.51)],
        [(0, 0), (9000, 7000)],
        [(0, 0), (1000, 0), (1000, 300), (0, 300)],
        [(0, 0), (900, 0), (900, 900), (0, 900), (0, 0), (900, 900), (0, 0)],
        *map(make_circle, (20, 149, 150, 151, 400)),
        *(random_walk(rng, 30, step, spread=1e6) for step in (1, 40, 300, 900)),
    ]
    buffers_df = buffer_lines(
        segments(spark, enumerate(polylines)), "id", 150.0
    ).select("id", polygon_wkt(col("rings")))
    wkt_by_id = dict(buffers_df.collect())
    for key, line in enumerate(polylines):
        buffer_geom = jts_geometry(spark, wkt_by_id[key])
        centre_line = jts_geometry(spark, line_text(line))
        assert buffer_geom.isValid(), key
        assert buffer_geom.covers(centre_line.buffer(148.0, 64)) and centre_line.buffer(
            152.0, 64
        ).covers(buffer_geom), key
        assert buffer_geom.getArea() == pytest.approx(
            centre_line.buffer(150.0, 64).getArea(), rel=0.012
        ), key
