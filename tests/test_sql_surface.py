"""Tests for the spatial SQL functions and views against an independent geometry library (JTS)."""

import random

import pytest

from roadplume.analytics import views
from roadplume.functions.frame import CITY_FRAME
from roadplume.functions.sql import register_functions
from roadplume.plans import analyst
from roadplume.plans.common_sql import POINTS_CTE
from roadplume.sources.tables import Tables
from tests import brute_force
from tests.builders import lines, sample, samples, write_tables
from tests.compare import assert_rows, fetch_sql_rows

MULTIPOLYGON_WKT = "MULTIPOLYGON (((0 0, 8 0, 8 8, 0 8, 0 0), (2 2, 2 6, 6 6, 6 2, 2 2)), ((20 0, 22 0, 22 2, 20 0)))"


@pytest.fixture(scope="module")
def session(spark):
    isolated_session = spark.newSession()
    register_functions(isolated_session)
    return isolated_session


def test_multipolygon_area_and_wkt_are_consistent_with_jts(session, folders):
    shapes_df = (
        Tables(session, folders["sf0.1"]).shapes().filter("wkt ILIKE '%MULTIPOLYGON%'")
    )
    parsed_df = shapes_df.selectExpr("geo_multipolygon_from_wkt(wkt) AS parts")
    result_df = parsed_df.selectExpr(
        "geo_multipolygon_wkt(parts)", "geo_multipolygon_area(parts)"
    )
    rows = [row for row in result_df.collect() if row[0]]
    assert len(rows) == 100
    assert all(
        area == pytest.approx(brute_force.jts_geometry(session, wkt).getArea())
        for wkt, area in rows
    )


def test_spatial_predicates_match_jts_for_multipolygon_with_hole(session):
    rng = random.Random(5)
    multipolygon = brute_force.jts_geometry(session, MULTIPOLYGON_WKT)
    start_points = [(rng.randrange(-2, 24), rng.randrange(-2, 10)) for _ in range(150)]
    polylines = [
        [(x, y), (x + rng.randrange(1, 4), y + rng.randrange(-2, 3)), (x + 1, y + 2)]
        for x, y in start_points
    ]
    polylines += [[(3, 3), (5, 5)], [(-1, 1), (9, 1)]]
    input_df = lines(session, enumerate(polylines)).selectExpr(
        "*", f"geo_multipolygon_from_wkt('{MULTIPOLYGON_WKT}') AS parts"
    )
    result_df = input_df.selectExpr(
        "id",
        "geo_line_meets_area(coordinates, flatten(parts))",
        "geo_multipolygon_contains(parts, coordinates[0])",
        "geo_multipolygon_intersects(parts, coordinates[0])",
    )
    expected = []
    for line_id, line in enumerate(polylines):
        line_geom = brute_force.jts_geometry(session, brute_force.line_text(line))
        start = line_geom.getStartPoint()
        expected.append(
            (
                line_id,
                multipolygon.intersects(line_geom),
                multipolygon.contains(start),
                multipolygon.intersects(start),
            )
        )
    assert_rows(result_df, expected)


def test_geo_buffer_returns_valid_polygon_within_distance_tolerance(session):
    rng = random.Random(6)
    polylines = [
        [(0, 0), (900, 0), (900, 900), (0, 900), (0, 0)],
        [(5, 5)] * 3,
        [(0, 0), (400, 0), (0, 0)],
    ]
    polylines += [
        brute_force.random_walk(rng, 12, step, spread=9000)
        for step in (3, 100, 250, 400)
    ]
    buffers_df = lines(session, enumerate(polylines)).selectExpr(
        "id", "geo_polygon_wkt(geo_buffer(coordinates, 150))"
    )
    for line_id, buffer_wkt in buffers_df.collect():
        buffer_geom, line = (
            brute_force.jts_geometry(session, wkt)
            for wkt in (buffer_wkt, brute_force.line_text(polylines[line_id]))
        )
        assert (
            buffer_geom.isValid()
            and buffer_geom.covers(line.buffer(148.0))
            and line.buffer(153.0).covers(buffer_geom)
        )
        assert line_id or buffer_geom.getNumInteriorRing() == 1


def test_traffic_along_multi_segment_line(session):
    positions = [
        (20.46, 44.8015),
        (20.4715, 44.805),
        (20.465, 44.805),
        (20.4716, 44.7984),
    ]
    views.register_views(
        samples(
            session,
            [sample(1, 0, *CITY_FRAME.project(*position)) for position in positions],
        )
    )
    result_df = views.query_traffic_along_line(
        session, "LINESTRING (20.46 44.8, 20.47 44.8, 20.47 44.81)", 0.002
    )
    assert_rows(
        result_df.select("sample_count", "mean_distance", "line_length"),
        [(2, 0.0015, 0.02)],
    )


def test_corridor_counts_match_brute_force_point_in_polygon(session, folders):
    sql = f"WITH {POINTS_CTE} SELECT vehicle_id, vehicle_x, vehicle_y FROM points WHERE vehicle_id > 0"
    points = [
        (vehicle_id, CITY_FRAME.project(lon, lat))
        for vehicle_id, lon, lat in fetch_sql_rows(sql, folders["tangled"])
    ]
    corridors = analyst.sql_line_corridors(session, folders["tangled"]).collect()
    rings_by_line = {
        (row.line_kind, row.line_id): row.zone
        for row in session.table("corridors").drop("tiles").collect()
    }
    assert {row.line_kind for row in corridors} == {"bridge", "shape"} and any(
        row.sample_count for row in corridors
    )
    for row in corridors:
        zone = brute_force.jts_geometry(session, row.zone_wkt)
        assert zone.isValid() and row.zone_area == pytest.approx(zone.getArea())
        matched_ids = [
            vehicle_id
            for vehicle_id, point in points
            if brute_force.locate_point(point, rings_by_line[row[:2]]) == "inside"
        ]
        assert (row.sample_count, row.vehicle_count) == (
            len(matched_ids),
            len(set(matched_ids)),
        )


def test_only_boundary_tiles_store_edges_for_containment_checks(session):
    tiling_sql = f"SELECT geo_area_tiles(flatten(geo_multipolygon_from_wkt('{MULTIPOLYGON_WKT}')), 0.75) AS tiles"
    views.materialize_view(session, "tiled_islands", tiling_sql)
    tiles_sql = "SELECT inline(tiles) FROM tiled_islands"
    tile_types_df = session.sql(
        f"SELECT DISTINCT is_inside, part IS NULL FROM ({tiles_sql})"
    )
    assert_rows(tile_types_df, [(False, False), (True, True)])
    points_sql = "SELECT id, geo_point(id % 100 / 4 - 1, (id DIV 100) / 4 - 1) AS spot FROM range(4000)"
    tiled_points_sql = f"SELECT *, geo_tile(spot, 0.75) AS tile FROM ({points_sql})"
    join_sql = f"SELECT id FROM ({tiled_points_sql}) JOIN ({tiles_sql}) USING (tile) WHERE is_inside OR geo_contains(part, spot)"
    rings = session.sql(
        f"SELECT flatten(geo_multipolygon_from_wkt('{MULTIPOLYGON_WKT}'))"
    ).first()[0]
    expected = [
        (key,)
        for key, point in session.sql(points_sql).collect()
        if brute_force.locate_point(point, rings) == "inside"
    ]
    assert_rows(session.sql(join_sql), expected)


def test_salting_skewed_corridor_tiles_preserves_counts(session, tmp_path, monkeypatch):
    monkeypatch.setattr(analyst, "SAMPLES_PER_SHARE", 10)
    skewed_samples = [
        sample(1 + i % 7, x=1 + i, y=y) for i in range(50) for y in (10, 149, 151)
    ]
    shape_rows = [{"shape_id": 1, "wkt": "LINESTRING (20.45 44.8, 20.47 44.8)"}]
    corridors_df = analyst.sql_line_corridors(
        session,
        write_tables(tmp_path, {"emissions": skewed_samples, "shapes": shape_rows}),
    )
    assert_rows(corridors_df.select("sample_count", "vehicle_count"), [(100, 7)])
    assert_rows(session.table("crowded_tiles").select("shares"), [(5,)] * 3)
