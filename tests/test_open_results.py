"""Check invariants and error bounds for queries with approximate or implementation-dependent results."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from roadplume.analytics import cell_sketches, matching, places, shapes, tracks
from roadplume.functions.frame import CITY_FRAME, DEGREES
from roadplume.functions.wkt import multipolygon_wkt
from roadplume.jobs.city_extracts import CityExtracts
from roadplume.plans import (
    bridges,
    cells,
    cells_sql,
    lanes,
    lanes_sql,
    street_map,
    street_map_sql,
    vehicles,
)
from roadplume.plans.common_sql import TRACKS_CTE
from roadplume.schemas import SHAPES
from roadplume.sources.tables import Tables
from tests import brute_force, builders
from tests.builders import BRIDGE_TAGS, STREET_TAGS, sample, samples
from tests.compare import assert_matches_sql, assert_rows, fetch_sql_rows


@pytest.fixture(params=["sf0.01", "tangled"])
def data_dir(request, folders):
    return folders[request.param]


def test_lane_zones(spark, data_dir):
    zones_df = lanes.lane_buffer_zones(spark, data_dir)
    assert_matches_sql(
        zones_df.drop("zone_wkt"), lanes_sql.LANE_ZONE_MEASURES, data_dir
    )
    for zone in zones_df.collect():
        polygon = brute_force.jts_geometry(spark, zone.zone_wkt)
        assert polygon.isValid() and polygon.getArea() == pytest.approx(zone.zone_area)


def test_bridge_zones(spark, data_dir):
    lines = {
        row.bridge_id: row.coordinates
        for row in bridges.bridge_lines(spark, data_dir).collect()
    }
    zones = bridges.bridge_buffer_polygons(spark, data_dir).collect()
    assert sorted(zone.bridge_id for zone in zones) == sorted(lines)
    for zone in zones:
        line = [CITY_FRAME.project(*point) for point in lines[zone.bridge_id]]
        inner, exact, outer = (
            brute_force.jts_buffer(spark, line, radius)
            for radius in (148.0, 150.0, 152.0)
        )
        polygon = brute_force.jts_geometry(spark, zone.zone_wkt)
        assert polygon.isValid() and polygon.covers(inner) and outer.covers(polygon)
        assert zone.length_m == pytest.approx(
            sum(math.dist(*segment) for segment in pairwise(line))
        )
        assert zone.zone_area == pytest.approx(polygon.getArea())
        assert zone.zone_area == pytest.approx(exact.getArea(), rel=0.012)


def test_place_boundaries(spark, data_dir):
    places_df = street_map.place_boundaries(spark, data_dir)
    assert_matches_sql(
        places_df.select(*places_df.columns[:4], "border_m"),
        street_map_sql.PLACE_BORDER_LENGTHS,
        data_dir,
    )
    for place in places_df.collect():
        geometry = brute_force.jts_geometry(spark, place.boundary_wkt)
        assert geometry.isValid() and geometry.getNumGeometries() == place.shell_count
        assert (
            geometry.getBoundary().getNumGeometries()
            == place.shell_count + place.hole_count
        )
        assert (
            geometry.getArea() * CITY_FRAME.x_scale * CITY_FRAME.y_scale
            == pytest.approx(place.area_m2)
        )


def test_city_boundary_with_hole_and_disjoint_and_nested_shells(spark, folders):
    boundary_df = street_map.city_boundary(spark, folders["tangled"])
    assert_rows(
        boundary_df.select("element_kind", "element_id", "shell_count", "hole_count"),
        [("relation", 1, 3, 1)],
    )


def test_vehicle_estimates(spark, data_dir):
    exact = {
        row[:4]: row[4:]
        for row in fetch_sql_rows(cells_sql.EXACT_CELL_VEHICLES, data_dir)
    }
    estimated = cells.approx_cell_vehicles(spark, data_dir).collect()
    assert Counter(row[:4] for row in estimated) == Counter(exact.keys())
    for row in estimated:
        assert row[4:] == (
            exact[row[:4]][0],
            pytest.approx(exact[row[:4]][1], rel=0.05),
        )


def test_estimates_beyond_sketch_size_are_accurate_and_ignore_duplicates_and_order(
    spark, tmp_path
):
    samples_df = spark.range(1, 120_001).selectExpr(
        "id AS vehicle_id",
        "id % 2 * 3600 AS timestep_time",
        "20.46 + id % 3 AS vehicle_x",
        "44.8 AS vehicle_y",
    )
    estimates = []
    for input_df in (samples_df, samples_df.union(samples_df).repartition(5)):
        cell_sketches.write_sketches(input_df, str(tmp_path))
        sketches_df = cell_sketches.read_sketches(spark, str(tmp_path))
        assert sketches_df.selectExpr("max(length(vehicles))").first()[0] < 130_000
        estimates.append(
            {
                row[:4]: row.vehicle_estimate
                for row in cell_sketches.estimate_vehicles(sketches_df).collect()
            }
        )
    exact = {"cell_hour": 20_000, "cell": 40_000, "hour": 60_000, "all": 120_000}
    assert (
        estimates[0]
        == estimates[1]
        == {group: pytest.approx(exact[group[0]], rel=0.05) for group in estimates[0]}
    )


def test_speed_quantiles(spark, data_dir):
    sql = "SELECT lane_id, list_sort(list(vehicle_speed)) FROM emissions WHERE vehicle_speed >= 0 GROUP BY lane_id"
    speeds = {
        lane: values
        for lane, values in fetch_sql_rows(sql, data_dir)
        if lane is not None
    }
    actual = lanes.approx_lane_speed_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (lane, len(values)) for lane, values in speeds.items()
    )
    for lane, count, *quantiles in actual:
        for probability, speed in zip((0.15, 0.5, 0.85), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = math.ceil((probability + 0.01) * count)
            assert speed in speeds[lane][min_rank - 1 : max_rank]


def test_downsampling_caps_samples_per_cell(spark, data_dir):
    columns = "q, r, timestep_time, vehicle_id, vehicle_x, vehicle_y"
    all_rows = fetch_sql_rows(
        f"SELECT {columns} FROM ({cells_sql.SAMPLE_GRID_CELLS}) WHERE q IS NOT NULL",
        data_dir,
    )
    counts = Counter(row[:2] for row in all_rows)
    sampled = cells.thin_samples_for_map(spark, data_dir).collect()
    assert Counter(row[:4] for row in sampled) == {
        (*cell, n, n / min(n, 20)): min(n, 20) for cell, n in counts.items()
    }
    assert Counter(row[:2] + row[4:] for row in sampled) <= Counter(all_rows)


def test_simplified_tracks(spark, data_dir):
    trips, trip_counts = [], Counter()
    sql = f"WITH {TRACKS_CTE} SELECT vehicle_id, timestep_time, vehicle_x, vehicle_y, gap FROM steps ORDER BY 1, 2"
    for vehicle, time, lon, lat, gap in fetch_sql_rows(sql, data_dir):
        if gap is None or gap > 60:
            trips.append([])
            trip_counts[vehicle] += 1
        trips[-1].append((vehicle, time, trip_counts[vehicle], lon, lat))

    simplified_points = Counter(
        map(tuple, vehicles.simplify_tracks(spark, data_dir).collect())
    )
    assert simplified_points <= Counter(point for trip in trips for point in trip)
    reference_count = 0
    for trip in trips:
        line = [CITY_FRAME.project(*point[3:]) for point in trip]
        indices = [
            index for index, point in enumerate(trip) if point in simplified_points
        ]
        assert (indices[0], indices[-1]) == (0, len(trip) - 1)
        for start, end in pairwise(indices):
            assert all(
                brute_force.segment_distance(point, line[start], line[end]) <= 5
                for point in line[start:end]
            )
        reference_count += len(brute_force.douglas_peucker(line, 5.0))
    assert len(simplified_points) <= 1.02 * reference_count


def test_long_straight_trip_simplifies_to_endpoints(spark):
    trip_df = samples(
        spark, [sample(time=time, x=time) for time in range(0, 30_001, 10)]
    )
    assert_rows(
        tracks.simplified(trip_df).select("trip_no", "timestep_time"),
        [(1, 0.0), (1, 30_000.0)],
    )


def test_centre_lines_have_at_least_two_points(spark, data_dir):
    assert (
        lanes.lane_centre_lines(spark, data_dir)
        .where("size(coordinates) < 2")
        .isEmpty()
    )


def test_matching_distinguishes_bridge_crossing_from_underpass(spark):
    nodes = {
        1: (-200, 0),
        2: (-30, 0),
        3: (30, 0),
        4: (200, 0),
        5: (0, -200),
        6: (0, 200),
    }
    ways = {
        10: ([1, 2], STREET_TAGS),
        11: ([2, 3], BRIDGE_TAGS),
        12: ([3, 4], STREET_TAGS),
        13: ([5, 6], STREET_TAGS),
    }
    # Each track is offset 4 m from its road, so at the crossing it is closer to the other road.
    over = [sample(1, time, x=20 * time - 100, y=4) for time in range(11)]
    under = [sample(2, time, x=4, y=10 * time - 50) for time in range(11)]
    under[8] = sample(2, 8, x=900, y=900)
    times = [*range(0, 3595, 5), *range(3595, 3601)]
    at_hour_boundary = [
        sample(3, time, x=4, y=max(10 * time - 36_000, -50)) for time in times
    ]
    with_gap = [
        sample(4, time, x=20 * time - 180, y=4)
        for time in range(19)
        if not 5 <= time <= 13
    ]
    inputs = samples(
        spark, [*over, *under, *at_hour_boundary, *with_gap, {}]
    ), builders.street_map(spark, nodes, ways)
    assert_rows(matching.count_bridge_vehicles(*inputs), [(11, 2, 2)])
    matched_df = matching.match_tracks(*inputs)
    assert_rows(
        matched_df.select(
            "vehicle_id",
            "stretch_no",
            "way_id",
            "point_count",
            "is_connected",
            "on_bridge",
        ),
        [
            *(
                (1, 1, 10, 4, None, False),
                (1, 2, 11, 3, True, True),
                (1, 3, 12, 4, True, False),
            ),
            *(
                (2, 1, 13, 8, None, False),
                (2, 2, None, 1, None, None),
                (2, 3, 13, 2, True, False),
            ),
            (3, 1, 13, len(at_hour_boundary), None, False),
            *(
                (4, 1, 10, 5, None, False),
                (4, 2, 11, 0, True, True),
                (4, 3, 12, 5, True, False),
            ),
        ],
    )


def test_matching_recovers_roads_from_noisy_tracks(spark):
    rng = random.Random(16)
    nodes = {10 * i + j: (100 * i, 100 * j) for i in range(6) for j in range(6)}
    edges = [
        (node, node + step)
        for node in nodes
        for step in (1, 10)
        if node + step in nodes
    ]
    rows, expected_ways = [], {}
    for vehicle in range(1, 21):
        node = rng.choice(list(nodes))
        for hop in range(8):
            way = rng.choice([way for way, edge in enumerate(edges) if node in edge])
            start, node = complex(*nodes[node]), sum(edges[way]) - node
            for step in range(5):
                noise = complex(rng.gauss(0, 6), rng.gauss(0, 6))
                position = (
                    start + (complex(*nodes[node]) - start) * (step + 0.5) / 5 + noise
                )
                rows.append(
                    sample(vehicle, 5 * hop + step, position.real, position.imag)
                )
                expected_ways[vehicle, 5 * hop + step] = way

    grid = builders.street_map(
        spark, nodes, {way: (edge, STREET_TAGS) for way, edge in enumerate(edges)}
    )
    matched_ways = {
        (stretch.vehicle_id, time): stretch.way_id
        for stretch in matching.match_tracks(samples(spark, rows), grid)
        .where("point_count > 0")
        .collect()
        for time in range(int(stretch.enter_time), int(stretch.leave_time) + 1)
    }
    assert len(matched_ways.items() & expected_ways.items()) >= 0.95 * len(
        expected_ways
    )


def test_matched_paths_cover_all_track_points_and_are_connected(spark, folders):
    stretches = street_map.match_tracks_to_roads(spark, folders["sf0.01"]).toPandas()
    assert [(stretches.point_count.sum(),)] == fetch_sql_rows(
        f"WITH {TRACKS_CTE} SELECT count(*) FROM track", folders["sf0.01"]
    )
    assert stretches.is_connected.dropna().mean() > 0.99


def test_zone_overlaps_match_jts(spark, folders):
    shapes_df = Tables(spark, folders["sf0.01"]).shapes()
    area_scale = CITY_FRAME.x_scale * CITY_FRAME.y_scale
    zones_df = shapes.parse_zones(shapes_df)
    wkt_rows = sorted(
        zones_df.select("shape_id", multipolygon_wkt(zones_df.parts)).collect()
    )
    geometries = {
        key: zone
        for key, wkt in wkt_rows
        if (zone := brute_force.jts_geometry(spark, wkt)).isValid()
    }
    expected = [
        (
            a,
            b,
            area * area_scale,
            area / geometries[a].getArea(),
            area / geometries[b].getArea(),
        )
        for a, b in combinations(geometries, 2)
        if geometries[a].intersects(geometries[b])
        and (area := geometries[a].intersection(geometries[b]).getArea()) * area_scale
        > 1
    ]
    actual = [
        row
        for row in shapes.find_zone_overlaps(shapes_df).collect()
        if {row[0], row[1]} <= geometries.keys()
    ]
    assert len(expected) > 10
    assert_rows(actual, expected, tolerance=1e-6)


def test_overlaps_follow_even_odd_rule(spark):
    bow_tie = "0 0, 8 8, 8 0, 0 8, 0 0"
    west_half = "0 0, 4 0, 4 8, 0 8, 0 0"
    rings = [
        bow_tie,
        west_half,
        "-9 -9, 20 -9, 20 20, -9 20, -9 -9), (0 0, 8 0, 8 8, 0 8, 0 0",
    ]
    shapes_df = builders.table(
        spark,
        [(key, None, f"POLYGON (({text}))") for key, text in enumerate(rings)],
        SHAPES,
    )
    assert_rows(
        shapes.find_zone_overlaps(shapes_df, frame=DEGREES), [(0, 1, 16.0, 0.5, 0.5)]
    )


def test_city_extract_returns_same_bridges_as_full_map(spark, folders, tmp_path):
    full_map = Tables(spark, folders["sf0.001"]).street_map()
    extracts = CityExtracts(spark, str(tmp_path))
    extracts.write(full_map)
    city = places.find_city(full_map, street_map.MAIN_CITY)
    city_map = extracts.city(*city.areas.first()[:2])
    bridges_df = places.join_bridges_to_cities(
        city_map, places.find_city(city_map, street_map.MAIN_CITY)
    )
    assert_rows(bridges_df, places.join_bridges_to_cities(full_map, city).collect())
