"""Check spatial joins of bridges and samples to cities against exact JTS predicates on the assembled boundaries."""

from collections import Counter

import pytest

from roadplume.analytics.ways import is_major_bridge, get_valid_lines
from roadplume.functions.frame import CITY_FRAME
from roadplume.plans import street_map
from roadplume.sources.tables import Tables
from tests.brute_force import jts_geometry, line_text
from tests.compare import assert_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def data_dir(folders):
    return folders["sf0.01"]


@pytest.fixture(scope="module")
def outlines(spark, data_dir):
    cities = (
        street_map.place_boundaries(spark, data_dir).filter("place = 'city'").collect()
    )
    return {
        (city.element_kind, city.element_id): jts_geometry(spark, city.boundary_wkt)
        for city in cities
    }


def test_bridge_lengths_inside_cities(spark, data_dir, outlines):
    affine_transformation = (
        spark._jvm.org.locationtech.jts.geom.util.AffineTransformation
    )
    to_metres = affine_transformation.scaleInstance(
        CITY_FRAME.x_scale, CITY_FRAME.y_scale
    )
    bridges = get_valid_lines(
        Tables(spark, data_dir).road_map(), is_major_bridge()
    ).collect()
    lines = {
        bridge.way_id: jts_geometry(spark, line_text(bridge.coordinates))
        for bridge in bridges
    }
    expected = [
        (*city, way, to_metres.transform(polygon.intersection(line)).getLength())
        for city, polygon in outlines.items()
        for way, line in lines.items()
        if polygon.intersects(line)
    ]
    assert_rows(
        street_map.bridges_by_city(spark, data_dir).drop("city_name"),
        expected,
        tolerance=1e-6,
    )


def test_samples_covered_by_cities(spark, data_dir, outlines):
    position_counts = Counter(
        fetch_sql_rows("SELECT vehicle_x, vehicle_y FROM emissions", data_dir)
    )
    non_null_positions = [
        position for position in position_counts if None not in position
    ]
    multipoint = jts_geometry(
        spark, line_text(non_null_positions).replace("LINESTRING", "MULTIPOINT")
    )
    expected = Counter()
    for city, polygon in outlines.items():
        for point in polygon.intersection(multipoint).getCoordinates():
            expected[city] += position_counts[point.getX(), point.getY()]
    totals_df = (
        street_map.city_emission_inventory(spark, data_dir)
        .groupBy("city_kind", "city_id")
        .sum("sample_count")
    )
    assert_rows(totals_df, [(*city, count) for city, count in expected.items()])
