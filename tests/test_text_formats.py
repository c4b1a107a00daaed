"""Tests for WKT, delimited text and GeoJSON. The malformed inputs are synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col

from roadplume.functions import geojson, wkt
from roadplume.functions.numbers import read_decimal, parse_integer
from roadplume.functions.sql import register_functions
from tests.builders import lines, table
from tests.compare import assert_rows

POINTS = st.lists(st.floats(-180, 180), min_size=2, max_size=2)
LINES = st.lists(POINTS, min_size=2, max_size=5)
RINGS = st.lists(POINTS, min_size=3, max_size=5).map(
    lambda vertices: [*vertices, vertices[0]]
)
POLYGONS = st.lists(RINGS, min_size=1, max_size=3)
SHAPES = st.one_of(
    POINTS.map(lambda point: ("POINT", [[[point]]])),
    LINES.map(lambda line: ("LINESTRING", [[line]])),
    POLYGONS.map(lambda rings: ("POLYGON", [rings])),
    st.lists(POLYGONS, min_size=1, max_size=3).map(
        lambda polygons: ("MULTIPOLYGON", polygons)
    ),
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, texts) -> list:
    return [
        row[0]
        for row in table(spark, zip(texts), "text string")
        .select(column_fn(col("text")))
        .collect()
    ]


@HYPOTHESIS_SETTINGS
@given(shapes=st.lists(SHAPES, min_size=8, max_size=12))
def test_wkt_round_trip_is_exact(spark, shapes):
    df = table(spark, shapes, "kind string, parts array<array<array<array<double>>>>")
    parsed_df = df.select(wkt.parse_wkt(wkt.shape_wkt(col("kind"), col("parts"))))
    assert [tuple(row[0]) for row in parsed_df.collect()] == shapes


@HYPOTHESIS_SETTINGS
@given(drawn=st.lists(LINES, min_size=8, max_size=12))
def test_geojson_line_round_trip_is_exact(spark, drawn):
    text_cols = {"geojson": geojson.line_geojson(col("coordinates"))}
    parsed_df = (
        lines(spark, enumerate(drawn))
        .withColumns(text_cols)
        .select(geojson.parse_line(col("geojson")))
    )
    assert [row[0] for row in parsed_df.collect()] == drawn


def test_malformed_wkt_parses_to_null(spark):
    texts = [
        *(
            "POINT (1e999 2)",
            "POINT (1 2))",
            "POINT (1 2, 3 4)",
            "POINT (1-2)",
            "POINT (1.2.3 4)",
            "PO INT (1 2)",
        ),
        *(
            "LINESTRING (1 2, 3 4,)",
            "MULTILINESTRING ((1 2, 3 4))",
            "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
        ),
        "POLYGON ((0 0, 9 0, 9 9, 0 0), (1 1, 2 1, 2 2, 1 2))",
    ]
    assert apply(spark, wkt.parse_wkt, texts) == [None] * len(texts)


def test_large_ring_is_parsed_without_truncation(spark):
    text = "POLYGON (({}, 0 0))".format(
        ", ".join(f"{n} {n % 7}" for n in range(60_000))
    )
    sizes = apply(
        spark,
        lambda column: array_size(wkt.parse_wkt(column)["parts"][0][0]),
        [text, text[:-1]],
    )
    assert sizes == [60_001, None]


def test_parse_delimited_accepts_custom_separator(spark):
    parsed = apply(
        spark,
        lambda column: wkt.parse_delimited(column, "|"),
        ["1|2| 3 |4", "1,2", "1|2|3"],
    )
    assert parsed == [[[1, 2], [3, 4]], None, None]


def test_numbers_are_formatted_with_shortest_representation(spark):
    rng = random.Random(3)
    numbers = [
        round(rng.uniform(-180, 180), rng.randrange(17)) for _ in range(50_000)
    ] + [0.001, 0.002, 100.0]
    numbers = [number for number in numbers if abs(number) >= 0.001]
    wkt_df = table(spark, zip(numbers, numbers), "x double, y double").select(
        wkt.point_wkt(col("x"), col("y"))
    )
    expected = [
        "POINT ({0} {0})".format(repr(number).removesuffix(".0")) for number in numbers
    ]
    assert wkt_df.toArrow()[0].to_pylist() == expected


def test_numbers_are_parsed_strictly(spark):
    texts = [
        "+7",
        "-0.5e1",
        "7.",
        "1f",
        "0x10",
        "NaN",
        "1,5",
        "",
        "٣",
        "7\n",
        "99999999999",
        "1e999",
    ]
    assert apply(spark, read_decimal, texts) == [
        7,
        -5,
        7,
        *[None] * 7,
        99999999999,
        None,
    ]
    assert apply(spark, lambda column: parse_integer(column, "int"), texts) == [
        7,
        *[None] * 11,
    ]


def test_parse_properties_keeps_last_value_of_duplicate_key(spark):
    texts = [
        '{"a": "1", "b": 2, "a": " \\u0416 "}',
        "{}",
        "{'a': '1'}",
        "[]",
        '{"a": "1"',
        None,
    ]
    assert apply(spark, geojson.parse_properties, texts) == [
        {"a": " Ж ", "b": "2"},
        {},
        None,
        None,
        None,
        None,
    ]


def test_feature_id_must_be_an_integer(spark):
    texts = [
        json.dumps({"id": value})
        for value in (12, -(2**62), 12.0, "12", 1.5, None, 2**70)
    ] + ["{}"]
    ids = apply(
        spark, lambda column: geojson.parse_feature(column)["feature_id"], texts
    )
    assert ids == [12, -(2**62), 12, *[None] * 5]


def test_text_functions_in_sql(spark):
    register_functions(spark)
    expected_by_expr = {
        "geo_point_wkt(geo_point_from_wkt(' point(1.0 2.05e1)'))": "POINT (1 20.5)",
        "geo_line_wkt(geo_points_from_text('1|2|3.01|4', '|'))": "LINESTRING (1 2, 3.01 4)",
        "geo_polygon_wkt(geo_polygon_from_wkt('POLYGON((0 0,1 0,1 1,0 0))'))": "POLYGON ((0 0, 1 0, 1 1, 0 0))",
        """geo_length(geo_line_from_geojson('{"type": "LineString", "coordinates": [[0, 0], [3, 4]]}'))""": 5.0,
        """geo_line_from_geojson('{"type": "MultiPoint", "coordinates": [[0, 0], [3, 4]]}')""": None,
        "geo_polygon_from_wkt('POLYGON((0 0,1 0,1 1,0 1))')": None,
        "geo_length(geo_line_from_geojson(geo_line_geojson(geo_line_from_wkt('LINESTRING (0 0, 0 2)'))))": 2.0,
        "geo_buffer(geo_line_from_wkt('LINESTRING (1 2)'), 1)": None,
    }
    assert_rows(
        spark.range(1).selectExpr(*expected_by_expr), [expected_by_expr.values()]
    )
