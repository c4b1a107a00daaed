"""Parse and format well-known text (WKT), and parse delimited coordinate strings.

A parsed geometry is a struct of `kind` and `parts`. For every geometry type, `parts` is nested like a multipolygon,
so a line is `parts[0][0]` and a point is `parts[0][0][0]`.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    element_at,
    flatten,
    forall,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
)

from roadplume.functions.arrays import bind
from roadplume.functions.numbers import DECIMAL_PATTERN, is_finite, read_decimal

AREA_KINDS = ("POLYGON", "MULTIPOLYGON")


def _list_pattern(item: str, at_least: int = 1) -> str:
    """Build a regex for a parenthesised list. It never backtracks, so stack usage is constant for any list length."""
    return rf"\s*+\({item}(?:,{item}){{{at_least - 1},}}+\)\s*+"


_POSITION_PATTERN = rf"\s*+{DECIMAL_PATTERN}\s++{DECIMAL_PATTERN}\s*+"
_RINGS_PATTERN = _list_pattern(_list_pattern(_POSITION_PATTERN, at_least=4))
_BODY_PATTERNS = {
    "POINT": rf"\s*+\({_POSITION_PATTERN}\)\s*+",
    "LINESTRING": _list_pattern(_POSITION_PATTERN, at_least=2),
    "POLYGON": _RINGS_PATTERN,
    "MULTIPOLYGON": _list_pattern(_RINGS_PATTERN),
}
KINDS = tuple(_BODY_PATTERNS)


def wkt_pattern(*kinds: str) -> str:
    """Build a regex that matches a complete WKT string of any of the given geometry types."""
    return r"(?i)\A\s*+(?:{})\z".format(
        "|".join(kind + _BODY_PATTERNS[kind] for kind in kinds)
    )


def parse_wkt(text: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Parse WKT into a geometry struct, ignoring case and extra whitespace.

    Returns null unless the text is a two-dimensional, non-empty geometry of a type in `kinds`. Lines need at
    least two points, and rings must be closed and have at least four.
    """

    def parse_point(point_text: Column) -> Column:
        return regexp_extract_all(point_text, lit(DECIMAL_PATTERN), 0).cast(
            "array<double>"
        )

    def parse_polygon(polygon_text: Column) -> Column:
        return transform(
            split(polygon_text, r"\)\s*,"),
            lambda ring: transform(split(ring, ","), parse_point),
        )

    def validate_geometry(geometry: Column) -> Column:
        rings = flatten(geometry["parts"])
        all_closed = forall(rings, lambda ring: ring[0] == element_at(ring, -1))
        all_finite = forall(flatten(flatten(rings)), is_finite)
        return when(
            (~geometry["kind"].isin(*AREA_KINDS) | all_closed) & all_finite, geometry
        )

    parsed = struct(
        upper(regexp_extract(text, "[A-Za-z]+", 0)).alias("kind"),
        transform(split(text, r"\)\s*\)\s*,"), parse_polygon).alias("parts"),
    )
    return when(text.rlike(wkt_pattern(*kinds)), bind(parsed, validate_geometry))


def parse_delimited(text: Column, separator: str = ",") -> Column:
    """Parse "x1,y1,x2,y2,..." into an array of points. Returns null unless the text is an even number of decimals."""

    def to_points(numbers: Column) -> Column:
        is_valid = (size(numbers) % 2 == 0) & forall(
            numbers, lambda number: number.isNotNull()
        )
        starts = sequence(lit(1), size(numbers), lit(2))
        return when(
            is_valid, transform(starts, lambda start: F.slice(numbers, start, 2))
        )

    tokens = split(text, re.escape(separator))
    return bind(transform(tokens, lambda token: read_decimal(trim(token))), to_points)


def _format_body(coordinates: Column, depth: int) -> Column:
    if depth == 0:
        return array_join(coordinates.cast("array<string>"), " ")
    items = transform(coordinates, lambda item: _format_body(item, depth - 1))
    return concat(lit("("), array_join(items, ", "), lit(")"))


def _format_wkt(kind: str, body: Column) -> Column:
    """Prefix `body` with the geometry type. Numbers keep their shortest round-trip form, minus any trailing ".0"."""
    return concat(lit(f"{kind} "), regexp_replace(body, r"\.0\b", ""))


def point_wkt(x: Column, y: Column) -> Column:
    """Format coordinates as 'POINT (x y)'. Returns null if either coordinate is null."""
    return _format_wkt(
        "POINT",
        concat(lit("("), x.cast("string"), lit(" "), y.cast("string"), lit(")")),
    )


def line_wkt(line: Column) -> Column:
    return _format_wkt("LINESTRING", _format_body(line, 1))


def polygon_wkt(rings: Column) -> Column:
    return _format_wkt("POLYGON", _format_body(rings, 2))


def multipolygon_wkt(polygons: Column) -> Column:
    return _format_wkt("MULTIPOLYGON", _format_body(polygons, 3))


def shape_wkt(kind: Column, parts: Column) -> Column:
    """Format a parsed geometry as uppercase WKT with standard spacing."""
    line = parts[0][0]
    return (
        when(kind == "POINT", point_wkt(line[0][0], line[0][1]))
        .when(kind == "LINESTRING", line_wkt(line))
        .when(kind == "POLYGON", polygon_wkt(parts[0]))
        .when(kind == "MULTIPOLYGON", multipolygon_wkt(parts))
    )
