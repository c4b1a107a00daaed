"""Parse and serialize GeoJSON geometries, properties and Features in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    forall,
    from_json,
    lit,
    map_entries,
    size,
    struct,
    to_json,
    when,
)

from roadplume.functions.arrays import bind, map_from_entries_keep_last
from roadplume.functions.numbers import is_finite, parse_integer

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_LINE_SCHEMA = "type string, coordinates array<array<double>>, unreadable string"
# Nested fields declared as strings are returned as JSON text.
_FEATURE_SCHEMA = (
    "id variant, type string, geometry string, properties string, unreadable string"
)


def parse_line(text: Column) -> Column:
    """Parse the points of a LineString with two or more finite coordinate pairs. Return null for any other input."""

    def is_valid_position(position: Column) -> Column:
        return (size(position) == 2) & forall(position, is_finite)

    def extract_valid_points(geometry: Column) -> Column:
        points = geometry["coordinates"]
        is_line = (
            geometry["unreadable"].isNull()
            & (geometry["type"] == "LineString")
            & (size(points) >= 2)
        )
        return when(is_line & forall(points, is_valid_position), points)

    return bind(
        from_json(text, _LINE_SCHEMA, _STRICT_JSON_OPTIONS), extract_valid_points
    )


def parse_properties(text: Column) -> Column:
    """Parse a JSON object into a map of strings. Return null if the input is not an object."""
    return map_from_entries_keep_last(
        map_entries(from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS))
    )


def split_features(text: Column) -> Column:
    """Split a JSON array into one JSON string per element. Non-array input is wrapped in a single-element array.

    Trailing content after a complete array is ignored, and an incomplete array returns null.
    """
    is_array = text.rlike(r"\A\s*\[")
    return when(
        is_array, from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
    ).otherwise(array(text))


def parse_feature(text: Column) -> Column:
    """Parse a Feature into a struct of integer `feature_id`, `type`, and `geometry` and `properties` as JSON strings.

    Return null if the input does not start with a complete JSON object.
    """

    def extract_fields(feature: Column) -> Column:
        # A string id keeps its quotes when serialized to JSON, so only numeric ids are parsed.
        feature_id = parse_integer(to_json(feature["id"])).alias("feature_id")
        other_fields = (
            feature[name].alias(name) for name in ("type", "geometry", "properties")
        )
        return when(
            feature.isNotNull() & feature["unreadable"].isNull(),
            struct(feature_id, *other_fields),
        )

    return bind(from_json(text, _FEATURE_SCHEMA, _STRICT_JSON_OPTIONS), extract_fields)


def _geometry_struct(geometry_type: str, coordinates: Column) -> Column:
    return struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))


def line_geojson(line: Column) -> Column:
    return when(line.isNotNull(), to_json(_geometry_struct("LineString", line)))


def shape_geojson(geometry_type: Column, parts: Column) -> Column:
    """Serialize a shape parsed from WKT as a GeoJSON geometry."""
    return (
        when(
            geometry_type == "POINT", to_json(_geometry_struct("Point", parts[0][0][0]))
        )
        .when(geometry_type == "LINESTRING", line_geojson(parts[0][0]))
        .when(
            geometry_type == "POLYGON", to_json(_geometry_struct("Polygon", parts[0]))
        )
        .when(
            geometry_type == "MULTIPOLYGON",
            to_json(_geometry_struct("MultiPolygon", parts)),
        )
    )


def line_feature(feature_id: Column, line: Column, properties: Column) -> Column:
    """Serialize a line as a GeoJSON LineString Feature. Null properties become an empty object."""
    feature = struct(
        lit("Feature").alias("type"),
        feature_id.alias("id"),
        _geometry_struct("LineString", line).alias("geometry"),
        coalesce(properties, create_map().cast("map<string,string>")).alias(
            "properties"
        ),
    )
    return to_json(feature)
