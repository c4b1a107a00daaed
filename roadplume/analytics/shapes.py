"""Parsing, measurement and grid coverage of user-defined shapes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    posexplode,
    when,
)

from roadplume.functions import geometry
from roadplume.functions.arrays import explode_if
from roadplume.functions.frame import CITY_FRAME, DEGREES, Frame
from roadplume.functions.geojson import shape_geojson
from roadplume.functions.hexgrid import CITY_GRID, HexGrid, cell_id
from roadplume.functions.readings import all_not_null
from roadplume.functions.wkt import AREA_KINDS, KINDS, parse_delimited, parse_wkt
from roadplume.operators.containment import cells_in_areas
from roadplume.operators.shared_ground import compute_intersection_areas
from roadplume.operators.tiles import explode_segments
from roadplume.runtime import materialize


def parse_shapes(shapes: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Return `shape_id`, `kind` and `parts` for shapes with well-formed WKT and a geometry type in `kinds`."""
    shape = explode_if(parse_wkt(col("wkt"), kinds), isnotnull).alias("shape")
    return shapes.select("shape_id", shape).select(
        "shape_id", "shape.kind", "shape.parts"
    )


def malformed(shapes: DataFrame) -> DataFrame:
    """Return the shapes with non-null WKT that `parse_shapes` rejects."""
    return shapes.filter(all_not_null("wkt") & parse_wkt(col("wkt")).isNull()).select(
        "shape_id", "shape_name", "wkt"
    )


def explode_vertices(shapes: DataFrame) -> DataFrame:
    """Explode each well-formed shape into one row per WKT vertex, with 1-based polygon, ring and point indices."""
    index_names = ("polygon_no", "ring_no", "point_no")
    df = parse_shapes(shapes)
    for name in index_names:
        df = df.select(*df.columns[:-1], posexplode("parts").alias(name, "parts"))
    one_based_indices = ((col(name) + 1).alias(name) for name in index_names)
    return df.select(
        "shape_id",
        *one_based_indices,
        "kind",
        col("parts")[0].alias("x"),
        col("parts")[1].alias("y"),
    )


def delimited(shapes: DataFrame) -> DataFrame:
    """Parse non-null, comma-separated `coords` into a point or line. Malformed values get the kind 'INVALID'."""
    point_count = array_size("coordinates")
    kind = (
        when(point_count == 1, "POINT")
        .when(point_count > 1, "LINESTRING")
        .otherwise("INVALID")
    )
    parsed = shapes.filter(all_not_null("coords")).withColumn(
        "coordinates", parse_delimited(col("coords"))
    )
    return parsed.select(
        "shape_id", kind.alias("kind"), point_count.alias("point_count"), "coordinates"
    )


def measure_shapes(shapes: DataFrame, frame: Frame = CITY_FRAME) -> DataFrame:
    """Compute the length, area, bounding box and GeoJSON of each well-formed shape."""
    kind, parts = col("kind"), col("parts")
    bbox = geometry.bounds(flatten(flatten(parts)))
    return parse_shapes(shapes).select(
        "shape_id",
        kind,
        geometry.perimeter(parts, frame).alias("length_m"),
        when(kind.isin(*AREA_KINDS), geometry.area(parts, frame))
        .otherwise(0.0)
        .alias("area_m2"),
        *(
            bound.alias(name)
            for bound, name in zip(bbox, ("min_lon", "min_lat", "max_lon", "max_lat"))
        ),
        shape_geojson(kind, parts).alias("geojson"),
    )


def parse_zones(shapes: DataFrame) -> DataFrame:
    """Parse the shapes, keeping only polygons and multipolygons."""
    return parse_shapes(shapes, AREA_KINDS)


def edges(parsed_shapes: DataFrame, frame: Frame = DEGREES) -> DataFrame:
    """Explode the shapes' lines and rings into one `segment` per edge."""
    lines = parsed_shapes.select(
        "shape_id", explode(flatten("parts")).alias("coordinates")
    )
    return explode_segments(lines, "shape_id", frame=frame)


def polyfill_zones(shapes: DataFrame, grid: HexGrid = CITY_GRID) -> DataFrame:
    """Return the grid cells whose centre is inside each polygon or multipolygon, excluding holes."""
    cells = cells_in_areas(edges(parse_zones(shapes), grid.frame), ["shape_id"], grid)
    return cells.withColumn("ix", cell_id(col("q"), col("r")))


def find_zone_overlaps(
    shapes: DataFrame, min_area: float = 1.0, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Find zone pairs whose intersection area exceeds `min_area`, with the fraction of each zone it covers."""
    intersections = compute_intersection_areas(
        edges(parse_zones(shapes), frame), "shape_id"
    )
    intersections = materialize(
        intersections.toDF("shape_id", "other_shape_id", "shared_m2")
    )
    is_self_pair = col("shape_id") == col("other_shape_id")
    pairs = intersections.filter(~is_self_pair & (col("shared_m2") > min_area))
    for key, share_column in (
        ("shape_id", "shape_share"),
        ("other_shape_id", "other_share"),
    ):
        zone_areas = intersections.filter(is_self_pair).select(
            key, col("shared_m2").alias(share_column)
        )
        pairs = pairs.join(zone_areas, key).withColumn(
            share_column, least(col("shared_m2") / col(share_column), lit(1.0))
        )
    return pairs.select(*intersections.columns, "shape_share", "other_share")
