"""Boundaries, bridges and emissions for cities and other places in a street map."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    lit,
    size,
    when,
)

from roadplume.analytics.samples import project_sample_points
from roadplume.analytics.ways import (
    AREA_TYPES,
    is_major_bridge,
    is_valid_way,
    resolve_ways,
    get_valid_lines,
    tag,
)
from roadplume.functions import geometry, readings
from roadplume.functions.frame import CITY_FRAME, DEGREES, Frame
from roadplume.functions.readings import all_not_null
from roadplume.functions.wkt import multipolygon_wkt
from roadplume.operators.containment import AreaIndex
from roadplume.operators.overlay import clip_lines
from roadplume.operators.rings import assemble_polygons
from roadplume.operators.tiles import explode_segments
from roadplume.runtime import materialize
from roadplume.sources.tables import StreetMap

AREA_KEYS = ["element_kind", "element_id"]
_PLACE_COLUMNS = [*AREA_KEYS, "place", "place_name"]
_CITY_COLUMN_RENAMES = {
    "element_kind": "city_kind",
    "element_id": "city_id",
    "place_name": "city_name",
}


class Places(NamedTuple):
    """Map elements expected to bound an area, split by boundary validity.

    `areas` holds the valid elements with `place` and `place_name`, and `pieces` holds their resolved boundary ways.
    `broken` holds the invalid elements, each with its `problem`. `ways` holds extra ways resolved in the same pass.
    """

    areas: DataFrame
    pieces: DataFrame
    broken: DataFrame
    ways: DataFrame

    def area_index(self) -> AreaIndex:
        return AreaIndex(explode_segments(self.pieces, *AREA_KEYS), AREA_KEYS)


def is_city() -> Column:
    return tag("place") == "city"


def find_places(
    street_map: StreetMap, tag_filter: Column, also_resolve: Column | bool = False
) -> Places:
    """Find the ways and area relations matching `tag_filter` and split them by boundary validity.

    Ways form closed rings if and only if every end node has even degree, so validation only needs
    counts. A directly tagged way is treated as its own single member. Ways matching
    `also_resolve` are resolved in the same join with the node table.
    """
    members = _get_member_ways(street_map, tag_filter)
    required_way_ids = members.select("way_id").unionAll(
        street_map.ways.filter(lit(also_resolve)).select("way_id")
    )
    lines = resolve_ways(
        street_map, street_map.ways.join(required_way_ids, "way_id", "left_semi")
    )
    lines = materialize(lines.drop("node_ids", "positions"))
    member_lines = members.join(lines.drop("tags"), "way_id", "left")
    invalid_reason = (
        when(~all_not_null("way_id"), "no_members")
        .when(~all_not_null("status"), "missing_way")
        .when(~is_valid_way(), col("status"))
    )
    validation_results = materialize(
        member_lines.withColumn("end", explode(array("head", "tail")))
        .groupBy(*_PLACE_COLUMNS, "end")
        .agg(
            F.min(invalid_reason).alias("defect"),
            (count("*") % 2 == 1).alias("is_loose"),
        )
        .groupBy(*_PLACE_COLUMNS)
        .agg(
            coalesce(F.min("defect"), when(F.max("is_loose"), "open_ring")).alias(
                "problem"
            )
        )
    )
    areas = validation_results.filter(~all_not_null("problem")).drop("problem")
    boundary_lines = member_lines.select(
        *AREA_KEYS, "head", "tail", "coordinates"
    ).join(areas, AREA_KEYS, "left_semi")
    return Places(
        areas,
        boundary_lines,
        validation_results.filter(all_not_null("problem")),
        lines.filter(lit(also_resolve)),
    )


def _get_member_ways(street_map: StreetMap, tag_filter: Column) -> DataFrame:
    """Return the distinct member ways of each element matching `tag_filter`, or a null `way_id` if it has none."""

    def select_places(elements: DataFrame, kind: str) -> DataFrame:
        columns = lit(kind), f"{kind}_id", tag("place"), tag("name"), "way_id"
        return (
            elements.filter(tag_filter).select(*columns).toDF(*_PLACE_COLUMNS, "way_id")
        )

    relations = street_map.relations.filter(tag("type").isin(*AREA_TYPES))
    relation_members = select_places(
        relations.join(street_map.members, "relation_id", "left"), "relation"
    )
    return materialize(
        relation_members.distinct().unionByName(select_places(street_map.ways, "way"))
    )


def find_city(
    street_map: StreetMap, name: str, also_resolve: Column | bool = False
) -> Places:
    """Find at most one city by name. If several match, prefer relations over ways, then the largest ID."""
    candidates = find_places(
        street_map, is_city() & (tag("name") == name), also_resolve
    )
    city = candidates.areas.orderBy(
        col("element_kind") != "relation", desc("element_id")
    ).limit(1)
    return candidates._replace(
        areas=city,
        pieces=candidates.pieces.join(broadcast(city), AREA_KEYS, "left_semi"),
    )


def build_boundaries(places: Places, frame: Frame = CITY_FRAME) -> DataFrame:
    """Build each place's boundary multipolygon, with its shell count, hole count, area and perimeter."""
    polygons = col("polygons")
    boundaries = assemble_polygons(places.pieces, AREA_KEYS).select(
        *AREA_KEYS,
        size(polygons).alias("shell_count"),
        (size(flatten(polygons)) - size(polygons)).alias("hole_count"),
        geometry.area(polygons, frame).alias("area_m2"),
        geometry.perimeter(polygons, frame).alias("border_m"),
        multipolygon_wkt(polygons).alias("boundary_wkt"),
    )
    return places.areas.join(boundaries, AREA_KEYS)


def flag_bridges_in_city(bridges: DataFrame, city_index: AreaIndex) -> DataFrame:
    """Add an `in_city` flag indicating whether each bridge intersects the single city in `city_index`."""
    city_bridges = city_index.join_lines(
        explode_segments(bridges, "bridge_id"), "bridge_id"
    )
    return bridges.join(city_bridges, "bridge_id", "left").select(
        *bridges.columns, all_not_null("element_id").alias("in_city")
    )


def join_bridges_to_cities(
    street_map: StreetMap, cities: Places, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Spatially join major-road bridges to the cities they intersect, with the bridge length inside each city."""
    segments = explode_segments(
        get_valid_lines(street_map, is_major_bridge()), "way_id"
    )
    pairs = clip_lines(segments, "way_id", cities.area_index(), frame).join(
        cities.areas, AREA_KEYS
    )
    city_bridges = pairs.selectExpr(
        *AREA_KEYS, "way_id AS bridge_id", "place_name", "covered_length AS inside_m"
    )
    return city_bridges.withColumnsRenamed(_CITY_COLUMN_RENAMES)


def build_emission_inventory(samples: DataFrame, street_map: StreetMap) -> DataFrame:
    """Aggregate sample counts, vehicle counts and pollutant totals by city and vehicle type.

    Samples on a city's boundary are included.
    """
    cities = find_places(street_map, is_city())
    points = project_sample_points(
        samples, DEGREES, "vehicle_id", "vehicle_type", *readings.POLLUTANT_COLUMNS
    )
    city_points = cities.area_index().join(points)
    totals = city_points.groupBy(*AREA_KEYS, "vehicle_type").agg(
        *readings.traffic_count_aggregates(), *readings.pollutant_aggregates()
    )
    columns = [
        *AREA_KEYS,
        "vehicle_type",
        "place_name",
        "sample_count",
        "vehicle_count",
        *readings.POLLUTANT_TOTALS,
    ]
    return (
        totals.join(cities.areas, AREA_KEYS)
        .select(columns)
        .withColumnsRenamed(_CITY_COLUMN_RENAMES)
    )
