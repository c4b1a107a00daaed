"""Queries for the street map: ways, places, bridges and the road network."""

from pyspark.sql import DataFrame, SparkSession

from roadplume.analytics import matching, places, roads, ways
from roadplume.jobs import city_bridges
from roadplume.jobs.city_extracts import CityExtracts
from roadplume.runtime import scratch_path
from roadplume.sources.tables import Tables

MAIN_CITY = "Тестград"


def _load_all_places(spark: SparkSession, data_dir: str) -> places.Places:
    return places.find_places(
        Tables(spark, data_dir).street_map(), ways.tag("place").isNotNull()
    )


def way_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each way's linestring, or a status explaining why it cannot be built."""
    return ways.build_way_lines(Tables(spark, data_dir).road_map())


def map_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ways and relations that fail geometry integrity checks."""
    return ways.build_integrity_report(Tables(spark, data_dir).street_map())


def major_bridge_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ways tagged as major-road bridges."""
    return Tables(spark, data_dir).ways().filter(ways.is_major_bridge())


def city_lookup(spark: SparkSession, data_dir: str, city: str = MAIN_CITY) -> DataFrame:
    """Look up the OSM element that defines the given city's boundary."""
    return places.find_city(Tables(spark, data_dir).street_map(), city).areas


def city_boundary(
    spark: SparkSession, data_dir: str, city: str = MAIN_CITY
) -> DataFrame:
    """Build the boundary of the given city."""
    return places.build_boundaries(
        places.find_city(Tables(spark, data_dir).street_map(), city)
    )


def place_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the boundary of each place. See `broken_places` for places without a valid boundary."""
    return places.build_boundaries(_load_all_places(spark, data_dir))


def broken_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places whose boundary cannot be built, with the failure reason."""
    return _load_all_places(spark, data_dir).broken


def extract_city_bridges(
    spark: SparkSession, data_dir: str, city: str = MAIN_CITY
) -> DataFrame:
    """Export all major-road bridges as GeoJSON and flag those in the given city."""
    return city_bridges.extract_bridges(
        Tables(spark, data_dir).street_map(), city, scratch_path(spark, "bridges")
    )


def bridges_in_city(
    spark: SparkSession, data_dir: str, city: str = MAIN_CITY
) -> DataFrame:
    """Return major-road bridges that intersect the given city."""
    street_map = Tables(spark, data_dir).street_map()
    city_bridges_df = places.join_bridges_to_cities(
        street_map, places.find_city(street_map, city)
    )
    return city_bridges_df.select("bridge_id", "inside_m")


def bridges_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's major-road bridges with their length inside its boundary."""
    street_map = Tables(spark, data_dir).street_map()
    return places.join_bridges_to_cities(
        street_map, places.find_places(street_map, places.is_city())
    )


def map_to_bridge_traffic(
    spark: SparkSession, data_dir: str, city: str = MAIN_CITY
) -> DataFrame:
    """Compute traffic near the given city's bridges from the raw map via an intermediate GeoJSON export."""
    tables = Tables(spark, data_dir)
    return city_bridges.compute_bridge_traffic(
        tables.street_map(), tables.samples(), city, scratch_path(spark, "bridges")
    )


def city_emission_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate road emissions by city and vehicle type."""
    tables = Tables(spark, data_dir)
    return places.build_emission_inventory(tables.samples(), tables.street_map())


def road_emission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and emissions by nearest road."""
    tables = Tables(spark, data_dir)
    return roads.aggregate_emissions_by_road(tables.samples(), tables.road_map())


def match_tracks_to_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each trip to a connected sequence of road sections."""
    tables = Tables(spark, data_dir)
    return matching.match_tracks(tables.samples(), tables.road_map())


def bridge_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles within 150 m of each major-road bridge, split by whether they crossed it or only passed by."""
    tables = Tables(spark, data_dir)
    return matching.count_bridge_vehicles(tables.samples(), tables.road_map())


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each road with its connected component in the road network."""
    tables = Tables(spark, data_dir)
    return roads.find_road_components(tables.ways(), tables.way_nodes())


def bridge_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge connected bridge ways into bridge structures."""
    return roads.bridge_structures(Tables(spark, data_dir).road_map())


def road_distance_to_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from each road node to the nearest major-road bridge."""
    return roads.compute_distance_to_bridge(Tables(spark, data_dir).road_map())


def bridge_closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest detour, up to 1.5 km, for the closure of each major-road bridge."""
    return roads.compute_closure_detours(Tables(spark, data_dir).road_map())


def bridge_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the waterways, railways and roads that each major-road bridge crosses without sharing a node."""
    return roads.find_bridge_crossings(Tables(spark, data_dir).road_map())


def trip_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's excess distance over the shortest route through the road network."""
    tables = Tables(spark, data_dir)
    return roads.compare_trips_to_shortest_routes(tables.samples(), tables.road_map())


def split_map_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one map extract per city and return an inventory of each extract's elements."""
    extracts = CityExtracts(spark, scratch_path(spark, "extracts"))
    extracts.write(Tables(spark, data_dir).street_map())
    return extracts.inventory()
