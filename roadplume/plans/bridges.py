"""Queries on exported bridge features and nearby traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array

from roadplume.analytics import bridge_traffic, bridges
from roadplume.analytics import longest_bridge as longest
from roadplume.analytics.cells import with_cell_attributes
from roadplume.analytics.samples import IDENTITY_COLUMNS
from roadplume.functions.geojson import line_geojson
from roadplume.sources.tables import Tables


def _load_samples_and_bridges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.samples(), tables.bridges()


def _load_samples_and_longest_bridge(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, longest.Bridge]:
    tables = Tables(spark, data_dir)
    return tables.samples(), longest.find_longest(tables.bridges())


def bridge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and tags of every feature whose GeoJSON is a valid line."""
    return Tables(spark, data_dir).bridges()


def bridge_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each bridge's line as compact GeoJSON."""
    return bridge_lines(spark, data_dir).select(
        "bridge_id", line_geojson(col("coordinates")).alias("geojson")
    )


def bridge_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bridge's length in degrees and in metres."""
    return bridges.lengths(bridge_lines(spark, data_dir))


def bridge_length_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bridges by length in degrees and in metres."""
    return bridges.rank_by_length(bridge_lines(spark, data_dir))


def project_bridge_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every bridge vertex to local metres and to Web Mercator."""
    return bridges.project_vertices(bridge_lines(spark, data_dir))


def bridge_buffer_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 150 m buffer polygon around each bridge."""
    return bridges.build_buffer_polygons(bridge_lines(spark, data_dir))


def bridge_zone_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per grid cell in each bridge's 150 m buffer."""
    return with_cell_attributes(bridges.get_buffer_cells(bridge_lines(spark, data_dir)))


def bridge_cell_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the grid cell ids of each bridge's 150 m buffer into one sorted array per bridge."""
    cell_ids = sort_array(collect_list("ix")).alias("ix_set")
    return bridge_zone_cells(spark, data_dir).groupBy("bridge_id").agg(cell_ids)


def longest_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest bridge, measured in degrees."""
    return longest.get_longest_bridges(bridge_lines(spark, data_dir))


def longest_bridge_sample_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's spatial relation to the longest bridge's line."""
    return longest.get_sample_relations(
        *_load_samples_and_longest_bridge(spark, data_dir)
    )


def samples_near_longest_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle samples within 0.05 degrees of the longest bridge."""
    return longest.filter_nearby_samples(
        *_load_samples_and_longest_bridge(spark, data_dir)
    ).select(*IDENTITY_COLUMNS)


def bridge_vehicle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct vehicles near the longest bridge."""
    return longest.vehicle_count(*_load_samples_and_longest_bridge(spark, data_dir))


def bridge_vehicle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fuel, speed, electricity and waiting time statistics for each vehicle near the longest bridge."""
    return longest.compute_vehicle_stats(
        *_load_samples_and_longest_bridge(spark, data_dir)
    )


def longest_waiting_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vehicles by waiting time near the longest bridge."""
    return longest.get_top_waiting_vehicles(bridge_vehicle_stats(spark, data_dir))


def longest_bridge_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vehicles near the longest bridge, with a rank for the top 20 by waiting time."""
    return longest.summarize_traffic(*_load_samples_and_longest_bridge(spark, data_dir))


def bridge_grid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample to every bridge whose buffer includes the sample's grid cell."""
    pairs = bridge_traffic.join_bridges_by_cell(
        *_load_samples_and_bridges(spark, data_dir)
    )
    return with_cell_attributes(pairs).select("bridge_id", "ix", *IDENTITY_COLUMNS)


def bridge_grid_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sample-bridge pairs that share a grid cell."""
    return bridge_traffic.grid_pair_count(*_load_samples_and_bridges(spark, data_dir))


def bridge_grid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples and distinct vehicles near each bridge using a grid cell join."""
    return bridge_traffic.grid_traffic(*_load_samples_and_bridges(spark, data_dir))


def bridge_exact_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, fuel, speed and waiting time within 150 m of each bridge using exact distances."""
    return bridge_traffic.compute_exact_traffic(
        *_load_samples_and_bridges(spark, data_dir)
    )


def grid_join_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the grid join's matches, false negatives and false positives at three cell sizes."""
    return bridge_traffic.evaluate_grid_accuracy(
        *_load_samples_and_bridges(spark, data_dir)
    )


def bridge_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's individual passages near each bridge."""
    return bridge_traffic.passages(*_load_samples_and_bridges(spark, data_dir))


def nearest_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest bridge to each observed vehicle position."""
    return bridge_traffic.find_nearest_bridge(
        *_load_samples_and_bridges(spark, data_dir)
    )
