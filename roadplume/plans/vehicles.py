"""Queries for vehicle samples, trips, stops and emissions."""

from pyspark.sql import DataFrame, SparkSession

from roadplume.analytics import fleet, following, lane_flow, samples, stops, tracks
from roadplume.functions.geometry import point
from roadplume.functions.readings import is_vehicle, position
from roadplume.sources.tables import Tables


def vehicle_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples with a positive vehicle ID."""
    return (
        Tables(spark, data_dir)
        .samples()
        .filter(is_vehicle())
        .select(*samples.IDENTITY_COLUMNS, "lane_id")
    )


def sample_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's position as a point."""
    return (
        Tables(spark, data_dir)
        .samples()
        .select("timestep_time", "vehicle_id", point(*position()).alias("location"))
    )


def sample_points_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's position as WKT for use in other spatial tools."""
    wkt_df = samples.with_wkt(Tables(spark, data_dir).samples())
    return wkt_df.selectExpr(
        "timestep_time",
        "vehicle_id",
        "lane_id",
        "vehicle_x AS lon",
        "vehicle_y AS lat",
        "wkt",
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its linestring, time range and length."""
    return tracks.build_trips(Tables(spark, data_dir).samples())


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's track with a 5 m tolerance and return the retained points."""
    return tracks.simplified(Tables(spark, data_dir).samples())


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin and destination cell on a coarse grid."""
    return tracks.build_origin_destination_matrix(Tables(spark, data_dir).samples())


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's stationary intervals and the fuel consumed while idling."""
    return stops.find_stop_episodes(Tables(spark, data_dir).samples())


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stop locations to identify where queues form."""
    return stops.cluster_stops(Tables(spark, data_dir).samples())


def lane_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile travel time for each lane."""
    return lane_flow.compute_travel_times(Tables(spark, data_dir).samples())


def lane_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's PageRank in the lane transition graph."""
    return lane_flow.compute_lane_pagerank(Tables(spark, data_dir).samples())


def fleet_emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute emission factors in g/km by emission class and speed band."""
    return fleet.compute_emission_factors(Tables(spark, data_dir).samples())


def detect_high_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag vehicles whose NOx per unit of fuel is a high outlier for their emission class."""
    return fleet.flag_high_emitters(Tables(spark, data_dir).samples())


def following_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum gap and time to collision for each leader-follower pair on each lane."""
    return following.compute_following_gaps(Tables(spark, data_dir).samples())
