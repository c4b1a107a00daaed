"""Lane and road queries based on vehicle samples and lane statistics."""

from pyspark.sql import DataFrame, SparkSession

from roadplume.analytics import lane_stats, lanes
from roadplume.sources.tables import Tables

_MEASUREMENT = ("lane_id", "interval_id", "interval_begin")
_PLACE = ("lane_id", "vehicle_pos", "vehicle_x", "vehicle_y")


def lane_pollutant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each of the five pollutants per lane."""
    return lanes.aggregate_pollutants_by_lane(Tables(spark, data_dir).samples())


def polluting_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pollutant totals for lanes where all five totals are positive."""
    return lanes.filter_polluting_lanes(lane_pollutant_totals(spark, data_dir)).drop(
        "total_emission"
    )


def lane_total_emission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total emission of each lane that emits all five pollutants."""
    return lanes.filter_polluting_lanes(lane_pollutant_totals(spark, data_dir)).select(
        "lane_id", "total_emission"
    )


def top_emission_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most polluted lane."""
    return lanes.get_most_polluted_lanes(Tables(spark, data_dir).samples())


def lane_emission_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lanes that emit all five pollutants by total emission."""
    return lanes.rank_by_emission(Tables(spark, data_dir).samples())


def hourly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most polluted lanes per hour, with their rank in the previous hour."""
    return lanes.find_hourly_hotspots(Tables(spark, data_dir).samples())


def combined_lane_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union lane statistics and samples into one 40-column DataFrame."""
    tables = Tables(spark, data_dir)
    return lanes.union_stats_and_samples(tables.lane_stats(), tables.samples())


def lane_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vehicles for each lane in the lane statistics or samples."""
    tables = Tables(spark, data_dir)
    return lanes.count_vehicles_by_lane(tables.lane_stats(), tables.samples())


def lane_vehicle_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all lanes in the lane statistics or samples by distinct vehicle count."""
    tables = Tables(spark, data_dir)
    return lanes.rank_by_vehicle_count(tables.lane_stats(), tables.samples())


def approx_lane_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper speed quantiles per lane."""
    return lanes.compute_speed_quantiles(Tables(spark, data_dir).samples())


def lane_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's position along its lane and its longitude and latitude."""
    return (
        Tables(spark, data_dir)
        .samples()
        .select(*_PLACE)
        .toDF("lane_id", "lane_pos", "lon", "lat")
    )


def lane_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum observed position along each lane."""
    return lanes.compute_extents(Tables(spark, data_dir).samples())


def lane_start_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples located exactly at their lane's minimum observed position."""
    return lanes.get_endpoint_samples(
        Tables(spark, data_dir).samples(), "start"
    ).select(*_PLACE, "vehicle_id")


def lane_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's endpoints, taken from its first and last sample by position."""
    return lanes.get_endpoints(Tables(spark, data_dir).samples())


def stacked_lane_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each lane's start (point 1) and end (point 2) into separate rows."""
    stack_expr = (
        "stack(2, 1, start_x, start_y, 2, end_x, end_y) AS (point_no, lon, lat)"
    )
    return lane_endpoints(spark, data_dir).selectExpr("lane_id", stack_expr)


def lane_centre_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lane's curved centre line by averaging sample coordinates in 10 m bins along the lane."""
    return lanes.build_centre_lines(Tables(spark, data_dir).samples())


def lane_chords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's extent and chord (the straight line between its endpoints)."""
    return lanes.chords(Tables(spark, data_dir).samples())


def lane_chord_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum sample-to-chord distance per lane, to identify poorly fitting chords."""
    return lanes.compute_chord_offsets(Tables(spark, data_dir).samples())


def samples_on_chords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples that lie exactly on their lane's chord, flagging those in its interior."""
    return lanes.find_samples_on_chord(Tables(spark, data_dir).samples())


def lane_buffer_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's 175 m buffer polygon with its area and bounding box."""
    return lanes.build_buffer_zones(Tables(spark, data_dir).samples())


def all_lane_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and emissions within 175 m of each lane."""
    return lanes.aggregate_zone_traffic(Tables(spark, data_dir).samples())


def lane_interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lane length, distance travelled and hourly flow per lane and interval."""
    return lane_stats.with_metrics(Tables(spark, data_dir).lane_stats()).select(
        *_MEASUREMENT, *lane_stats.METRICS
    )


def lane_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived lane length per lane and interval."""
    return lane_interval_metrics(spark, data_dir).select(*_MEASUREMENT, "lane_length")


def lane_distance_travelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance travelled per lane and interval, normalized by the speed limit."""
    return lane_interval_metrics(spark, data_dir).select(
        *_MEASUREMENT, "total_distance_travelled"
    )


def lane_traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly inflow and outflow per lane and interval."""
    return lane_interval_metrics(spark, data_dir).select(
        *_MEASUREMENT, "traffic_volume_begin", "traffic_volume_end"
    )


def lane_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's mean length, total distance travelled and mean hourly flow."""
    return lane_stats.summarize_traffic(Tables(spark, data_dir).lane_stats())


def edge_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow, time loss and relative speed per road edge and interval."""
    return lane_stats.compute_edge_congestion(Tables(spark, data_dir).lane_stats())


def lane_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported lane statistics with the samples from the same lane and interval."""
    tables = Tables(spark, data_dir)
    return lane_stats.compare_with_samples(tables.lane_stats(), tables.samples())
