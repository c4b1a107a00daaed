"""Queries on the most polluted lane and its buffer zone."""

from pyspark.sql import DataFrame, SparkSession

from roadplume.analytics import hotspot
from roadplume.analytics.lanes import ZONE_RADIUS
from roadplume.analytics.samples import IDENTITY_COLUMNS
from roadplume.sources.tables import Tables


def _load_samples_and_hotspot(
    spark: SparkSession, data_dir: str, radius: float = ZONE_RADIUS
) -> tuple[DataFrame, hotspot.Hotspot]:
    samples = Tables(spark, data_dir).samples()
    return samples, hotspot.find_hotspot(samples, radius)


def pollution_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most polluted lane with the area and distinct vehicle count of its 175 m buffer zone."""
    return hotspot.summary(*_load_samples_and_hotspot(spark, data_dir)).drop("zone_wkt")


def pollution_hotspot_150(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspot summary for a 150 m buffer zone, including vehicle 0 in the count."""
    return hotspot.summary(
        *_load_samples_and_hotspot(spark, data_dir, 150.0), min_vehicle_id=0
    ).drop("zone_wkt")


def top_pollution_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted lanes with the area and distinct vehicle count of each 175 m buffer zone."""
    return hotspot.summarize_top_zones(Tables(spark, data_dir).samples())


def zone_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle samples inside the hotspot zone."""
    return hotspot.zone_samples(*_load_samples_and_hotspot(spark, data_dir)).select(
        *IDENTITY_COLUMNS, "lane_id"
    )


def zone_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vehicle IDs observed inside the hotspot zone."""
    return zone_samples(spark, data_dir).select("vehicle_id").distinct()


def zone_vehicle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct vehicles observed inside the hotspot zone."""
    return hotspot.count_zone_vehicles(*_load_samples_and_hotspot(spark, data_dir))


def hotspot_sample_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's spatial relations to the hotspot zone and lane."""
    return hotspot.get_sample_relations(*_load_samples_and_hotspot(spark, data_dir))


def farthest_from_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest distances between a sample and the most polluted lane."""
    return hotspot.farthest_samples(*_load_samples_and_hotspot(spark, data_dir))


def hotspot_lane_sample_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample inside the hotspot zone to its lane's metrics."""
    return hotspot.join_lane_metrics(
        Tables(spark, data_dir).lane_stats(),
        *_load_samples_and_hotspot(spark, data_dir)
    )


def hotspot_lane_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20-row preview of in-zone samples joined to their lane metrics."""
    return hotspot.preview_lane_metrics(
        Tables(spark, data_dir).lane_stats(),
        *_load_samples_and_hotspot(spark, data_dir)
    )


def hotspot_lane_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's traffic summary and its sample count inside the hotspot zone."""
    return hotspot.build_lane_report(
        Tables(spark, data_dir).lane_stats(),
        *_load_samples_and_hotspot(spark, data_dir)
    )
