"""Queries that write a store or export to a scratch directory and read it back."""

from pyspark.sql import DataFrame, SparkSession

from roadplume.analytics import samples
from roadplume.runtime import scratch_path
from roadplume.sources.features import export_bridges, read_exported_bridges
from roadplume.sources.sample_store import MapWindow, SampleStore
from roadplume.sources.tables import Tables

CENTRE_AT_MORNING_PEAK = MapWindow(
    west=20.455, south=44.797, east=20.465, north=44.803, begin=21600, end=36000
)


def validate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split samples into clean and quarantined sets, then summarise rows, vehicles and CO2 by validation result."""
    validated = samples.validate(
        Tables(spark, data_dir).samples(), scratch_path(spark, "validated")
    )
    return samples.summarize_validation(validated)


def spatial_store_window(
    spark: SparkSession, data_dir: str, window: MapWindow = CENTRE_AT_MORNING_PEAK
) -> DataFrame:
    """Write all samples to a spatiotemporal store and read back those within `window`."""
    store = SampleStore(spark, scratch_path(spark, "sample-store"))
    store.write(Tables(spark, data_dir).samples())
    return store.read(window).select(
        *samples.IDENTITY_COLUMNS, "lane_id", "vehicle_speed", "vehicle_co2"
    )


def export_bridge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bridges as GeoJSON twice to the same directory to exercise idempotency, then read them back."""
    bridges_df = Tables(spark, data_dir).bridges()
    output_dir = scratch_path(spark, "features")
    export_bridges(bridges_df, output_dir)
    export_bridges(bridges_df, output_dir)
    return read_exported_bridges(spark, output_dir)


def exported_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all bridges as GeoJSON and return the raw text lines."""
    path = export_bridges(
        Tables(spark, data_dir).bridges(), scratch_path(spark, "features")
    )
    return spark.read.text(path).toDF("feature")
