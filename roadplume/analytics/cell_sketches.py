"""Approximate distinct vehicle counts per cell and hour, using persisted, mergeable theta sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from roadplume.analytics.cells import in_cells
from roadplume.functions.hexgrid import CITY_GRID, HexGrid
from roadplume.functions.readings import hour_no, is_vehicle, all_not_null
from roadplume.sources.versions import VersionedDirectory

# A theta sketch retains the 2**13 smallest hashes: exact below that cardinality, with about 1.1% error above it.
# Unlike HyperLogLog's running estimate, the result does not depend on row order.
_SKETCH_PRECISION = 13
_SCHEMA = "q long, r long, hour_no long, sample_count long, vehicles binary"


def write_sketches(
    samples: DataFrame, sketch_dir: str, grid: HexGrid = CITY_GRID
) -> None:
    """Publish an exact sample count and a bounded-size sketch of vehicle IDs per cell and hour."""
    sketches = (
        in_cells(samples.filter(is_vehicle() & all_not_null("timestep_time")), grid)
        .groupBy("q", "r", hour_no())
        .agg(
            count("*").alias("sample_count"),
            theta_sketch_agg("vehicle_id", _SKETCH_PRECISION).alias("vehicles"),
        )
    )
    with VersionedDirectory(samples.sparkSession, sketch_dir).publish() as path:
        sketches.write.parquet(path)


def read_sketches(spark: SparkSession, sketch_dir: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(
        VersionedDirectory(spark, sketch_dir).latest()
    )


def estimate_vehicles(sketches: DataFrame) -> DataFrame:
    """Return sample counts and estimated distinct vehicles per cell and hour, per cell, per hour and overall."""
    by_cell = grouping("q") == 0
    by_hour = grouping("hour_no") == 0
    agg_level = (
        when(by_cell & by_hour, "cell_hour")
        .when(by_cell, "cell")
        .when(by_hour, "hour")
        .otherwise("all")
    )
    grouped = sketches.groupingSets(
        [["q", "r", "hour_no"], ["q", "r"], ["hour_no"], []], "q", "r", "hour_no"
    )
    estimate = theta_sketch_estimate(theta_union_agg("vehicles", _SKETCH_PRECISION))
    return grouped.agg(
        agg_level.alias("detail"),
        F.sum("sample_count").alias("sample_count"),
        estimate.alias("vehicle_estimate"),
    ).select("detail", "q", "r", "hour_no", "sample_count", "vehicle_estimate")
