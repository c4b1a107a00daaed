"""Point projection and validation of vehicle samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, least, lit, when

from roadplume.functions import readings
from roadplume.functions.frame import Frame
from roadplume.functions.readings import has_position, position, all_not_null
from roadplume.functions.wkt import point_wkt
from roadplume.operators.copies import replicate_rows
from roadplume.runtime import materialize_lookup_table, materialize
from roadplume.sources.versions import VersionedDirectory

# Columns that identify a sample in reports.
IDENTITY_COLUMNS = ("timestep_time", "vehicle_id", "vehicle_x", "vehicle_y")
_VEHICLE_TIME_KEYS = ["vehicle_id", "timestep_time"]


def project_sample_points(
    samples: DataFrame, frame: Frame, *extra_columns: Column | str
) -> DataFrame:
    """Project the samples that have a position to `x`, `y` points in `frame`, ready for a spatial join."""
    x, y = frame.project(*position())
    return samples.filter(has_position()).select(
        x.alias("x"), y.alias("y"), *extra_columns
    )


def with_wkt(samples: DataFrame) -> DataFrame:
    """Add each sample's position as `wkt`."""
    return samples.withColumn("wkt", point_wkt(*position()))


def _first_validation_error() -> Column:
    """Return the first row-level validation error, or null if all checks pass."""
    min_reading = least("vehicle_speed", "vehicle_fuel", *readings.POLLUTANT_COLUMNS)
    return (
        when(~all_not_null("timestep_time"), "no_time")
        .when(~all_not_null("vehicle_id") | (col("vehicle_id") < 0), "no_vehicle")
        .when(~has_position(), "no_position")
        .when(min_reading < 0, "negative_reading")
    )


def with_validation_status(samples: DataFrame) -> DataFrame:
    """Add a `verdict` to each sample: a row-level validation error, 'repeat', 'conflict' or 'clean'.

    Exact duplicates beyond the first are marked 'repeat', and distinct rows with the same vehicle and time are
    marked 'conflict'. Only rows with duplicate keys are compared on all columns, using counts to avoid
    collecting any group.
    """
    checked = samples.withColumn("verdict", _first_validation_error())
    valid = checked.filter(~all_not_null("verdict")).drop("verdict")
    duplicate_keys = _find_duplicate_keys(valid)
    row_counts = materialize(
        valid.join(duplicate_keys, _VEHICLE_TIME_KEYS, "left_semi")
        .groupBy(samples.columns)
        .count()
    )
    conflict_keys = _find_duplicate_keys(row_counts).withColumn(
        "verdict", lit("conflict")
    )
    duplicates = replicate_rows(
        row_counts.withColumn("count", col("count") - 1), "count"
    )
    return (
        checked.filter(all_not_null("verdict"))
        .unionByName(
            valid.join(duplicate_keys, _VEHICLE_TIME_KEYS, "left_anti").withColumn(
                "verdict", lit("clean")
            )
        )
        .unionByName(
            row_counts.drop("count")
            .join(conflict_keys, _VEHICLE_TIME_KEYS, "left")
            .fillna("clean", "verdict")
        )
        .unionByName(duplicates.withColumn("verdict", lit("repeat")))
    )


def _find_duplicate_keys(df: DataFrame) -> DataFrame:
    return materialize_lookup_table(
        df.groupBy(*_VEHICLE_TIME_KEYS).count().filter("count > 1").drop("count")
    )


def validate(samples: DataFrame, output_path: str) -> DataFrame:
    """Publish the samples to `output_path`, partitioned into `shelf=clean` and `shelf=quarantine`, and return them."""
    partition_value = when(col("verdict") == "clean", "clean").otherwise("quarantine")
    validated = with_validation_status(samples).withColumn("shelf", partition_value)
    with VersionedDirectory(
        samples.sparkSession, output_path
    ).publish() as version_path:
        validated.write.partitionBy("shelf").parquet(version_path)
    return samples.sparkSession.read.schema(validated.schema).parquet(version_path)


def summarize_validation(validated: DataFrame) -> DataFrame:
    """Return the row count, distinct vehicle count and total CO2 per `verdict`."""
    return validated.groupBy("verdict").agg(
        count("*").alias("row_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
        F.sum("vehicle_co2").alias("total_co2"),
    )
