"""Streaming tables of samples and vehicles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    sha2,
    struct,
    to_json,
    unhex,
    uuid,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import FractionalType, StructType

from roadplume.analytics.tracks import filter_trackable_samples
from roadplume.functions.readings import all_not_null
from roadplume.schemas import SAMPLES
from roadplume.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start,
    deduplicate_locally,
)
from roadplume.streaming.sinks import UpsertTable


def _fingerprint() -> Column:
    """Hash a whole sample into a 32-byte key for the state store. Adding 0 normalizes -0.0 to 0.0."""
    columns = (
        (
            (col(field.name) + 0).alias(field.name)
            if isinstance(field.dataType, FractionalType)
            else field.name
        )
        for field in SAMPLES
    )
    return unhex(sha2(to_json(struct(*columns)), 256))


class DeduplicatedSamples:
    """The sample stream with exact duplicates removed. Rows with a null timestamp or vehicle ID are quarantined."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._folder = spark, output_dir

    def start(
        self, samples: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        is_valid = all_not_null("timestep_time", "vehicle_id")
        # The quarantine keeps duplicates. A unique key lets each invalid row survive deduplication in the same pass.
        quarantine_key = when(~is_valid, uuid().cast("binary"))
        keyed = deduplicate_locally(
            samples.withColumn("key", quarantine_key)
        ).withColumn("key", coalesce("key", _fingerprint()))
        deduplicated = keyed.dropDuplicates(["key"]).select(SAMPLES.names)
        return (
            deduplicated.withColumn(
                "shelf", when(is_valid, "rows").otherwise("quarantine")
            )
            .writeStream.partitionBy("shelf")
            .trigger(**trigger)
            .start(
                f"{self._folder}/table",
                "parquet",
                checkpointLocation=f"{self._folder}/checkpoint",
            )
        )

    def read(self) -> DataFrame:
        return self._shelf("rows")

    def quarantine(self) -> DataFrame:
        return self._shelf("quarantine")

    def _shelf(self, partition: str) -> DataFrame:
        stored_rows = self._spark.read.schema(
            StructType([*SAMPLES]).add("shelf", "string")
        ).parquet(f"{self._folder}/table")
        return stored_rows.filter(col("shelf") == partition).drop("shelf")


class VehiclePositions:
    """Latest position and cumulative fuel use per vehicle. An out-of-order sample never overwrites a newer position."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = """vehicle_id bigint, first_time float, last_time float, vehicle_x double, vehicle_y double,
            lane_id string, sample_count bigint, sum_vehicle_fuel double"""
        self._table = UpsertTable(spark, f"{output_dir}/table", schema, ["vehicle_id"])
        self._folder = output_dir

    def start(
        self, samples: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        position = struct(
            col("timestep_time").alias("last_time"), "vehicle_x", "vehicle_y", "lane_id"
        )
        vehicle_stats = (
            filter_trackable_samples(samples)
            .groupBy("vehicle_id")
            .agg(
                F.min("timestep_time").alias("first_time"),
                F.max(position).alias("latest"),
                count("*").alias("sample_count"),
                F.sum("vehicle_fuel").alias("sum_vehicle_fuel"),
            )
        )
        flattened = vehicle_stats.select("*", "latest.*").drop("latest")
        return start(flattened, "update", self._table.upsert, self._folder, trigger)

    def read(self) -> DataFrame:
        return self._table.read()
