"""Versioned lane statistics table that supports upserts of new and corrected measurements."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, floor, lit, struct, when
from pyspark.sql.types import StructType

from roadplume.functions.readings import all_not_null
from roadplume.runtime import materialize_measured
from roadplume.schemas import LANE_STATS
from roadplume.sources.delimited import read_csv_strict
from roadplume.sources.lines import Paths
from roadplume.sources.versions import (
    VersionedDirectory,
    list_directory,
    read_parquet_parts,
)

KEY_COLUMNS = ["lane_id", "interval_begin"]
_VALUE_COLUMNS = [name for name in LANE_STATS.names if name not in KEY_COLUMNS]
# For duplicate keys in the initial load, keep the row that sorts highest by these columns.
_DEDUP_ORDER_COLUMNS = [
    "interval_id",
    "lane_entered",
    "lane_left",
    "lane_sampledseconds",
]
_STORED_SCHEMA = StructType([*LANE_STATS]).add("outcome", "string")
_SECONDS_PER_DAY = 86400


def _day_partition() -> Column:
    return floor(col("interval_begin").cast("double") / _SECONDS_PER_DAY)


def _deduplicate_by_key(df: DataFrame, order_cols: list[str]) -> DataFrame:
    row = struct(
        *order_cols, *(name for name in _VALUE_COLUMNS if name not in order_cols)
    )
    return (
        df.groupBy(*KEY_COLUMNS)
        .agg(F.max(row).alias("row"))
        .select(*KEY_COLUMNS, *(f"row.{name}" for name in _VALUE_COLUMNS))
    )


@dataclass(frozen=True)
class LaneStore:
    """A table keyed by lane and interval. Each write publishes a new version, so an interrupted merge can be retried.

    The table is partitioned by day, and a merge reads and writes only the affected partitions.
    """

    spark: SparkSession
    folder: str

    def create(self, lane_stats_df: DataFrame) -> None:
        """Initialize the table from existing measurements. Rows with a null key column are quarantined."""
        deduplicated_df = _deduplicate_by_key(
            lane_stats_df.filter(all_not_null(*KEY_COLUMNS)), _DEDUP_ORDER_COLUMNS
        ).withColumn("outcome", lit("kept"))
        self._publish(
            "start",
            deduplicated_df,
            lane_stats_df.filter(~all_not_null(*KEY_COLUMNS)).withColumn(
                "problem", lit("no_key")
            ),
        )

    def merge_files(self, paths: Paths) -> None:
        """Upsert whole rows from CSV files, keeping the last record per key by file name and line order."""
        rejection_reason = when(col("damaged"), "damaged").when(
            ~all_not_null(*KEY_COLUMNS), "no_key"
        )
        source_df, metrics = materialize_measured(
            read_csv_strict(self.spark, paths, LANE_STATS).withColumn(
                "problem", rejection_reason
            ),
            days=collect_set(when(~all_not_null("problem"), _day_partition())),
        )
        target_df = self._read(
            [path for day, path in self._days().items() if day in metrics["days"]]
        )
        latest_df = _deduplicate_by_key(
            source_df.filter("problem IS NULL"), ["file_name", "split_start", "line_no"]
        )
        updates_df = latest_df.select(
            *KEY_COLUMNS, struct(*_VALUE_COLUMNS).alias("update")
        )
        outcome = when(
            all_not_null("update") & (col("outcome") == "kept"), "updated"
        ).otherwise(col("outcome"))
        merged_df = target_df.join(updates_df, KEY_COLUMNS, "full").select(
            *KEY_COLUMNS,
            coalesce("update", struct(*_VALUE_COLUMNS)).alias("row"),
            coalesce(outcome, lit("inserted")).alias("outcome"),
        )
        self._publish(
            "merged",
            merged_df.select(*KEY_COLUMNS, "row.*", "outcome"),
            source_df.filter("problem IS NOT NULL"),
        )

    def read(self) -> DataFrame:
        """Read the current table. `outcome` shows whether a row was kept, updated or inserted since the initial load."""
        return self._read(list(self._days().values()))

    def quarantine(self) -> DataFrame:
        """Return the rows rejected by the latest write, with the reason in `problem`."""
        return self.spark.read.parquet(
            f"{VersionedDirectory(self.spark, self.folder).latest()}/quarantine"
        )

    def _days(self) -> dict[int, str]:
        """Map each day to its latest partition path, ignoring versions before the most recent `create`."""
        partition_paths = {}
        for version_dir in VersionedDirectory(self.spark, self.folder).paths():
            operation = (
                "start"
                if "start" in list_directory(self.spark, version_dir)
                else "merged"
            )
            for name in list_directory(self.spark, f"{version_dir}/{operation}"):
                if name.startswith("day="):
                    partition_paths.setdefault(
                        int(name.removeprefix("day=")),
                        f"{version_dir}/{operation}/{name}",
                    )
            if operation == "start":
                break
        return partition_paths

    def _read(self, partition_paths: list[str]) -> DataFrame:
        return read_parquet_parts(self.spark, partition_paths, _STORED_SCHEMA)

    def _publish(self, operation: str, df: DataFrame, rejects_df: DataFrame) -> None:
        with VersionedDirectory(self.spark, self.folder).publish() as version_dir:
            partitioned_df = df.select(
                *_STORED_SCHEMA.names, _day_partition().alias("day")
            ).hint("rebalance", "day")
            partitioned_df.write.partitionBy("day").parquet(
                f"{version_dir}/{operation}"
            )
            rejects_df.write.parquet(f"{version_dir}/quarantine")
