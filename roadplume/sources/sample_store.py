"""Sample storage partitioned by time and location, so map window queries scan only overlapping partitions."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.types import LongType, StructField, StructType

from roadplume.functions.readings import position
from roadplume.operators.tiles import z_order
from roadplume.schemas import SAMPLES
from roadplume.sources.versions import VersionedDirectory

# Rows within a partition are Z-ordered on a grid with this many cells per side.
_CURVE_STEPS = 1024


class MapWindow(NamedTuple):
    """An inclusive bounding box in degrees and a half-open time range [begin, end)."""

    west: float
    south: float
    east: float
    north: float
    begin: float
    end: float


@dataclass(frozen=True)
class SampleStore:
    """A Parquet table partitioned by period and map sheet (grid cell). Readers must use the writer's sizes for both.

    Window queries first apply partition pruning. Rows within a partition are clustered by location, so Parquet's
    row group and page min/max statistics skip most of the remaining data.
    """

    spark: SparkSession
    folder: str
    period_seconds: float = 21600.0
    sheet_degrees: float = 0.125

    def write(self, samples_df: DataFrame) -> None:
        """Write all samples as a new version that supersedes earlier ones. Skewed partitions are split across tasks."""
        partition_cols = {
            name: floor(col(source_col).cast("double") / size)
            for name, source_col, size in self._layout()
        }
        keyed_df = samples_df.withColumns(
            {
                **partition_cols,
                "curve": z_order(*position(), self.sheet_degrees / _CURVE_STEPS),
            }
        )
        with VersionedDirectory(self.spark, self.folder).publish() as version_dir:
            sorted_df = keyed_df.hint(
                "rebalance", *partition_cols
            ).sortWithinPartitions(*partition_cols, "curve")
            sorted_df.drop("curve").write.partitionBy(*partition_cols).parquet(
                f"{version_dir}/{self._layout_name()}"
            )

    def read(self, window: MapWindow | None = None) -> DataFrame:
        """Read the stored samples, optionally filtered to `window`."""
        schema = StructType(
            [
                *SAMPLES,
                *(StructField(name, LongType()) for name, _, _ in self._layout()),
            ]
        )
        path = f"{VersionedDirectory(self.spark, self.folder).latest()}/{self._layout_name()}"
        df = self.spark.read.schema(schema).parquet(path)
        if window:
            ranges = (
                (window.begin, window.end),
                (window.west, window.east),
                (window.south, window.north),
            )
            for (name, source_col, size), (low, high) in zip(self._layout(), ranges):
                partition_filter = col(name).between(
                    math.floor(low / size), math.floor(high / size)
                )
                df = df.filter(
                    partition_filter & col(source_col).between(float(low), float(high))
                )
            df = df.filter(col("timestep_time") < float(window.end))
        return df.select(SAMPLES.names)

    def _layout(self) -> list[tuple[str, str, float]]:
        return [
            ("period", "timestep_time", self.period_seconds),
            ("sheet_x", "vehicle_x", self.sheet_degrees),
            ("sheet_y", "vehicle_y", self.sheet_degrees),
        ]

    def _layout_name(self) -> str:
        """Encode the sizes as a directory name, so a mismatched reader fails instead of pruning the wrong partitions."""
        return f"by-{float(self.period_seconds)}s-{float(self.sheet_degrees)}deg"
