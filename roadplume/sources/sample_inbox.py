"""Incremental, exactly-once ingestion of sample files."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index
from pyspark.sql.types import StructType

from roadplume.runtime import materialize
from roadplume.schemas import SAMPLES
from roadplume.sources.delimited import read_csv_strict
from roadplume.sources.versions import VersionedDirectory, read_parquet_parts

_FILES_SCHEMA = StructType().add("file_name", "string").add("path", "string")
_ROWS_SCHEMA = (
    StructType([_FILES_SCHEMA["file_name"], *SAMPLES])
    .add("damaged", "boolean")
    .add("line_text", "string")
)


@dataclass(frozen=True)
class IncrementalSampleTable:
    """An append-only sample table with a manifest of ingested files.

    Each load commits its rows and manifest atomically as one version. An interrupted load commits neither,
    so the next load retries the same files. Manifests are compacted into one whenever their count reaches
    `merge_at`, so a load reads fewer than `merge_at` manifests regardless of how many loads preceded it.
    """

    spark: SparkSession
    folder: str
    merge_at: int = 16

    def load_new_files(self, landing_dir: str, files_per_load: int = 10_000) -> int:
        """Recursively load files under `landing_dir` whose names are not in the manifest. Returns the file count."""
        listing_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(landing_dir)
        )
        file_name = substring_index("path", "/", -1).alias("file_name")
        available_files_df = listing_df.groupBy(file_name).agg(
            F.min("path").alias("path")
        )
        loaded_count = 0
        while True:
            new_files_df = available_files_df.join(
                self.files(), "file_name", "left_anti"
            )
            batch_files_df = materialize(
                new_files_df.orderBy("file_name").limit(files_per_load)
            )
            paths = [
                re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path)
                for file in batch_files_df.collect()
            ]
            if paths:
                with self._loads.publish() as version_dir:
                    read_csv_strict(self.spark, paths, SAMPLES).select(
                        _ROWS_SCHEMA.names
                    ).write.parquet(f"{version_dir}/rows")
                    batch_files_df.write.parquet(f"{version_dir}/files")
                self._merge_record()
            loaded_count += len(paths)
            if len(paths) < files_per_load:
                return loaded_count

    def rows(self) -> DataFrame:
        """Return all stored samples with their `file_name`, plus the raw `line_text` of rows flagged as `damaged`."""
        return read_parquet_parts(
            self.spark,
            [f"{version_dir}/rows" for version_dir in self._loads.paths()],
            _ROWS_SCHEMA,
        )

    def files(self) -> DataFrame:
        """Return the name and source path of every ingested file."""
        return read_parquet_parts(self.spark, self._record(), _FILES_SCHEMA)

    def summary(self) -> DataFrame:
        """Return the row count, time range and total CO2 per ingested file, including files with no rows."""
        totals_df = (
            self.rows()
            .groupBy("file_name")
            .agg(
                count("*").alias("row_count"),
                F.min("timestep_time").alias("first_time"),
                F.max("timestep_time").alias("last_time"),
                F.sum("vehicle_co2").alias("total_co2"),
            )
        )
        return (
            self.files()
            .select("file_name")
            .join(totals_df, "file_name", "left")
            .fillna(0, "row_count")
        )

    @property
    def _loads(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.folder)

    @property
    def _merged(self) -> VersionedDirectory:
        """The compacted manifests. Version n lists the files of all loads up to and including load n."""
        return VersionedDirectory(self.spark, f"{self.folder}/record")

    def _record(self) -> list[str]:
        """Return the paths of the manifests that together list each ingested file exactly once."""
        compacted_version = self._merged.last_number()
        uncompacted_paths = [
            f"{version_dir}/files"
            for version_dir in self._loads.paths(first=compacted_version + 1)
        ]
        return (
            self._merged.paths(compacted_version, compacted_version) + uncompacted_paths
        )

    def _merge_record(self) -> None:
        if len(self._record()) >= self.merge_at:
            with self._merged.publish(self._loads.last_number()) as version_dir:
                self.files().hint("rebalance").write.parquet(version_dir)
