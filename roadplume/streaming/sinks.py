"""Idempotent sinks that write each micro-batch exactly once.

Each batch is committed under its batch ID. Spark replays any batch whose completion it did not checkpoint; if that
ID is already committed, the write is skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from roadplume.sources.versions import (
    VersionedDirectory,
    list_directory,
    read_parquet_parts,
)


class BatchLog:
    """An append-only log with one version per micro-batch."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: StructType | str):
        self._spark = spark
        self._versions = VersionedDirectory(spark, table_dir)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._versions.has(batch_id):
            # A replayed batch must still be evaluated, or stateful operators will not commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with self._versions.publish(batch_id) as path:
            batch_df.select(self.schema.names).write.parquet(path)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._versions.last_number()

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read batches `first` through `last`, which defaults to the latest batch."""
        return read_parquet_parts(
            self._spark, self._versions.paths(first, last), self.schema
        )

    def read_latest(self) -> DataFrame:
        latest_batch_id = self.last_batch()
        return self.read(latest_batch_id, latest_batch_id)


class PartitionedLog:
    """An append-only log partitioned by `slot`, so that reads can prune the slots they do not need.

    Compaction is tiered: every `fan_in` batches are merged into one version, then every `fan_in` of those, and so on.
    The number of versions a read scans therefore grows only logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, schema: str, fan_in: int = 16
    ):
        self._spark = spark
        self._versions = VersionedDirectory(spark, table_dir)
        self._fan_in = fan_in
        self._schema = StructType.fromDDL(f"{schema}, slot bigint, batch bigint")
        self.columns = self._schema.names[:-2]

    def append(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, set[int]]:
        """Write a batch unless it is already committed, and return its stored rows and their slots."""
        if not self._versions.has(batch_id):
            rows_to_compact = self._read(
                self._cover(batch_id - 1, first=batch_id + 1 - self._span(batch_id))
            )
            new_rows = batch_df.withColumn("batch", lit(batch_id)).select(
                self._schema.names
            )
            with self._versions.publish(batch_id) as path:
                rebalanced = (
                    rows_to_compact.unionByName(new_rows)
                    .withColumn("folder", col("slot"))
                    .hint("rebalance", "folder")
                )
                rebalanced.write.partitionBy("folder").parquet(path)
        stored_rows = self._read([batch_id]).filter(col("batch") == batch_id)
        return stored_rows, {
            row.slot for row in stored_rows.select("slot").distinct().collect()
        }

    def read(self, slots: set[int], last: int) -> DataFrame:
        """Read the given slots from all batches up to and including `last`."""
        return self._read(self._cover(last), slots)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches, ending with `batch_id`, that are compacted into its version."""
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span

    def _cover(self, last: int, first: int = 0) -> list[int]:
        return (
            [last, *self._cover(last - self._span(last), first)]
            if last >= first
            else []
        )

    def _read(self, versions: list[int], slots: set[int] | None = None) -> DataFrame:
        committed_paths = self._versions.finished()
        partition_paths = [
            f"{committed_paths[version]}/{name}"
            for version in versions
            for name in list_directory(self._spark, committed_paths[version])
            if name.startswith("folder=")
            and (slots is None or int(name.removeprefix("folder=")) in slots)
        ]
        return read_parquet_parts(self._spark, partition_paths, self._schema)


class UpsertTable:
    """A merge-on-read table in which an upsert replaces all existing rows for each incoming key.

    Each batch writes only its changes, and reads resolve each key to its latest batch. Every `compact_every`
    batches a full snapshot is written instead, so reads never scan past the most recent snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self._log = BatchLog(spark, table_dir, f"{schema}, batch bigint")
        self._keys = list(keys)
        self._compact_every = compact_every

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.withColumn("batch", lit(batch_id).cast("bigint"))
        if batch_id and batch_id % self._compact_every == 0:
            changes = self._newest(self._changes(batch_id - 1).unionByName(changes))
        self._log.append(changes, batch_id)

    def read(self) -> DataFrame:
        return self._newest(self._changes(self._log.last_batch())).drop("batch")

    def lookup(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows for the keys in `keys_df` as of the end of the given batch."""
        return self._newest(
            self._changes(batch_id).join(keys_df, self._keys, "left_semi")
        ).drop("batch")

    def stored_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        return (
            self._log.read(batch_id, batch_id)
            .filter(col("batch") == batch_id)
            .drop("batch")
        )

    def _changes(self, batch_id: int) -> DataFrame:
        return self._log.read(batch_id - batch_id % self._compact_every, batch_id)

    def _newest(self, changes: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(self._keys).orderBy(desc("batch"))
        )
        return changes.withColumn("age", recency_rank).filter("age = 1").drop("age")
