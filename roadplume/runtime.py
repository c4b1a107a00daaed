"""Shared Spark utilities: session configuration, scratch storage and size-aware broadcast joins."""

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, count

# Maximum size of a broadcast lookup table, in entries (rows or array elements) of roughly 100 bytes each.
BROADCAST_LIMIT_CONF_KEY = "spark.roadplume.broadcastEntries"
DEFAULT_BROADCAST_LIMIT = 1_000_000

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def session_builder(app_name: str = "roadplume") -> SparkSession.Builder:
    """Return a session builder tuned for this library. The settings do not affect results."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # Streams that accept arbitrarily late data never evict state, so it must be able to spill to disk.
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            # A single session needs no artifact isolation, and generated code compiles faster without it.
            "spark.sql.artifact.isolation.enabled": "false",
            # Capturing a Python call site per Column operation dominates the time to build geometry expressions.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that does not exist yet, inside the shared folder named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadplume-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/roadplume-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(*steps: Callable[[], Any]) -> list:
    """Run independent steps in separate threads so that their Spark jobs can use otherwise idle cores."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage and read them back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the copy is columnar and
    has accurate size statistics, which the optimizer needs to plan iterative jobs well.
    """
    return write_table(rows, scratch_path(rows.sparkSession, "table"))


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows, collecting the row count (as `rows`) and the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(
        rows.observe(observation, count("*").alias("rows"), *metric_cols)
    )
    return materialized_df, observation.get


def fits_broadcast(spark: SparkSession, num_entries: int) -> bool:
    return num_entries <= int(
        spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(rows: DataFrame, num_entries: int) -> DataFrame:
    """Add a broadcast hint if `num_entries`, an upper bound on the table's size, is within the broadcast limit.

    Otherwise, hint a sort-merge join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return (
        broadcast(rows)
        if fits_broadcast(rows.sparkSession, num_entries)
        else rows.hint("merge")
    )


def materialize_lookup_table(rows: DataFrame, nested: str | None = None) -> DataFrame:
    """Materialize a lookup table and broadcast it if small. Elements of array column `nested` count as entries.

    Materializing also enables AQE skew join optimization, which does not apply when one side of
    the join is an aggregate on the join key.
    """
    metrics = {"elements": F.sum(array_size(nested))} if nested else {}
    materialized_df, counts = materialize_measured(rows, **metrics)
    return broadcast_if_small(
        materialized_df, counts["rows"] + (counts.get("elements") or 0)
    )
