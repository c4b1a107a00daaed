"""Helpers for reading file streams and starting checkpointed streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadplume.sources.delimited import CSV_READ_OPTIONS

# Keyword arguments for `DataStreamWriter.trigger`, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]
# Process all available data and stop. The next run resumes from the checkpoint.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream rows from Parquet or semicolon-delimited CSV files as they arrive in `input_dir`."""
    options = CSV_READ_OPTIONS if file_format == "csv" else {}
    return spark.readStream.load(
        input_dir, file_format, schema, maxFilesPerTrigger=files_per_batch, **options
    )


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side deduplication and would shuffle every copy of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def start(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `write_batch` and checkpoints under `output_dir`."""
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()
