"""Read text files as one row per line, with source file and position metadata."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    xxhash64,
)

Paths = str | list[str]


class LoadResult(NamedTuple):
    """A loader's stored output: the typed rows and the raw text of records that could not be fully parsed."""

    rows: DataFrame
    rejects: DataFrame


def _file_name() -> Column:
    # Spark percent-encodes the file name. Escape plus signs so they are not decoded as spaces.
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return `file_name` and `line_text` for every line."""
    return spark.read.text(paths).select(_file_name(), col("value").alias("line_text"))


def read_numbered_lines(
    spark: SparkSession, paths: Paths, separator: str | None = None
) -> DataFrame:
    """Read lines with their input split's byte offset (`split_start`) and a `line_no` that increases within the split.

    Together these order a file's lines, and `file_id` distinguishes files with the same name. Large files remain
    splittable and no shuffle is needed. `line_no` is unique but not stable across scans: materialize before reuse.
    """
    return spark.read.text(paths, lineSep=separator).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        _file_name(),
        col("value").alias("line_text"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line_no"),
    )
