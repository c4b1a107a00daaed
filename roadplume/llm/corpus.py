"""Shared helpers for corpus operators: tokenization, text hashing, materialization and sampling."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from roadplume.runtime import (
    materialize_lookup_table,
    materialize,
    materialize_measured,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Upstream shuffle files are not read again after materialization, so Spark can delete them immediately.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def window_starts(items: Column, width: int | Column) -> Column:
    """Return the 1-based start position of each sliding window of `width` elements."""
    last_start = size(items) - width + 1
    return when(last_start >= 1, sequence(lit(1), last_start)).otherwise(
        array().cast("array<int>")
    )


def window_hashes(items: Column, width: int) -> Column:
    """Hash each sliding window of `width` elements. `items` should be a bound value to avoid re-evaluation."""
    return transform(
        window_starts(items, width),
        lambda start: xxhash64(F.slice(items, start, width)),
    )


def text_digest() -> Column:
    """Return a 128-bit hash of `text` for use as a join key."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


@contextmanager
def _use_materialize_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _MATERIALIZE_CONF}
    for key, value in _MATERIALIZE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory to truncate its lineage."""
    with _use_materialize_conf(rows.sparkSession):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame, computing its row count (as `rows`) and the given aggregates in the same pass."""
    with _use_materialize_conf(rows.sparkSession):
        return materialize_measured(rows, **metrics)


def materialize_lookup(rows: DataFrame, nested_col: str | None = None) -> DataFrame:
    """Materialize a lookup table. It is broadcast if small; otherwise the join shuffles and splits skewed keys."""
    with _use_materialize_conf(rows.sparkSession):
        return materialize_lookup_table(rows, nested_col)


def materialize_for_shuffle_join(rows: DataFrame) -> DataFrame:
    """Materialize a join input that grows with the corpus. Always hints a sort-merge join, which splits skewed keys."""
    return store(rows).hint("merge")


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, listed: bool
) -> DataFrame:
    """Semi-join (if `listed`) or anti-join `docs` on `key` against the single column of `keys`. Adds no columns."""
    lookup = materialize_lookup(keys.toDF("listed_key").distinct())
    return docs.join(
        lookup, key == lookup["listed_key"], "left_semi" if listed else "left_anti"
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
