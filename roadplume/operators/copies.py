"""Operators on tables with multiset semantics, safe even if one row has billions of duplicates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from roadplume.functions.arrays import array_sum
from roadplume.runtime import materialize

ROWS_PER_TASK = 100_000


def measure_deduplicated(
    df: DataFrame, key: str, content_col: str, measure: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate on `content_col`, apply `measure`, and left-join the results back to every `key`.

    A shape stored under many ids is then joined to its nearby samples once instead of once per id.
    """
    df = materialize(df.select(key, content_col))
    deduplicated = df.groupBy(content_col).agg(F.min(key).alias(key))
    key_mapping = df.join(
        deduplicated.withColumnRenamed(key, "_original"), content_col
    ).drop(content_col)
    return key_mapping.join(
        measure(deduplicated).withColumnRenamed(key, "_original"), "_original", "left"
    ).drop("_original")


def replicate_rows(
    df: DataFrame, count_col: str, copies_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, splitting large counts across tasks."""
    count = col(count_col).cast("bigint")
    remaining = explode(sequence(count, lit(1), lit(-copies_per_task)))
    chunks = df.filter(count > 0).withColumn(count_col, remaining)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_index = explode(sequence(lit(1), least(count, lit(copies_per_task))))
    return (
        chunks.repartition(num_partitions, *df.columns)
        .withColumn(count_col, copy_index)
        .drop(count_col)
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per group uniformly without replacement, keeping all rows of smaller groups.

    Each row gets an exponential waiting time from a hash of its values and the seed, and the smallest times are
    selected, so the sample does not depend on partitioning or retries. For n duplicate rows, only the `sample_size`
    smallest times are generated: the gaps between these order statistics are exponential with rates n, n - 1, ...
    """
    # Hash the JSON form, which includes field names; hashing the columns directly would skip nulls.
    fingerprint = xxhash64(lit(seed), to_json(struct(*df.columns)))

    def sample_gap(rank: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("_fingerprint", rank), 12) + 0.5
        ) / 2.0**52
        return -log(uniform) / (col("_copies") - rank + 1)

    rank_window = Window.partitionBy(*keys).orderBy("_wait", "_fingerprint")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_fingerprint", fingerprint)
        .withColumn(
            "_copy", explode(sequence(lit(1), least("_copies", lit(sample_size))))
        )
        .withColumn(
            "_wait", array_sum(transform(sequence(lit(1), "_copy"), sample_gap))
        )
        .withColumn("_place", row_number().over(rank_window))
        .filter(col("_place") <= sample_size)
        .select(*df.columns)
    )
