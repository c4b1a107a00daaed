"""Partition a graph into blocks of bounded size while preserving locality."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from roadplume.runtime import materialize, materialize_measured

# The number of edges or nodes that one task holds in memory.
BLOCK_SIZE_SETTING = "spark.roadplume.graphBlockRows"
DEFAULT_BLOCK_SIZE = 100_000
# Partition small graphs too, so that they use the same code path as large ones.
MIN_BLOCKS = 2


def block_count(spark: SparkSession, num_rows: int) -> int:
    return math.ceil(
        num_rows / int(spark.conf.get(BLOCK_SIZE_SETTING, str(DEFAULT_BLOCK_SIZE)))
    )


def with_block(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Range-partition by `order_cols` into blocks of roughly equal size and add the partition id as `block`.

    Range boundaries follow the data distribution, so dense regions get more blocks rather than larger ones.
    """
    materialized, metrics = materialize_measured(df)
    num_blocks = max(block_count(df.sparkSession, metrics["rows"]), MIN_BLOCKS)
    return materialize(
        materialized.repartitionByRange(num_blocks, *order_cols).withColumn(
            "block", spark_partition_id()
        )
    )
