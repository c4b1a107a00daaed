"""Exact ranks and medians that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from roadplume.runtime import materialize

Order = Sequence[Column | str]


def top_ranked(df: DataFrame, order_by: Order, n: int, rank_col: str) -> DataFrame:
    """Return the top `n` rows with a 1-based rank in `rank_col`. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def with_rank(df: DataFrame, order_by: Order, rank_col: str) -> DataFrame:
    """Add a global 1-based row number as `rank_col`.

    Rows are range-partitioned, sorted and numbered within each partition. Computing the partition offsets
    then requires only one row per partition.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*order_by).withColumns(position_cols))
    stats = ordered.groupBy("_range").agg(
        count("*").alias("size"), F.max("_place").alias("last")
    )
    offsets = stats.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - col("last")).alias("_shift"),
    )
    rank = (col("_place") + col("_shift")).alias(rank_col)
    return ordered.join(broadcast(offsets), "_range").select(*df.columns, rank)


def group_medians(
    df: DataFrame, key_col: str, value: Column, median_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, averaging the middle two for even counts.

    A single sort by (key, value) spreads even a skewed group across tasks and gives its rows consecutive ranks.
    """
    values = df.select(key_col, value.alias(median_col)).filter(
        col(median_col).isNotNull()
    )
    ranked = with_rank(values, [key_col, median_col], "rank")
    doubled_midpoints = ranked.groupBy(key_col).agg(
        (F.min("rank") + F.max("rank")).alias("doubled")
    )
    middle_pair = array(shiftright("doubled", 1), shiftright(col("doubled") + 1, 1))
    median_ranks = doubled_midpoints.select(explode(middle_pair).alias("rank"))
    return (
        ranked.join(median_ranks, "rank", "left_semi")
        .groupBy(key_col)
        .agg(avg(median_col).alias(median_col))
    )
