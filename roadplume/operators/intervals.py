"""Range join of rows to the time intervals that contain them, by key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
)

from roadplume.runtime import broadcast_if_small


def join_intervals(
    df: DataFrame,
    intervals: DataFrame,
    key: str | list[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each row to the intervals with the same key where `start_col` <= `time_col` < `end_col`.

    Time is split into bins of the mean interval length, and the bin is added to the join key. A row is then
    compared only with nearby intervals rather than with its key's whole history, while intervals are replicated
    at most three times on average.
    """
    duration = col(end_col).cast("double") - col(start_col).cast("double")
    keys = [key] if isinstance(key, str) else key
    intervals = intervals.dropna(subset=keys).filter(duration > 0)
    num_intervals, bin_width = intervals.agg(
        count("*"), coalesce(avg(duration), lit(1.0))
    ).first()
    start_bin, end_bin, row_bin = (
        floor(col(name).cast("double") / bin_width)
        for name in (start_col, end_col, time_col)
    )
    binned = broadcast_if_small(
        intervals.withColumn("_slot", explode(sequence(start_bin, end_bin))),
        3 * num_intervals,
    )
    pairs = df.withColumn("_slot", row_bin).join(binned, [*keys, "_slot"])
    return pairs.filter(
        (col(start_col) <= col(time_col)) & (col(time_col) < col(end_col))
    ).drop("_slot")
