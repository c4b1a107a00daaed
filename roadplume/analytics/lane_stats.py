"""Lane length, flow and congestion metrics derived from per-interval measurements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lag, try_divide, when

from roadplume.functions.readings import SECONDS_PER_HOUR, is_vehicle, all_not_null
from roadplume.operators.intervals import join_intervals
from roadplume.runtime import materialize

# Measurement period assumed by the derived metrics, regardless of each row's actual interval.
PERIOD_SECONDS = 24000.0
METRICS = (
    "lane_length",
    "total_distance_travelled",
    "traffic_volume_begin",
    "traffic_volume_end",
)


def _to_hourly_rate(vehicle_count: Column, period_seconds: float) -> Column:
    return vehicle_count.cast("double") * SECONDS_PER_HOUR / period_seconds


def _build_metric_columns(period_seconds: float, speed_col: str) -> dict[str, Column]:
    vehicle_seconds = col("lane_sampledseconds").cast("double")
    metric_exprs = (
        # Lane length in metres: mean vehicle count divided by density (vehicles per kilometre).
        try_divide(vehicle_seconds / (period_seconds / 1000), "lane_lanedensity"),
        vehicle_seconds * col(speed_col),
        _to_hourly_rate(col("lane_entered"), period_seconds),
        _to_hourly_rate(col("lane_left"), period_seconds),
    )
    return dict(zip(METRICS, metric_exprs))


def with_metrics(
    lane_stats: DataFrame,
    period_seconds: float = PERIOD_SECONDS,
    speed_col: str = "lane_speedrelative",
) -> DataFrame:
    """Add lane length, distance travelled, and hourly inflow and outflow to each measurement.

    Distance is normalized by the speed limit by default; `speed_col="lane_speed"` gives metres.
    """
    metrics = _build_metric_columns(period_seconds, speed_col)
    return lane_stats.withColumns(
        {name: expr.cast("float") for name, expr in metrics.items()}
    )


def summarize_traffic(
    lane_stats: DataFrame,
    period_seconds: float = PERIOD_SECONDS,
    speed_col: str = "lane_speedrelative",
) -> DataFrame:
    """Aggregate each lane's metrics over all measurements, keeping only lanes with a positive mean length."""
    return (
        lane_stats.withColumns(_build_metric_columns(period_seconds, speed_col))
        .groupBy("lane_id")
        .agg(
            avg("lane_length").alias("avg_lane_length"),
            F.sum("total_distance_travelled").alias("sum_total_distance_travelled"),
            *(
                avg(f"traffic_volume_{suffix}").alias(f"mean_traffic_volume_{suffix}")
                for suffix in ("begin", "end")
            ),
        )
        .filter(col("avg_lane_length") > 0)
    )


def compute_edge_congestion(
    lane_stats: DataFrame, period_seconds: float = PERIOD_SECONDS
) -> DataFrame:
    """Compute lane count, flow, time loss, and current and previous relative speed per road edge and interval."""
    speed = col("lane_speedrelative")
    vehicle_seconds = col("lane_sampledseconds").cast("double")
    weight = when(speed.isNotNull() & (vehicle_seconds > 0), vehicle_seconds)
    edge_window = Window.partitionBy("edge_id").orderBy("interval_begin")
    return (
        lane_stats.filter(all_not_null("edge_id", "interval_begin"))
        .groupBy("edge_id", "interval_begin")
        .agg(
            count_distinct("lane_id").alias("lane_count"),
            _to_hourly_rate(F.sum("lane_entered"), period_seconds).alias("hourly_flow"),
            F.sum("lane_timeloss").alias("time_loss"),
            try_divide(F.sum(weight * speed), F.sum(weight)).alias("relative_speed"),
        )
        .withColumn("previous_speed", lag("relative_speed").over(edge_window))
    )


def compare_with_samples(lane_stats: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare reported measurements per lane and interval with the count and mean speed of the matching samples."""
    join_keys = ["lane_id", "interval_begin", "interval_end"]
    reported_stats = materialize(
        lane_stats.filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(
            avg("lane_sampledseconds").alias("reported_seconds"),
            avg("lane_speed").alias("reported_speed"),
        )
    )
    sample_stats = (
        join_intervals(
            samples,
            reported_stats.select(*join_keys),
            "lane_id",
            "timestep_time",
            "interval_begin",
            "interval_end",
        )
        .groupBy(*join_keys)
        .agg(
            count("*").alias("sample_count"),
            avg("vehicle_speed").alias("sampled_speed"),
        )
    )
    joined = reported_stats.join(sample_stats, join_keys, "left").fillna(
        0, "sample_count"
    )
    return joined.withColumn("coverage", try_divide("sample_count", "reported_seconds"))


def find_slow_samples(
    samples: DataFrame,
    lane_stats: DataFrame,
    *extra_join_keys: str,
    speed_ratio: float = 0.5,
) -> DataFrame:
    """Join moving-vehicle samples to measurements by lane and time, keeping speeds below `speed_ratio * lane_speed`."""
    speed = col("vehicle_speed")
    join_keys = ["lane_id", *extra_join_keys]
    moving_samples = samples.filter(is_vehicle() & (speed > 0)).select(
        *join_keys, "vehicle_id", "timestep_time", speed
    )
    measurements = lane_stats.select(
        *join_keys, "interval_begin", "interval_end", "lane_speed"
    ).filter("lane_speed > 0")
    pairs = join_intervals(
        moving_samples,
        measurements,
        join_keys,
        "timestep_time",
        "interval_begin",
        "interval_end",
    )
    return pairs.filter(speed < col("lane_speed") * speed_ratio).drop("interval_end")
