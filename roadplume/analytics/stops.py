"""Detection and spatial clustering of vehicle stops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit, struct

from roadplume.analytics.tracks import LINK_GAP
from roadplume.functions.frame import CITY_FRAME, Frame
from roadplume.functions.readings import (
    STANDING_SPEED,
    has_position,
    is_vehicle,
    position,
    all_not_null,
)
from roadplume.operators.density import with_density_cluster
from roadplume.operators.sequences import state_runs


def _has_valid_speed() -> Column:
    return is_vehicle() & (col("vehicle_speed") >= 0)


def _nulls_last(name: str) -> tuple[Column, Column]:
    return col(name).isNull().alias(f"no_{name}"), col(name)


def find_stop_episodes(
    samples: DataFrame, min_seconds: float = 3.0, max_gap: float = LINK_GAP
) -> DataFrame:
    """Find continuous stops lasting at least `min_seconds`, with the fuel consumed during each."""
    time = col("timestep_time")
    slowest_sample = F.min(
        struct("vehicle_speed", *_nulls_last("vehicle_fuel"), *_nulls_last("lane_id"))
    )
    states = (
        samples.filter(_has_valid_speed() & all_not_null("timestep_time"))
        .groupBy("vehicle_id", time)
        .agg(
            (slowest_sample["vehicle_speed"] < STANDING_SPEED).alias("stands"),
            *(slowest_sample[name].alias(name) for name in ("vehicle_fuel", "lane_id")),
        )
    )
    aggregates = {
        "first": (F.min, struct(time, "lane_id")),
        "sample_count": (F.sum, lit(1)),
        "idle_fuel": (F.sum, col("vehicle_fuel")),
    }
    runs = state_runs(
        states, "vehicle_id", "timestep_time", "stands", max_gap, aggregates
    )
    episodes = runs.filter(
        col("stands")
        & (col("end_time").cast("double") - col("start_time") >= min_seconds)
    )
    return episodes.select(
        "vehicle_id",
        "start_time",
        "end_time",
        "first.lane_id",
        "sample_count",
        "idle_fuel",
    )


def cluster_stops(
    samples: DataFrame,
    radius: float = 20.0,
    min_vehicles: int = 4,
    frame: Frame = CITY_FRAME,
) -> DataFrame:
    """Bin stopped vehicles into one-metre cells and cluster the cells by density to find where queues form."""
    x, y = frame.project(*position())
    stop_cells = (
        samples.filter(
            _has_valid_speed()
            & (col("vehicle_speed") < STANDING_SPEED)
            & has_position()
        )
        .groupBy(floor(x).alias("x"), floor(y).alias("y"))
        .agg(count_distinct("vehicle_id").alias("weight"))
    )
    clustered = with_density_cluster(stop_cells, radius, min_vehicles).select(
        "x", "y", "weight", "is_core", "cluster.*"
    )
    return clustered.toDF(
        "spot_x", "spot_y", "vehicle_count", "is_core", "cluster_x", "cluster_y"
    )
