"""Shared predicates, metrics and aggregates for vehicle samples."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, floor, lit

POLLUTANTS = ("co", "co2", "hc", "nox", "pmx")
POLLUTANT_COLUMNS = tuple(f"vehicle_{name}" for name in POLLUTANTS)
POLLUTANT_TOTALS = tuple(f"total_{name}" for name in POLLUTANTS)
DRIVING_COLUMNS = (
    "vehicle_fuel",
    "vehicle_speed",
    "vehicle_electricity",
    "vehicle_waiting",
)

SECONDS_PER_HOUR = 3600
# Speed in m/s below which a vehicle is considered stationary.
STANDING_SPEED = 0.1


def all_not_null(*column_names: str) -> Column:
    """Check whether all of the named columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in column_names))


def position() -> tuple[Column, Column]:
    """Return a sample's longitude and latitude columns."""
    return col("vehicle_x"), col("vehicle_y")


def has_position() -> Column:
    return all_not_null("vehicle_x", "vehicle_y")


def is_vehicle(min_vehicle_id: int = 1) -> Column:
    """Check whether a sample belongs to a real vehicle. Ids below `min_vehicle_id` are placeholders."""
    return col("vehicle_id") >= min_vehicle_id


def period_index(period_seconds: float) -> Column:
    """Return the index of the fixed-length time bucket that contains a sample."""
    return floor(col("timestep_time").cast("double") / period_seconds)


def hour_no() -> Column:
    return period_index(SECONDS_PER_HOUR).alias("hour_no")


def emission() -> Column:
    """Sum a sample's five pollutant readings, treating nulls as 0."""
    readings = (
        coalesce(col(name).cast("double"), lit(0.0)) for name in POLLUTANT_COLUMNS
    )
    return reduce(operator.add, readings)


def pollutant_aggregates() -> list[Column]:
    """Return one sum aggregate per pollutant, `total_co` through `total_pmx`."""
    return [
        F.sum(column).alias(name)
        for column, name in zip(POLLUTANT_COLUMNS, POLLUTANT_TOTALS)
    ]


def emits_all_pollutants() -> Column:
    """Check whether all five of a group's pollutant totals are positive."""
    return reduce(operator.and_, (col(name) > 0 for name in POLLUTANT_TOTALS))


def total_emission() -> Column:
    """Return the unweighted sum of a group's five pollutant totals."""
    return reduce(operator.add, map(col, POLLUTANT_TOTALS)).alias("total_emission")


def traffic_count_aggregates() -> list[Column]:
    """Return aggregates for `sample_count` and the exact distinct `vehicle_count`."""
    return [
        count("*").alias("sample_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
    ]


def driving_aggregates() -> list[Column]:
    """Return aggregates for total fuel, mean speed, mean electricity and maximum waiting time."""
    return [
        F.sum("vehicle_fuel").alias("sum_vehicle_fuel"),
        avg("vehicle_speed").alias("avg_vehicle_speed"),
        avg("vehicle_electricity").alias("avg_vehicle_electricity"),
        F.max("vehicle_waiting").alias("max_vehicle_waiting"),
    ]
