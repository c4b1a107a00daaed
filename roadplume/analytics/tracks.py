"""Vehicle tracks and trips.

A track is a vehicle's positions in time order, deduplicated by timestamp. If samples conflict, the minimum (x, y) is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    flatten,
    get,
    inline,
    size,
    sort_array,
    struct,
    transform,
)

from roadplume.functions.arrays import bind
from roadplume.functions.frame import CITY_FRAME, Frame
from roadplume.functions.geometry import line_length
from roadplume.functions.hexgrid import HexGrid
from roadplume.functions.readings import is_vehicle, position, all_not_null
from roadplume.functions.segments import Segment
from roadplume.operators.sequences import (
    merge_spans,
    sessions,
    time_spans,
    with_neighbours,
)
from roadplume.operators.simplify import simplification_mask

# A gap longer than this many seconds starts a new trip.
TRIP_GAP = 60.0
# Maximum gap in seconds between consecutive samples that counts as continuous driving.
LINK_GAP = 5.0

TRIP_KEYS = ["vehicle_id", "trip_no"]
DISTRICT_GRID = HexGrid(edge=532.0)


def filter_trackable_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a valid vehicle id and a non-null timestamp and position."""
    return samples.filter(
        is_vehicle() & all_not_null("timestep_time", "vehicle_x", "vehicle_y")
    )


def get_track_points(samples: DataFrame) -> DataFrame:
    """Return one position per vehicle and timestamp."""
    keys = ["vehicle_id", "timestep_time"]
    return (
        filter_trackable_samples(samples)
        .groupBy(*keys)
        .agg(F.min(struct(*position())).alias("spot"))
        .select(*keys, "spot.*")
    )


def moves(samples: DataFrame, max_gap: float = LINK_GAP) -> DataFrame:
    """Return the `segment`, in degrees, between consecutive track points at most `max_gap` seconds apart."""
    points = with_neighbours(
        get_track_points(samples), "vehicle_id", "timestep_time", max_gap
    )
    move = Segment(col("previous.vehicle_x"), col("previous.vehicle_y"), *position())
    return points.filter(all_not_null("previous")).select(
        "vehicle_id", "timestep_time", move.pack().alias("segment")
    )


def sessionize_trips(
    df: DataFrame, *fields: Column | str, max_gap: float = TRIP_GAP
) -> DataFrame:
    """Return one row per trip with a 1-based `trip_no`, start and end times, and `points` (structs of time and `fields`).

    Points are deduplicated by timestamp, keeping the minimum. Each task first pre-aggregates its rows into
    deduplicated spans of about a minute, so the per-vehicle merge receives one span per minute regardless of how
    many rows the vehicle has.
    """

    def deduplicate_by_time(points: Column) -> Column:
        def is_first(point: Column, index: Column) -> Column:
            return ~get(points, index - 1)["timestep_time"].eqNullSafe(
                point["timestep_time"]
            )

        return F.filter(points, is_first)

    def collect_points(point: Column) -> Column:
        return bind(sort_array(collect_set(point)), deduplicate_by_time)

    def merge_points(points: Column) -> Column:
        return flatten(sort_array(collect_list(points)))

    point = struct("timestep_time", *fields)
    spans = time_spans(
        df,
        ["vehicle_id"],
        "timestep_time",
        max_gap,
        {"points": (collect_points, point)},
    )
    return merge_spans(
        spans,
        ["vehicle_id"],
        max_gap,
        {"points": (merge_points, point)},
        number="trip_no",
    )


def build_trips(
    samples: DataFrame, max_gap: float = TRIP_GAP, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Return one row per trip with its start and end times, point count, length and coordinates."""
    line = col("points.spot")
    return sessionize_trips(
        filter_trackable_samples(samples),
        array(*position()).alias("spot"),
        max_gap=max_gap,
    ).select(
        *TRIP_KEYS,
        "start_time",
        "end_time",
        size("points").cast("bigint").alias("point_count"),
        line_length(line, frame).alias("length_m"),
        line.alias("coordinates"),
    )


def simplified(
    samples: DataFrame, tolerance: float = 5.0, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Simplify each trip's line to within `tolerance` and return the remaining track points."""

    def project_axis(index: int) -> Column:
        return transform(
            "points",
            lambda point: frame.project(point["vehicle_x"], point["vehicle_y"])[index],
        )

    return (
        sessionize_trips(filter_trackable_samples(samples), *position())
        .withColumn(
            "keep", simplification_mask(project_axis(0), project_axis(1), tolerance)
        )
        .select(
            *TRIP_KEYS, inline(F.filter("points", lambda _, index: col("keep")[index]))
        )
        .select("vehicle_id", "timestep_time", "trip_no", *position())
    )


def build_origin_destination_matrix(
    samples: DataFrame, grid: HexGrid = DISTRICT_GRID, max_gap: float = TRIP_GAP
) -> DataFrame:
    """Return trip count, vehicle count and mean duration per origin-destination cell pair, excluding single-point trips."""
    time = col("timestep_time")
    endpoint_aggregates = {
        "origin": (F.min, struct(time.alias("order"), *position())),
        "destination": (F.min, struct((-time).alias("order"), *position())),
    }
    cell_columns = [
        coordinate.alias(f"{end}_{axis}")
        for end in endpoint_aggregates
        for axis, coordinate in zip(
            "qr", grid.cell(col(f"{end}.vehicle_x"), col(f"{end}.vehicle_y"))
        )
    ]
    duration_seconds = col("end_time").cast("double") - col("start_time")
    return (
        sessions(
            filter_trackable_samples(samples),
            ["vehicle_id"],
            "timestep_time",
            max_gap,
            endpoint_aggregates,
        )
        .filter(duration_seconds > 0)
        .groupBy(*cell_columns)
        .agg(
            count("*").alias("trip_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            avg(duration_seconds).alias("mean_seconds"),
        )
    )
