"""Traffic analytics across all bridges, using grid-based or exact-distance spatial joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    try_divide,
)

from roadplume.analytics.bridges import BRIDGE_RADIUS, segments, get_buffer_cells
from roadplume.analytics.cells import in_cells, assign_grid_cells
from roadplume.analytics.samples import project_sample_points
from roadplume.functions import readings
from roadplume.functions.frame import CITY_FRAME, Frame
from roadplume.functions.hexgrid import CITY_GRID, HexGrid
from roadplume.functions.readings import (
    has_position,
    is_vehicle,
    position,
    all_not_null,
)
from roadplume.operators.copies import measure_deduplicated
from roadplume.operators.lookup import Lookup
from roadplume.operators.nearest import join_nearest_line
from roadplume.operators.proximity import join_near_lines
from roadplume.operators.sequences import sessions


def join_bridges_by_cell(
    samples: DataFrame,
    bridges: DataFrame,
    radius: float = BRIDGE_RADIUS,
    grid: HexGrid = CITY_GRID,
) -> DataFrame:
    """Join each sample to every bridge whose buffer cells include the sample's cell.

    Exact distances are not checked; `evaluate_grid_accuracy` measures the resulting error.
    """
    return Lookup(get_buffer_cells(bridges, radius, grid), ["q", "r"]).join(
        in_cells(samples, grid)
    )


def grid_pair_count(
    samples: DataFrame,
    bridges: DataFrame,
    radius: float = BRIDGE_RADIUS,
    grid: HexGrid = CITY_GRID,
) -> DataFrame:
    """Return one row with the row count of `join_bridges_by_cell`, using per-cell counts to avoid generating pairs."""
    bridge_counts = (
        get_buffer_cells(bridges, radius, grid)
        .groupBy("q", "r")
        .agg(count("*").alias("bridges"))
    )
    sample_counts = (
        in_cells(samples, grid).groupBy("q", "r").agg(count("*").alias("samples"))
    )
    matches = bridge_counts.hint("merge").join(sample_counts, ["q", "r"])
    return matches.agg(
        coalesce(F.sum(col("samples") * col("bridges")), lit(0)).alias("pair_count")
    )


def grid_traffic(
    samples: DataFrame,
    bridges: DataFrame,
    radius: float = BRIDGE_RADIUS,
    grid: HexGrid = CITY_GRID,
) -> DataFrame:
    """Count samples and distinct vehicles per bridge in `join_bridges_by_cell`, pre-aggregating by cell and vehicle."""
    sample_counts = in_cells(samples, grid).groupBy("q", "r", "vehicle_id").count()
    aggs = F.sum("count").alias("sample_count"), count_distinct("vehicle_id").alias(
        "vehicle_count"
    )

    def aggregate_traffic(lines: DataFrame) -> DataFrame:
        return (
            Lookup(get_buffer_cells(lines, radius, grid), ["q", "r"])
            .join(sample_counts)
            .groupBy("bridge_id")
            .agg(*aggs)
        )

    return measure_deduplicated(
        bridges, "bridge_id", "coordinates", aggregate_traffic
    ).filter(all_not_null("sample_count"))


def join_bridges_within_radius(
    samples: DataFrame, bridges: DataFrame, radius: float, frame: Frame, *columns: str
) -> DataFrame:
    """Join the selected `columns` of each sample to the ID of every bridge whose line is closer than `radius`."""
    return join_near_lines(
        project_sample_points(samples, frame, *columns),
        segments(bridges, frame),
        "bridge_id",
        radius,
    )


def compute_exact_traffic(
    samples: DataFrame,
    bridges: DataFrame,
    radius: float = BRIDGE_RADIUS,
    frame: Frame = CITY_FRAME,
) -> DataFrame:
    """Aggregate traffic, fuel, speed, electricity and waiting time near each bridge, using exact distances."""
    vehicle_samples = samples.filter(is_vehicle())

    def aggregate_traffic(lines: DataFrame) -> DataFrame:
        nearby_samples = join_bridges_within_radius(
            vehicle_samples,
            lines,
            radius,
            frame,
            "vehicle_id",
            *readings.DRIVING_COLUMNS
        )
        return nearby_samples.groupBy("bridge_id").agg(
            *readings.traffic_count_aggregates(), *readings.driving_aggregates()
        )

    return measure_deduplicated(
        bridges, "bridge_id", "coordinates", aggregate_traffic
    ).fillna(0, ["sample_count", "vehicle_count"])


def passages(
    samples: DataFrame,
    bridges: DataFrame,
    radius: float = BRIDGE_RADIUS,
    max_gap: float = 10.0,
    frame: Frame = CITY_FRAME,
) -> DataFrame:
    """Sessionize each vehicle's samples near each bridge; a gap of more than `max_gap` seconds ends a session."""
    valid_samples = samples.filter(is_vehicle() & all_not_null("timestep_time"))
    columns = (
        "vehicle_id",
        "timestep_time",
        "vehicle_fuel",
        "vehicle_speed",
        "vehicle_waiting",
    )
    aggs = {
        "sample_count": (F.sum, lit(1)),
        "sum_vehicle_fuel": (F.sum, col("vehicle_fuel")),
        "speed_sum": (F.sum, col("vehicle_speed")),
        "speed_count": (F.sum, all_not_null("vehicle_speed").cast("int")),
        "max_vehicle_waiting": (F.max, col("vehicle_waiting")),
    }
    nearby_samples = join_bridges_within_radius(
        valid_samples, bridges, radius, frame, *columns
    )
    return sessions(
        nearby_samples, ["bridge_id", "vehicle_id"], "timestep_time", max_gap, aggs
    ).select(
        "bridge_id",
        "vehicle_id",
        col("start_time").alias("enter_time"),
        col("end_time").alias("leave_time"),
        "sample_count",
        "sum_vehicle_fuel",
        try_divide("speed_sum", "speed_count").alias("avg_vehicle_speed"),
        "max_vehicle_waiting",
    )


def evaluate_grid_accuracy(
    samples: DataFrame,
    bridges: DataFrame,
    edge_lengths: Sequence[int] = (29, 76, 201),
    radius: float = BRIDGE_RADIUS,
    frame: Frame = CITY_FRAME,
) -> DataFrame:
    """Count the grid join's true positive, false negative and false positive sample-bridge pairs per cell size."""
    cell_keys = ["edge_m", "q", "r"]
    nearby_samples = join_bridges_within_radius(
        samples, bridges, radius, frame, "vehicle_x", "vehicle_y"
    )
    true_pairs = (
        assign_grid_cells(nearby_samples, edge_lengths, frame)
        .groupBy(*cell_keys, "bridge_id")
        .agg(count("*").alias("near"))
    )
    buffer_cell_dfs = (
        get_buffer_cells(bridges, radius, HexGrid(edge_m, frame)).withColumn(
            "edge_m", lit(edge_m)
        )
        for edge_m in edge_lengths
    )
    sample_counts = (
        assign_grid_cells(samples, edge_lengths, frame)
        .groupBy(*cell_keys)
        .agg(count("*").alias("matched"))
    )
    matched_pairs = (
        reduce(DataFrame.unionByName, buffer_cell_dfs)
        .hint("merge")
        .join(sample_counts, cell_keys)
    )
    # Add a placeholder row per cell size so that sizes with no pairs still appear in the report.
    cell_sizes = samples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(edge_lengths))).alias("edge_m")
    )
    true_positives = F.sum(least("near", "matched"))
    return (
        true_pairs.join(matched_pairs, [*cell_keys, "bridge_id"], "full")
        .unionByName(cell_sizes, allowMissingColumns=True)
        .fillna(0, ["near", "matched"])
        .groupBy("edge_m")
        .agg(
            true_positives.alias("found_pairs"),
            (F.sum("near") - true_positives).alias("missed_pairs"),
            (F.sum("matched") - true_positives).alias("false_pairs"),
        )
    )


def find_nearest_bridge(
    samples: DataFrame, bridges: DataFrame, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Return the sample count, nearest bridge and distance to that bridge for each distinct sample position."""
    positions = (
        samples.filter(has_position())
        .groupBy(*position())
        .agg(count("*").alias("sample_count"))
    )
    points = positions.withColumns(dict(zip("xy", frame.project(*position()))))
    nearest = join_nearest_line(points, segments(bridges, frame), "bridge_id")
    return nearest.select(
        *positions.columns, "bridge_id", col("distance").alias("distance_m")
    )
