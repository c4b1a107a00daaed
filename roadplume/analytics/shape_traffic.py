"""Traffic metrics for user-defined shapes: zones, counting lines and monitoring points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from roadplume.analytics.samples import project_sample_points
from roadplume.analytics.shapes import edges, parse_shapes, parse_zones
from roadplume.analytics.tracks import moves
from roadplume.functions.frame import CITY_FRAME, DEGREES, Frame
from roadplume.functions.readings import emission, hour_no, is_vehicle, all_not_null
from roadplume.functions.segments import Segment
from roadplume.operators.containment import AreaIndex
from roadplume.operators.copies import measure_deduplicated
from roadplume.operators.overlay import join_intersecting_segments
from roadplume.operators.proximity import join_near_segments


def in_zones(
    samples: DataFrame, parsed_zones: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Join each sample to every zone that covers it, keeping `extra_columns` and adding an `on_border` flag."""
    return (
        AreaIndex(edges(parsed_zones), ["shape_id"])
        .join(project_sample_points(samples, DEGREES, *extra_columns))
        .drop("x", "y")
    )


def aggregate_by_zone(samples: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return each zone's interior and border sample counts, and its interior vehicle count and total emissions."""
    is_inside = ~col("on_border")

    def compute_totals(parsed_zones: DataFrame) -> DataFrame:
        zone_samples = in_zones(
            samples, parsed_zones, "vehicle_id", emission().alias("emission")
        )
        return zone_samples.groupBy("shape_id").agg(
            count_if(is_inside).alias("inside_samples"),
            count_if("on_border").alias("border_samples"),
            count_distinct(when(is_inside & is_vehicle(), col("vehicle_id"))).alias(
                "vehicle_count"
            ),
            F.sum(when(is_inside, col("emission"))).alias("total_emission"),
        )

    return measure_deduplicated(
        parse_zones(shapes), "shape_id", "parts", compute_totals
    ).fillna(0)


def count_line_crossings(samples: DataFrame, shapes: DataFrame) -> DataFrame:
    """Count the leftward and rightward crossings of each counting line, and the distinct vehicles that cross it."""
    move = Segment.unpack()
    line = Segment.unpack("other")
    starts_left = line.side(move.ax, move.ay) > 0
    ends_left = line.side(move.bx, move.by) > 0

    def count_crossings(counting_lines: DataFrame) -> DataFrame:
        crossings = join_intersecting_segments(
            moves(samples), edges(counting_lines)
        ).filter(starts_left != ends_left)
        return crossings.groupBy("shape_id").agg(
            count_if(ends_left).alias("to_left"),
            count_if(starts_left).alias("to_right"),
            count_distinct("vehicle_id").alias("vehicle_count"),
        )

    return measure_deduplicated(
        parse_shapes(shapes, ("LINESTRING",)), "shape_id", "parts", count_crossings
    ).fillna(0)


def compute_monitor_exposure(
    samples: DataFrame,
    shapes: DataFrame,
    radius: float = 175.0,
    frame: Frame = CITY_FRAME,
) -> DataFrame:
    """Compute hourly NOx and particulate exposure per monitor, weighted linearly from 1 at the monitor to 0 at `radius`."""
    points = project_sample_points(
        samples.filter(all_not_null("timestep_time")),
        frame,
        hour_no(),
        "vehicle_nox",
        "vehicle_pmx",
    )
    weight = 1 - col("distance") / radius
    exposures = [
        F.sum(col(f"vehicle_{name}") * weight).alias(f"{name}_exposure")
        for name in ("nox", "pmx")
    ]

    def aggregate_by_hour(monitors: DataFrame) -> DataFrame:
        nearby_samples = join_near_segments(points, monitors, "shape_id", radius)
        return nearby_samples.groupBy("shape_id", "hour_no").agg(
            count("*").alias("sample_count"), *exposures
        )

    location = frame.project_line(col("parts")[0][0])[0]
    monitor_points = parse_shapes(shapes, ("POINT",)).withColumn(
        "segment", Segment.between(location, location).pack()
    )
    return measure_deduplicated(
        monitor_points, "shape_id", "segment", aggregate_by_hour
    ).filter(all_not_null("sample_count"))
