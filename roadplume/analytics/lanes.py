"""Per-lane emissions, traffic metrics and geometry derived from vehicle samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    percentile_approx,
    row_number,
    size,
    struct,
)

from roadplume.analytics.samples import IDENTITY_COLUMNS, project_sample_points
from roadplume.functions import readings
from roadplume.functions.frame import CITY_FRAME, DEGREES, Frame
from roadplume.functions.geometry import bounds, collect_line, line_contains, ring_area
from roadplume.functions.readings import all_not_null
from roadplume.functions.segments import Segment, axis_distance
from roadplume.functions.wkt import line_wkt, polygon_wkt
from roadplume.operators.copies import measure_deduplicated
from roadplume.operators.proximity import sum_near_segments
from roadplume.operators.ranking import with_rank
from roadplume.runtime import materialize_lookup_table, materialize

ZONE_RADIUS = 175.0
# Sort key for samples along a lane. Ensures both coordinates of an endpoint come from the same sample.
_POSITION_COLUMNS = ("vehicle_pos", "vehicle_x", "vehicle_y")


def emission_sort_order() -> list[Column]:
    return [desc("total_emission"), asc_nulls_last("lane_id")]


def aggregate_pollutants_by_lane(samples: DataFrame) -> DataFrame:
    """Sum each of the five pollutants per lane. Samples with a null `lane_id` form one group."""
    return samples.groupBy("lane_id").agg(*readings.pollutant_aggregates())


def filter_polluting_lanes(totals: DataFrame) -> DataFrame:
    """Keep rows where every pollutant total is positive and add their sum as `total_emission`."""
    return totals.filter(readings.emits_all_pollutants()).select(
        "*", readings.total_emission()
    )


def get_most_polluted_lanes(samples: DataFrame, top_n: int = 1) -> DataFrame:
    """Return the top lanes by `total_emission` among those that have a `lane_id` and emit all five pollutants."""
    lanes = filter_polluting_lanes(
        aggregate_pollutants_by_lane(samples.filter(all_not_null("lane_id")))
    )
    return (
        lanes.select("lane_id", "total_emission")
        .orderBy(emission_sort_order())
        .limit(top_n)
    )


def rank_by_emission(samples: DataFrame) -> DataFrame:
    """Return the pollutant totals and `emission_rank` of every lane that emits all five pollutants."""
    return with_rank(
        filter_polluting_lanes(aggregate_pollutants_by_lane(samples)),
        emission_sort_order(),
        "emission_rank",
    )


def get_top_lanes_per_hour(hourly_totals: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` lanes by `total_emission` for each hour. Each task shuffles only its local top rows."""
    rank = row_number().over(
        Window.partitionBy("hour_no").orderBy(emission_sort_order())
    )
    return hourly_totals.withColumn("emission_rank", rank).filter(
        col("emission_rank") <= top_n
    )


def find_hourly_hotspots(samples: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each hour's most polluted lanes with their share of its emissions and their previous-hour rank.

    To avoid ranking every lane, the previous rank is computed by counting the lanes that sort at or before the lane.
    """
    valid_samples = samples.filter(all_not_null("timestep_time", "lane_id"))
    totals = filter_polluting_lanes(
        valid_samples.groupBy(readings.hour_no(), "lane_id").agg(
            *readings.pollutant_aggregates()
        )
    )
    totals = materialize(totals.select("hour_no", "lane_id", "total_emission"))
    top_lanes = materialize_lookup_table(get_top_lanes_per_hour(totals, top_n))
    hourly_emissions = totals.groupBy("hour_no").agg(
        F.sum("total_emission").alias("hour_emission")
    )

    sort_key = struct((-col("total_emission")).alias("lead"), "lane_id").alias(
        "standing"
    )
    previous_hour = totals.select(
        (col("hour_no") + 1).alias("hour_no"), "lane_id", sort_key
    )
    previous_ranks = (
        previous_hour.select("hour_no", col("standing").alias("rival"))
        .join(
            materialize_lookup_table(
                previous_hour.join(top_lanes, ["hour_no", "lane_id"], "left_semi")
            ),
            "hour_no",
        )
        .groupBy("hour_no", "lane_id")
        .agg(count_if(col("rival") <= col("standing")).alias("previous_rank"))
    )
    share = (col("total_emission") / col("hour_emission")).alias("emission_share")
    report = top_lanes.join(hourly_emissions, "hour_no").join(
        previous_ranks, ["hour_no", "lane_id"], "left"
    )
    return report.select(
        "hour_no", "emission_rank", "lane_id", "total_emission", share, "previous_rank"
    )


def union_stats_and_samples(lane_stats: DataFrame, samples: DataFrame) -> DataFrame:
    """Union both tables by column name. They share `lane_id`; missing columns are filled with nulls."""
    return lane_stats.unionByName(samples, allowMissingColumns=True)


def vehicle_count_sort_order() -> list[Column]:
    return [desc("vehicle_count"), asc_nulls_last("lane_id")]


def count_vehicles_by_lane(lane_stats: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the exact distinct vehicle count for every lane in either table."""
    return (
        union_stats_and_samples(lane_stats, samples)
        .groupBy("lane_id")
        .agg(count_distinct("vehicle_id").alias("vehicle_count"))
    )


def rank_by_vehicle_count(lane_stats: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the `vehicle_count` and `vehicle_rank` of every lane in either table."""
    return with_rank(
        count_vehicles_by_lane(lane_stats, samples),
        vehicle_count_sort_order(),
        "vehicle_rank",
    )


def compute_speed_quantiles(samples: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p15, p50 and p85 speed per lane using bounded-size sketches, with a rank error of at most 1/accuracy."""
    probabilities = {"speed_p15": 0.15, "speed_p50": 0.5, "speed_p85": 0.85}
    quantiles = percentile_approx(
        "vehicle_speed", list(probabilities.values()), accuracy
    )
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(probabilities)
    )
    valid_samples = samples.filter(
        all_not_null("lane_id") & (col("vehicle_speed") >= 0)
    )
    return valid_samples.groupBy("lane_id").agg(
        count("*").alias("sample_count"), *quantile_columns
    )


def extent_aggregates() -> list[Column]:
    """Return aggregate expressions for the minimum and maximum position along a lane."""
    return [
        F.min("vehicle_pos").alias("start_pos_lane"),
        F.max("vehicle_pos").alias("end_pos_lane"),
    ]


def compute_extents(samples: DataFrame) -> DataFrame:
    """Compute the minimum and maximum observed position along each lane."""
    return samples.groupBy("lane_id").agg(*extent_aggregates())


def get_endpoint_samples(samples: DataFrame, endpoint: str) -> DataFrame:
    """Return all samples located exactly at their lane's minimum ("start") or maximum ("end") position."""
    endpoint_positions = compute_extents(samples).select(
        "lane_id", col(f"{endpoint}_pos_lane").alias("vehicle_pos")
    )
    return samples.join(
        materialize_lookup_table(endpoint_positions),
        ["lane_id", "vehicle_pos"],
        "left_semi",
    )


def get_endpoints(samples: DataFrame) -> DataFrame:
    """Return the position and coordinates of the first and last sample along each lane."""
    position_key = struct(*_POSITION_COLUMNS)
    endpoints = {"start": F.min(position_key), "end": F.max(position_key)}
    positions = (
        point["vehicle_pos"].alias(f"{name}_pos_lane")
        for name, point in endpoints.items()
    )
    coordinates = (
        point[f"vehicle_{axis}"].alias(f"{name}_{axis}")
        for name, point in endpoints.items()
        for axis in "xy"
    )
    return (
        samples.filter(all_not_null("lane_id", *_POSITION_COLUMNS))
        .groupBy("lane_id")
        .agg(*positions, *coordinates)
    )


def chord(frame: Frame) -> Segment:
    """Return the straight start-to-end segment of a `get_endpoints` row, projected into `frame`."""
    return Segment(
        *frame.project(col("start_x"), col("start_y")),
        *frame.project(col("end_x"), col("end_y")),
    )


def chord_line() -> Column:
    """Return the chord of a `get_endpoints` row as a line in degrees."""
    return array(array("start_x", "start_y"), array("end_x", "end_y"))


def chords(samples: DataFrame, frame: Frame = CITY_FRAME) -> DataFrame:
    """Return each lane's endpoints with the length and WKT of the line between them."""
    return get_endpoints(samples).withColumns(
        {"chord_m": chord(frame).length(), "line_wkt": line_wkt(chord_line())}
    )


def build_centre_lines(samples: DataFrame, bin_size: float = 10.0) -> DataFrame:
    """Build each lane's centre line from its endpoints and the mean position of each `bin_size`-metre bin in between.

    Unlike the chord, it follows curves. It has at least two points, and the count does not grow with traffic volume.
    """
    bin_index = floor(col("vehicle_pos").cast("double") / bin_size).alias("stretch")
    position_key = struct(*_POSITION_COLUMNS)
    centroids = collect_line(col("stretch"), col("point"))
    start, end = (
        array(array(point["vehicle_x"], point["vehicle_y"]))
        for point in (F.min("first"), F.max("last"))
    )
    return (
        samples.filter(all_not_null("lane_id", *_POSITION_COLUMNS))
        .groupBy("lane_id", bin_index)
        .agg(
            array(avg("vehicle_x"), avg("vehicle_y")).alias("point"),
            F.min(position_key).alias("first"),
            F.max(position_key).alias("last"),
        )
        .groupBy("lane_id")
        .agg(
            concat(
                start, F.slice(centroids, 2, greatest(size(centroids) - 2, lit(0))), end
            ).alias("coordinates")
        )
    )


def build_chord_segments(samples: DataFrame, frame: Frame = CITY_FRAME) -> DataFrame:
    """Return each lane's chord as a packed `segment` column, projected into `frame`."""
    return get_endpoints(samples).select(
        "lane_id", chord(frame).pack().alias("segment")
    )


def compute_chord_offsets(samples: DataFrame, frame: Frame = CITY_FRAME) -> DataFrame:
    """Compute the mean and maximum distance from each lane's samples to its chord."""
    axes = build_chord_segments(samples, frame).select(
        "lane_id", Segment.unpack().axis().alias("axis")
    )
    offset = axis_distance(col("axis"), *frame.project(*readings.position()))
    # Group by a materialized copy of the join key so the join can still split skewed lanes across partitions.
    return (
        samples.join(
            materialize_lookup_table(axes.withColumn("own_lane", col("lane_id"))),
            "lane_id",
        )
        .groupBy(col("own_lane").alias("lane_id"))
        .agg(avg(offset).alias("mean_offset_m"), F.max(offset).alias("max_offset_m"))
    )


def find_samples_on_chord(samples: DataFrame) -> DataFrame:
    """Return samples on their lane's chord. `is_interior` is false at the endpoints of a chord of non-zero length."""
    line, lon_lat = chord_line(), readings.position()
    chord_samples = samples.join(
        materialize_lookup_table(get_endpoints(samples)), "lane_id"
    ).filter(chord(DEGREES).holds(*lon_lat))
    return chord_samples.select(
        "lane_id", *IDENTITY_COLUMNS, line_contains(line, *lon_lat).alias("is_interior")
    )


def build_buffer_rings(
    samples: DataFrame, radius: float = ZONE_RADIUS, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Build the buffer `ring` around each lane's chord in `frame` coordinates."""
    return build_chord_segments(samples, frame).select(
        "lane_id", Segment.unpack().buffer_ring(radius).alias("ring")
    )


def build_buffer_zones(
    samples: DataFrame, radius: float = ZONE_RADIUS, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Build the buffer polygon around each lane's chord, with its area and bounding box."""
    ring = col("ring")
    return build_buffer_rings(samples, radius, frame).select(
        "lane_id",
        size(ring).alias("ring_points"),
        ring_area(ring).alias("zone_area"),
        *(
            bound.alias(name)
            for bound, name in zip(bounds(ring), ("min_x", "min_y", "max_x", "max_y"))
        ),
        polygon_wkt(array(ring)).alias("zone_wkt"),
    )


def aggregate_zone_traffic(
    samples: DataFrame, radius: float = ZONE_RADIUS, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Aggregate the sample count, vehicle count and emissions strictly within `radius` of each lane's chord."""
    metrics = {"sample_count": lit(1), "nearby_emission": readings.emission()}
    points = project_sample_points(
        samples.filter(readings.is_vehicle()).withColumns(metrics),
        frame,
        "vehicle_id",
        *metrics,
    )

    def aggregate_traffic(segments: DataFrame) -> DataFrame:
        per_vehicle = sum_near_segments(
            points, segments, "lane_id", radius, "vehicle_id", list(metrics)
        )
        return per_vehicle.groupBy("lane_id").agg(
            F.sum("sample_count").alias("sample_count"),
            count("*").alias("vehicle_count"),
            F.sum("nearby_emission").alias("nearby_emission"),
        )

    return measure_deduplicated(
        build_chord_segments(samples, frame), "lane_id", "segment", aggregate_traffic
    ).fillna(0)
