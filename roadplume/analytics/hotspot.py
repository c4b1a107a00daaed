"""Find the most polluted lane and analyse traffic in its buffer zone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, desc, lit, when

from roadplume.analytics import lanes
from roadplume.analytics.lane_stats import METRICS, summarize_traffic, with_metrics
from roadplume.analytics.samples import IDENTITY_COLUMNS, project_sample_points
from roadplume.functions.fixed_line import FixedLine
from roadplume.functions.frame import CITY_FRAME, Frame
from roadplume.functions.geometry import ring_area
from roadplume.functions.readings import has_position, is_vehicle, position
from roadplume.functions.segments import Segment, buffer_reach
from roadplume.functions.wkt import polygon_wkt
from roadplume.operators.proximity import join_near_segments
from roadplume.operators.ranking import top_ranked
from roadplume.runtime import broadcast_if_small, materialize_lookup_table, materialize


@dataclass(frozen=True)
class Hotspot:
    """A lane and the buffer zone around its chord. The zone is empty if the lane or chord is missing.

    The chord's two endpoints are inlined as literals, so scans can skip data outside the zone's bounding box and
    spatial predicates are evaluated without a join.
    """

    lane_id: str | None
    total_emission: float | None
    chord: FixedLine
    radius: float

    def ring(self) -> Column:
        """Return the zone's exterior ring in the chord's coordinate frame."""
        return self.chord.segments()[0].buffer_ring(self.radius)

    def reach(self) -> Column:
        """Return the buffer radius at which a sample would lie on the zone's boundary."""
        return buffer_reach(
            self.chord.segments()[0].axis(), *self.chord.frame.project(*position())
        )

    def contains_sample(self) -> Column:
        """Return a predicate that matches samples strictly inside the zone."""
        return self.chord.box_holds(*position(), self.radius) & (
            self.reach() < self.radius
        )


def find_hotspot(
    samples: DataFrame, radius: float = lanes.ZONE_RADIUS, frame: Frame = CITY_FRAME
) -> Hotspot:
    """Find the most polluted lane and its chord. Only these two rows are collected to the driver."""
    return find_hotspot_from_totals(
        lanes.filter_polluting_lanes(lanes.aggregate_pollutants_by_lane(samples)),
        samples,
        radius,
        frame,
    )


def find_hotspot_from_totals(
    polluting_lanes: DataFrame, samples: DataFrame, radius: float, frame: Frame
) -> Hotspot:
    """Find the hotspot as in `find_hotspot`, using the precomputed `total_emission` of each polluting lane."""
    lane = (
        polluting_lanes.filter(col("lane_id").isNotNull())
        .orderBy(lanes.emission_sort_order())
        .first()
    )
    if lane is None:
        return Hotspot(None, None, FixedLine([], frame), radius)
    endpoints = lanes.get_endpoints(
        samples.filter(col("lane_id") == lane.lane_id)
    ).first()
    points = (
        [(endpoints.start_x, endpoints.start_y), (endpoints.end_x, endpoints.end_y)]
        if endpoints
        else []
    )
    return Hotspot(lane.lane_id, lane.total_emission, FixedLine(points, frame), radius)


def zone_samples(
    samples: DataFrame, hotspot: Hotspot, min_vehicle_id: int = 1
) -> DataFrame:
    """Return the vehicle samples strictly inside the zone, regardless of lane."""
    return samples.filter(is_vehicle(min_vehicle_id) & hotspot.contains_sample())


def count_zone_vehicles(
    samples: DataFrame, hotspot: Hotspot, min_vehicle_id: int = 1
) -> DataFrame:
    """Return one row with the number of distinct vehicles observed inside the zone."""
    return zone_samples(samples, hotspot, min_vehicle_id).agg(
        count_distinct("vehicle_id").alias("vehicle_count")
    )


def summary(samples: DataFrame, hotspot: Hotspot, min_vehicle_id: int = 1) -> DataFrame:
    """Return the lane ID, total emission, zone area, vehicle count and WKT polygon; empty if there is no hotspot."""
    zone_stats = count_zone_vehicles(samples, hotspot, min_vehicle_id).withColumn(
        "ring", hotspot.ring()
    )
    return zone_stats.select(
        lit(hotspot.lane_id).cast("string").alias("lane_id"),
        lit(hotspot.total_emission).cast("double").alias("total_emission"),
        ring_area(col("ring")).alias("zone_area"),
        "vehicle_count",
        when(col("ring").isNotNull(), polygon_wkt(array("ring"))).alias("zone_wkt"),
    ).filter(col("lane_id").isNotNull())


def summarize_top_zones(
    samples: DataFrame,
    limit: int = 10,
    radius: float = lanes.ZONE_RADIUS,
    min_vehicle_id: int = 1,
    frame: Frame = CITY_FRAME,
) -> DataFrame:
    """Return emissions, zone area and vehicle count for each of the most polluted lanes, using one spatial join."""
    top_lanes = materialize(lanes.get_most_polluted_lanes(samples, limit))
    top_lane_samples = samples.join(
        broadcast_if_small(top_lanes, limit), "lane_id", "left_semi"
    )
    chords = materialize(lanes.build_chord_segments(top_lane_samples, frame))
    points = project_sample_points(
        samples.filter(is_vehicle(min_vehicle_id)), frame, "vehicle_id"
    )
    vehicle_counts = (
        join_near_segments(points, chords, "lane_id", radius)
        .filter(buffer_reach(col("axis"), col("x"), col("y")) < radius)
        .groupBy("lane_id")
        .agg(count_distinct("vehicle_id").alias("vehicle_count"))
    )
    areas = chords.select(
        "lane_id", ring_area(Segment.unpack().buffer_ring(radius)).alias("zone_area")
    )
    return (
        top_lanes.join(areas, "lane_id", "left")
        .join(vehicle_counts, "lane_id", "left")
        .fillna(0, "vehicle_count")
    )


def with_spatial_relations(samples: DataFrame, hotspot: Hotspot) -> DataFrame:
    """Add `distance_m` (to the chord), `zone_intersects` and `zone_contains`; null if position or chord is missing."""
    # The zone lies within the radius, so skip the more expensive buffer check for samples beyond it.
    boundary_radius = when(
        col("distance_m") <= hotspot.radius, hotspot.reach()
    ).otherwise(col("distance_m"))
    with_distance = samples.withColumn(
        "distance_m", when(hotspot.chord.exists(), hotspot.chord.distance(*position()))
    )
    predicates = {
        "zone_intersects": col("reach") <= hotspot.radius,
        "zone_contains": col("reach") < hotspot.radius,
    }
    return (
        with_distance.withColumn("reach", boundary_radius)
        .withColumns(predicates)
        .drop("reach")
    )


def get_sample_relations(samples: DataFrame, hotspot: Hotspot) -> DataFrame:
    """Return each sample's zone intersection and containment flags, and its distance to the chord."""
    intersection_point = when(col("zone_intersects"), array(*position())).alias(
        "intersection_point"
    )
    with_relations = with_spatial_relations(
        samples.filter(hotspot.chord.exists()), hotspot
    )
    return with_relations.select(
        *IDENTITY_COLUMNS,
        "zone_intersects",
        "zone_contains",
        "distance_m",
        intersection_point
    )


def farthest_samples(
    samples: DataFrame, hotspot: Hotspot, limit: int = 20
) -> DataFrame:
    """Return the `limit` largest distances from a vehicle sample to the chord, with their ranks."""
    valid_samples = samples.filter(
        hotspot.chord.exists() & is_vehicle() & has_position()
    )
    distances = valid_samples.select(
        hotspot.chord.distance(*position()).alias("distance_m")
    )
    return top_ranked(distances, [desc("distance_m")], limit, "distance_rank").select(
        "distance_rank", "distance_m"
    )


def join_lane_metrics(
    lane_stats: DataFrame, samples: DataFrame, hotspot: Hotspot
) -> DataFrame:
    """Join each sample inside the zone to the metrics of every measurement for its lane.

    The zone has few lanes but includes the busiest, so measurements are the lookup side to avoid a skewed shuffle.
    """
    samples_in_zone = zone_samples(samples, hotspot)
    zone_lane_stats = lane_stats.join(
        materialize_lookup_table(samples_in_zone.select("lane_id").distinct()),
        "lane_id",
        "left_semi",
    )
    joined = samples_in_zone.join(
        materialize_lookup_table(
            with_metrics(zone_lane_stats).select("lane_id", "interval_begin", *METRICS)
        ),
        "lane_id",
    )
    return joined.select(
        "lane_id", "vehicle_id", "timestep_time", "interval_begin", *METRICS
    )


def preview_lane_metrics(
    lane_stats: DataFrame, samples: DataFrame, hotspot: Hotspot, limit: int = 20
) -> DataFrame:
    """Return the first `limit` rows of `join_lane_metrics`, sorted by all columns for deterministic output."""
    joined = join_lane_metrics(lane_stats, samples, hotspot)
    return joined.orderBy(joined.columns).limit(limit)


def build_lane_report(
    lane_stats: DataFrame, samples: DataFrame, hotspot: Hotspot
) -> DataFrame:
    """Return each lane's traffic summary with `zone_samples`, the number of its samples inside the zone."""
    sample_counts = (
        zone_samples(samples, hotspot)
        .groupBy("lane_id")
        .agg(count("*").alias("zone_samples"))
    )
    return (
        summarize_traffic(lane_stats)
        .join(sample_counts, "lane_id", "left")
        .fillna(0, "zone_samples")
    )
