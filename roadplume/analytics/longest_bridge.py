"""Traffic analysis around the longest bridge. Lengths and distances are in degrees unless a frame is given."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, desc, desc_nulls_last, lit, when

from roadplume.analytics.samples import IDENTITY_COLUMNS
from roadplume.functions.fixed_line import FixedLine
from roadplume.functions.frame import DEGREES, Frame
from roadplume.functions.geometry import is_line_endpoint, line_length
from roadplume.functions.readings import driving_aggregates, is_vehicle, position
from roadplume.operators.ranking import top_ranked
from roadplume.runtime import broadcast_if_small, materialize

NEAR_DEGREES = 0.05


@dataclass(frozen=True)
class Bridge:
    """A bridge's ID and geometry, stored as constants. A missing bridge has an ID of None and an empty line."""

    bridge_id: int | None
    line: FixedLine

    def id_column(self) -> Column:
        return lit(self.bridge_id).cast("bigint")


def get_longest_bridges(
    bridges: DataFrame, frame: Frame = DEGREES, top_n: int = 1
) -> DataFrame:
    """Return the `top_n` bridges by `bridge_length`, breaking ties by smallest ID."""
    bridges_with_length = bridges.withColumn(
        "bridge_length", line_length(col("coordinates"), frame)
    )
    return bridges_with_length.orderBy(desc("bridge_length"), "bridge_id").limit(top_n)


def find_longest(bridges: DataFrame, frame: Frame = DEGREES) -> Bridge:
    """Collect the longest bridge to the driver."""
    row = get_longest_bridges(bridges.select("bridge_id", "coordinates"), frame).first()
    return (
        Bridge(row.bridge_id, FixedLine(row.coordinates, frame))
        if row
        else Bridge(None, FixedLine([], frame))
    )


def with_relations(samples: DataFrame, bridge: Bridge) -> DataFrame:
    """Add `line_intersects`, `line_contains` and `distance_deg`. All are null if the position or bridge is missing."""
    on_line = col("line_intersects")
    lon_lat = position()
    bridge_exists = bridge.line.exists()
    return samples.withColumn(
        "line_intersects", when(bridge_exists, bridge.line.intersects(*lon_lat))
    ).withColumns(
        {
            "line_contains": when(
                bridge_exists,
                on_line & ~is_line_endpoint(bridge.line.literal(), *lon_lat),
            ),
            "distance_deg": when(on_line, 0.0).when(
                bridge_exists, bridge.line.distance(*lon_lat)
            ),
        }
    )


def get_sample_relations(samples: DataFrame, bridge: Bridge) -> DataFrame:
    """Return each sample's spatial relations (intersects, contains, distance) to the unbuffered bridge line."""
    relations = with_relations(samples.filter(bridge.line.exists()), bridge)
    return relations.select(
        *IDENTITY_COLUMNS, "line_intersects", "line_contains", "distance_deg"
    )


def filter_nearby_samples(
    samples: DataFrame, bridge: Bridge, distance: float = NEAR_DEGREES
) -> DataFrame:
    """Keep vehicle samples strictly within `distance` of the bridge."""
    return samples.filter(is_vehicle() & bridge.line.is_closer(*position(), distance))


def vehicle_count(
    samples: DataFrame, bridge: Bridge, distance: float = NEAR_DEGREES
) -> DataFrame:
    """Return a single row with the number of distinct vehicles near the bridge."""
    return filter_nearby_samples(samples, bridge, distance).agg(
        count_distinct("vehicle_id").alias("vehicle_on_bridge")
    )


def compute_vehicle_stats(
    samples: DataFrame, bridge: Bridge, distance: float = NEAR_DEGREES
) -> DataFrame:
    """Aggregate each vehicle's fuel use, speed, electricity use and maximum waiting time near the bridge."""
    nearby_samples = filter_nearby_samples(samples, bridge, distance)
    return nearby_samples.groupBy("vehicle_id").agg(
        bridge.id_column().alias("bridge_id"), *driving_aggregates()
    )


def get_top_waiting_vehicles(stats: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` rows of `compute_vehicle_stats` by maximum waiting time, with their `wait_rank`."""
    return top_ranked(
        stats,
        [desc_nulls_last("max_vehicle_waiting"), "vehicle_id"],
        top_n,
        "wait_rank",
    )


def summarize_traffic(
    samples: DataFrame, bridge: Bridge, distance: float = NEAR_DEGREES, top_n: int = 20
) -> DataFrame:
    """Return all rows of `compute_vehicle_stats`, with a `wait_rank` for the `top_n` longest-waiting vehicles."""
    stats = materialize(compute_vehicle_stats(samples, bridge, distance))
    ranks = get_top_waiting_vehicles(stats, top_n).select("vehicle_id", "wait_rank")
    return stats.join(broadcast_if_small(ranks, top_n), "vehicle_id", "left")
