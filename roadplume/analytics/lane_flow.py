"""Lane-to-lane traffic flow: travel times, transition counts and lane centrality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from roadplume.analytics.tracks import LINK_GAP
from roadplume.functions.readings import is_vehicle, all_not_null
from roadplume.operators.containment import DEGREE_TILE
from roadplume.operators.pagerank import page_rank
from roadplume.operators.sequences import state_runs, with_neighbours
from roadplume.operators.tiles import z_order
from roadplume.runtime import materialize


def _get_lane_per_timestep(samples: DataFrame) -> DataFrame:
    valid_samples = samples.filter(
        is_vehicle() & all_not_null("timestep_time", "lane_id")
    )
    return valid_samples.groupBy("vehicle_id", "timestep_time").agg(
        F.min("lane_id").alias("lane_id")
    )


def visits(samples: DataFrame, max_gap: float = LINK_GAP) -> DataFrame:
    """Return the duration in `seconds` of each lane visit whose entry and exit were both observed."""
    lane = col("lane_id")
    aggs = {
        "entered": (F.max, col("previous.lane_id") != lane),
        "left_at": (
            F.max,
            when(col("following.lane_id") != lane, col("following.timestep_time")),
        ),
    }
    runs = state_runs(
        _get_lane_per_timestep(samples),
        "vehicle_id",
        "timestep_time",
        "lane_id",
        max_gap,
        aggs,
    )
    duration = (col("left_at").cast("double") - col("start_time")).alias("seconds")
    return runs.filter(col("entered") & all_not_null("left_at")).select(
        lane, "vehicle_id", "start_time", duration
    )


def compute_travel_times(samples: DataFrame, max_gap: float = LINK_GAP) -> DataFrame:
    """Compute the number of complete visits per lane and their mean, exact median and 90th-percentile duration.

    Quantiles are computed from a frequency table of distinct durations, which stays small even for the busiest lane.
    """
    lane_window = Window.partitionBy("lane_id")
    window_counts = {
        "reached": F.sum("count").over(lane_window.orderBy("seconds")),
        "visits": F.sum("count").over(lane_window),
    }

    def compute_decile(decile: int) -> Column:
        return F.min(
            when(col("reached") * 10 >= col("visits") * decile, col("seconds"))
        )

    duration_counts = (
        visits(samples, max_gap)
        .groupBy("lane_id", "seconds")
        .count()
        .withColumns(window_counts)
    )
    return duration_counts.groupBy("lane_id").agg(
        F.sum("count").alias("visit_count"),
        (F.sum(col("seconds") * col("count")) / F.sum("count")).alias("mean_seconds"),
        compute_decile(5).alias("median_seconds"),
        compute_decile(9).alias("p90_seconds"),
    )


def count_lane_transitions(samples: DataFrame, max_gap: float = LINK_GAP) -> DataFrame:
    """Count direct vehicle transitions (`moves`) for each ordered pair of distinct lanes."""
    timesteps = with_neighbours(
        _get_lane_per_timestep(samples), "vehicle_id", "timestep_time", max_gap
    )
    pairs = timesteps.select(
        col("previous.lane_id").alias("from_lane"), col("lane_id").alias("to_lane")
    )
    return (
        pairs.filter("from_lane != to_lane")
        .groupBy("from_lane", "to_lane")
        .agg(count("*").alias("moves"))
    )


def compute_lane_pagerank(samples: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each lane's weighted in-degree, weighted out-degree and PageRank in the observed transition graph."""
    edges = materialize(
        count_lane_transitions(samples).toDF("node", "target", "weight")
    )
    outgoing = edges.select("node", col("weight").alias("out_weight"))
    incoming = edges.select(
        col("target").alias("node"), col("weight").alias("in_weight")
    )
    endpoints = outgoing.unionByName(incoming, allowMissingColumns=True).fillna(0)
    degrees = endpoints.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("in_weight", "out_weight"))
    )
    z_order_key = z_order(avg("vehicle_x"), avg("vehicle_y"), DEGREE_TILE).alias(
        "place"
    )
    nodes = degrees.join(
        samples.groupBy(col("lane_id").alias("node")).agg(z_order_key).hint("merge"),
        "node",
        "left",
    )
    ranked = degrees.join(page_rank(nodes, edges, damping).hint("merge"), "node")
    return ranked.toDF("lane_id", "in_moves", "out_moves", "flow_score")
