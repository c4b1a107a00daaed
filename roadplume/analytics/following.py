"""Car-following analysis: leader-follower pairs and their gaps on each lane."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lag, last, struct, when

from roadplume.functions.readings import is_vehicle, all_not_null


def compute_following_gaps(samples: DataFrame) -> DataFrame:
    """Compute gap statistics and minimum time to collision (when the gap is closing) per lane, follower and leader.

    A vehicle's leader is the nearest vehicle strictly ahead on the same lane at the same timestep, with ties broken
    by smallest ID. Each window partition sorts only the vehicles on one lane at one timestep.
    """
    has_required_fields = all_not_null("timestep_time", "lane_id", "vehicle_pos")
    valid_samples = samples.filter(
        is_vehicle() & has_required_fields & (col("vehicle_speed") >= 0)
    )
    state = F.min(struct("lane_id", "vehicle_pos", "vehicle_speed")).alias("state")
    states = (
        valid_samples.groupBy("vehicle_id", "timestep_time")
        .agg(state)
        .select("vehicle_id", "timestep_time", "state.*")
    )

    # Sort front to back, so the last row at each position is the leader of every vehicle at the next position.
    lane_window = Window.partitionBy("lane_id", "timestep_time").orderBy(
        desc("vehicle_pos"), desc("vehicle_id")
    )
    previous_row = lag(struct("vehicle_id", "vehicle_pos", "vehicle_speed")).over(
        lane_window
    )
    leader_candidate = when(col("ahead.vehicle_pos") > col("vehicle_pos"), col("ahead"))
    gap = col("leader.vehicle_pos").cast("double") - col("vehicle_pos")
    closing_speed = col("vehicle_speed").cast("double") - col("leader.vehicle_speed")
    return (
        states.withColumn("ahead", previous_row)
        .withColumn(
            "leader", last(leader_candidate, ignorenulls=True).over(lane_window)
        )
        .filter(all_not_null("leader"))
        .groupBy(
            "lane_id",
            col("vehicle_id").alias("follower_id"),
            col("leader.vehicle_id").alias("leader_id"),
        )
        .agg(
            count("*").alias("sample_count"),
            F.min("timestep_time").alias("first_time"),
            F.max("timestep_time").alias("last_time"),
            F.min(gap).alias("min_gap_m"),
            avg(gap).alias("mean_gap_m"),
            F.min(when(closing_speed > 0, gap / closing_speed)).alias(
                "min_collision_seconds"
            ),
        )
    )
