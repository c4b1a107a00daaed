"""Streaming lane tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from roadplume.analytics import lanes
from roadplume.analytics.lane_stats import find_slow_samples
from roadplume.functions.readings import (
    POLLUTANT_TOTALS,
    is_vehicle,
    period_index,
    pollutant_aggregates,
    all_not_null,
)
from roadplume.operators.ranking import top_ranked
from roadplume.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, start
from roadplume.streaming.sinks import BatchLog, UpsertTable, PartitionedLog


class LaneEmissions:
    """Pollutant totals and mean speed per lane and time window."""

    def __init__(self, spark: SparkSession, output_dir: str, window_seconds: int = 300):
        totals_ddl = ", ".join(f"{name} double" for name in POLLUTANT_TOTALS)
        schema = f"lane_id string, window_start bigint, sample_count bigint, {totals_ddl}, avg_vehicle_speed double"
        self._table = UpsertTable(
            spark, f"{output_dir}/table", schema, ["lane_id", "window_start"]
        )
        self._folder = output_dir
        self._window_seconds = window_seconds

    def start(
        self, samples: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        window_start = period_index(self._window_seconds) * self._window_seconds
        windowed_samples = samples.filter(
            all_not_null("timestep_time", "lane_id")
        ).withColumn("window_start", window_start)
        window_totals = windowed_samples.groupBy("lane_id", "window_start").agg(
            F.count("*").alias("sample_count"),
            *pollutant_aggregates(),
            avg("vehicle_speed").alias("avg_vehicle_speed"),
        )
        return start(window_totals, "update", self._table.upsert, self._folder, trigger)

    def read(self) -> DataFrame:
        return self._table.read()


class HotspotRanking:
    """The top lanes by cumulative emissions, with their extents, published after every micro-batch."""

    def __init__(self, spark: SparkSession, output_dir: str, count: int = 10):
        schema = "emission_rank int, lane_id string, total_emission double, start_pos_lane float, end_pos_lane float"
        self._lists = BatchLog(spark, f"{output_dir}/table", schema)
        self._folder, self._count = output_dir, count

    def start(
        self, samples: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        totals = (
            samples.filter(all_not_null("lane_id"))
            .groupBy("lane_id")
            .agg(*pollutant_aggregates(), *lanes.extent_aggregates())
        )
        # Use complete mode: negative readings can lower a top lane's total, so unchanged lanes must be re-ranked too.
        return start(totals, "complete", self._publish, self._folder, trigger)

    def read(self) -> DataFrame:
        return self._lists.read_latest()

    def _publish(self, totals: DataFrame, batch_id: int) -> None:
        ranked = top_ranked(
            lanes.filter_polluting_lanes(totals),
            lanes.emission_sort_order(),
            self._count,
            "emission_rank",
        )
        self._lists.append(ranked, batch_id)


class SlowTraffic:
    """Samples joined to lane measurements where the vehicle's speed is well below the lane's.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict its state. Instead, both
    streams are stored as Parquet, partitioned by time slot, and each micro-batch appends the matches that involve a
    new row. It reads only the affected slots and uses batch joins, which spread a skewed lane over many tasks.
    """

    # Slot numbers wrap around at this value, which bounds the partition count for any range of timestamps.
    _SLOTS = 4096

    def __init__(
        self, spark: SparkSession, output_dir: str, slot_seconds: float = 12_000.0
    ):
        sample_schema = "lane_id string, vehicle_id bigint, timestep_time float, vehicle_speed float"
        self._pairs = BatchLog(
            spark,
            f"{output_dir}/table",
            f"{sample_schema}, interval_begin float, lane_speed float",
        )
        self._samples = PartitionedLog(spark, f"{output_dir}/samples", sample_schema)
        measurement_schema = (
            "lane_id string, interval_begin float, interval_end float, lane_speed float"
        )
        self._measurements = PartitionedLog(
            spark, f"{output_dir}/measurements", measurement_schema
        )
        self._folder = output_dir
        self._slot_seconds = slot_seconds

    def start(
        self,
        samples: DataFrame,
        lane_stats: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        vehicle_samples = (
            samples.filter(is_vehicle()).select(self._samples.columns).dropna()
        )
        events = lanes.union_stats_and_samples(
            lane_stats.select(self._measurements.columns).dropna(), vehicle_samples
        )
        return start(events, "append", self._pair_up, self._folder, trigger)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _pair_up(self, batch_df: DataFrame, batch_id: int) -> None:
        time_columns = ("timestep_time", "interval_begin", "interval_end")
        scaled_time, scaled_begin, scaled_end = (
            col(name) / self._slot_seconds for name in time_columns
        )
        max_offset = greatest(
            least(ceil(scaled_end) - 1.0 - floor(scaled_begin), lit(self._SLOTS - 1)),
            lit(0),
        )
        measurement_slot = pmod(
            pmod(floor(scaled_begin), lit(self._SLOTS)) + col("slot"), lit(self._SLOTS)
        )
        samples = batch_df.filter(all_not_null("vehicle_id")).withColumn(
            "slot", pmod(floor(scaled_time), lit(self._SLOTS))
        )
        slot_offsets = explode(sequence(lit(0), max_offset.cast("int")))
        measurements = batch_df.filter(all_not_null("lane_speed")).withColumn(
            "slot", slot_offsets
        )
        new_samples, sample_slots = self._samples.append(samples, batch_id)
        new_measurements, measured_slots = self._measurements.append(
            measurements.withColumn("slot", measurement_slot), batch_id
        )

        # A measurement is replicated to every slot it spans, but a sample has one slot, so each pair matches only once.
        new_sample_pairs = find_slow_samples(
            new_samples, self._measurements.read(sample_slots, batch_id), "slot"
        )
        new_measurement_pairs = find_slow_samples(
            self._samples.read(measured_slots, batch_id - 1), new_measurements, "slot"
        )
        self._pairs.append(
            new_sample_pairs.unionByName(new_measurement_pairs), batch_id
        )
