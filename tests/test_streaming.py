"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

import json
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from roadplume.operators.lookup import Lookup
from roadplume.runtime import BROADCAST_LIMIT_CONF_KEY
from roadplume.schemas import BRIDGE_FEATURES, LANE_STATS, SAMPLES, SHAPES
from roadplume.sources.features import parse_bridge_lines
from roadplume.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    read_file_stream,
    start,
    deduplicate_locally,
)
from roadplume.streaming.lanes import HotspotRanking, LaneEmissions, SlowTraffic
from roadplume.streaming.sinks import UpsertTable, PartitionedLog
from roadplume.streaming.spatial import BridgeTraffic, ZoneVisits
from roadplume.streaming.vehicles import DeduplicatedSamples, VehiclePositions
from tests.builders import sample, samples, table
from tests.compare import assert_rows


class StreamReplayer:
    """Feeds rows to a streaming job, restarting the job for each delivery."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.output = str(base_dir / "job")
        self.query = None

    def deliver(self, job, *rows_per_stream: list):
        streams = []
        for rows, schema in zip(rows_per_stream, (SAMPLES, LANE_STATS)):
            path = str(self.folder / f"feed-{len(streams)}")
            Path(path).mkdir(exist_ok=True)
            if rows:
                table(self.spark, rows, schema).coalesce(1).write.mode(
                    "append"
                ).parquet(path)
            streams.append(read_file_stream(self.spark, path, schema))
        self.query = job.start(*streams)
        self.query.awaitTermination()
        return job.read()

    def crash_after_storing(self, batch_id: int) -> None:
        """Delete a batch's checkpoint commit so that it is replayed on restart."""
        for filename in (str(batch_id), f".{batch_id}.crc"):
            (self.folder / "job" / "checkpoint" / "commits" / filename).unlink()


@pytest.fixture
def replay(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamReplayer(spark, tmp_path)


def test_upsert_table_replaces_rows_by_key_across_compactions(spark, tmp_path):
    sink, expected = (
        UpsertTable(
            spark, str(tmp_path), "key long, value long", ["key"], compact_every=3
        ),
        {},
    )
    assert sink.read().isEmpty()
    for batch_id, updates in enumerate(
        [{1: [1, 2], 2: [1]}, {1: [3]}, {}, {3: [1]}, {2: [4, 5]}]
    ):
        sink.upsert(
            table(
                spark,
                [(k, v) for k in updates for v in updates[k]],
                "key long, value long",
            ),
            batch_id,
        )
        expected |= updates
        assert_rows(
            sink.read(), [(key, value) for key in expected for value in expected[key]]
        )


def test_lane_windows_include_very_late_rows(spark, replay):
    job = LaneEmissions(spark, replay.output)
    replay.deliver(
        job,
        [
            sample(time=10, speed=2),
            sample(time=90_000),
            sample(time=None),
            sample(lane=None),
        ],
    )
    replay.crash_after_storing(0)
    result = replay.deliver(
        job, [sample(None, time=299, emits=2, speed=4), sample(time=-1, emits=None)]
    )
    assert_rows(
        result.select("window_start", "sample_count", "total_nox", "avg_vehicle_speed"),
        [(0, 2, 3.0, 3.0), (90_000, 1, 1.0, None), (-300, 1, None, None)],
    )


def test_hotspot_ranking_updates_each_batch_and_can_replace_top_lane(spark, replay):
    job = HotspotRanking(spark, replay.output, count=1)
    first_batch = [
        sample(lane="a", emits=3, pos=4),
        sample(lane="b", emits=2, pos=7),
        sample(lane=None, emits=9),
    ]
    assert_rows(replay.deliver(job, first_batch), [(1, "a", 15.0, 4.0, 4.0)])
    replay.crash_after_storing(0)
    assert_rows(
        replay.deliver(job, [sample(lane="a", emits=9, pmx=-3)]),
        [(1, "b", 10.0, 7.0, 7.0)],
    )


def test_deduplicate_locally_reduces_duplicates_before_shuffle(spark):
    df = spark.range(40_000, numPartitions=2).selectExpr(
        "id % 2 AS side", "string(NULL) AS note"
    )
    deduplicated = deduplicate_locally(df).collect()
    assert set(deduplicated) == {(0, None), (1, None)} and len(deduplicated) <= 8


def test_redelivered_samples_are_deduplicated(spark, replay):
    job = DeduplicatedSamples(spark, replay.output)
    distinct_rows = [
        sample(0, speed=0.0),
        sample(0, fuel=0.0),
        sample(-1, lane=None),
        sample(-1, lane=""),
    ]
    replay.deliver(job, [*distinct_rows[:3], distinct_rows[0], sample(None)])
    replay.crash_after_storing(0)
    result = replay.deliver(
        job, [*distinct_rows, sample(0, speed=-0.0), sample(None), sample(time=None)]
    )
    assert_rows(result, samples(spark, distinct_rows).collect())
    assert job.quarantine().count() == 3


def test_deduplication_reads_source_once_and_quarantines_every_invalid_row(
    spark, tmp_path, replay
):
    source_path = str(tmp_path / "feed")
    valid_rows = [sample(), sample(0, x=None, lane=None, emits=None)]
    invalid_rows = [sample(None), sample(None), sample(time=None), {}, {}]
    job = DeduplicatedSamples(spark, replay.output)
    for num_files in (2, 1):
        for _ in range(num_files):
            samples(spark, valid_rows * 2 + invalid_rows).coalesce(1).write.mode(
                "append"
            ).parquet(source_path)
        query = job.start(
            read_file_stream(spark, source_path, SAMPLES, files_per_batch=1)
        )
        query.awaitTermination()
        assert [progress["numInputRows"] for progress in query.recentProgress] == [
            9
        ] * num_files
    assert_rows(job.read(), samples(spark, valid_rows).collect())
    assert_rows(job.quarantine(), samples(spark, invalid_rows * 3).collect())


def test_older_sample_does_not_overwrite_latest_position(spark, replay):
    job = VehiclePositions(spark, replay.output)
    replay.deliver(
        job, [sample(time=50, lane="b", fuel=1), sample(time=50, lane=None), sample(0)]
    )
    replay.crash_after_storing(0)
    result = replay.deliver(
        job, [sample(time=5, x=900, fuel=2), sample(time=99, x=None, fuel=4)]
    )
    assert_rows(result, [(1, 5.0, 50.0, 20.46, 44.8, "b", 3, 3.0)])


@pytest.fixture
def bridges(spark):
    line = json.dumps(
        {"type": "LineString", "coordinates": [[20.46, 44.8], [20.461, 44.8]]}
    )
    return parse_bridge_lines(table(spark, [(7, None, line)], BRIDGE_FEATURES))


@pytest.fixture
def shapes(spark):
    return table(
        spark, [(3, None, "POLYGON ((20 44, 21 44, 21 45, 20 45, 20 44))")], SHAPES
    )


def test_bridge_windows_count_distinct_vehicles_across_batches(bridges, replay):
    job = BridgeTraffic(bridges, replay.output)
    replay.deliver(job, [sample(1, time=0, speed=2), sample(2, time=0, x=900)])
    replay.crash_after_storing(0)
    result = replay.deliver(
        job, [sample(1, time=299, speed=4), sample(None, time=1), sample(0, time=600)]
    )
    single_sample_windows = [
        (7, window_start, 1, 1, None) for window_start in (300, 600)
    ]
    assert_rows(
        result,
        [
            (7, -600, 3, 1, 3.0),
            (7, -300, 3, 1, 3.0),
            (7, 0, 4, 2, 3.0),
            *single_sample_windows,
        ],
    )


def test_late_sample_merges_two_zone_visits(shapes, replay):
    job = ZoneVisits(shapes, replay.output)
    first_batch = [sample(time=time) for time in (0, 1, 21, 100)] + [
        sample(2),
        sample(time=11, x=1e6),
    ]
    assert replay.deliver(job, first_batch).count() == 4
    replay.deliver(job, [sample(time=11), sample(time=1, x=5), sample(time=95)])
    replay.crash_after_storing(1)
    assert_rows(
        replay.deliver(job, []),
        [(3, 1, 0.0, 21.0, 4), (3, 1, 95.0, 100.0, 2), (3, 2, 0.0, 0.0, 1)],
    )


def test_slow_traffic_joins_streams_regardless_of_arrival_order(spark, replay):
    def make_lane_stats(speed):
        return {
            "lane_id": "a_0",
            "interval_begin": 0.0,
            "interval_end": 100.0,
            "lane_speed": speed,
        }

    job = SlowTraffic(spark, replay.output)
    excluded_rows = [
        sample(time=100, speed=1),
        sample(speed=0),
        sample(0, speed=1),
        sample(speed=10),
    ]
    excluded_rows.append(sample(lane=None, speed=1))
    assert replay.deliver(job, [sample(1, speed=4), *excluded_rows], []).isEmpty()
    replay.deliver(
        job, [sample(2, speed=5)], [make_lane_stats(10), make_lane_stats(20), {}]
    )
    replay.crash_after_storing(1)
    result = replay.deliver(job, [sample(3, speed=9)] * 2, [])
    assert_rows(
        result.select("vehicle_id", "lane_speed"),
        [(1, 10.0), (1, 20.0), (2, 20.0), (3, 20.0), (3, 20.0)],
    )


@pytest.mark.parametrize(
    "job_class, first_argument, samples_taken",
    [
        (LaneEmissions, "spark", "sum(sample_count)"),
        (DeduplicatedSamples, "spark", "count(*)"),
        (BridgeTraffic, "bridges", "sum(sample_count) / 3"),
        (ZoneVisits, "shapes", "sum(seconds_seen)"),
    ],
)
def test_late_samples_are_not_dropped_with_broadcast_disabled(
    request, replay, configure, job_class, first_argument, samples_taken
):
    configure({BROADCAST_LIMIT_CONF_KEY: "0"})
    job = job_class(request.getfixturevalue(first_argument), replay.output)
    replay.deliver(job, [sample(time=0), sample(time=5_000_000)])
    result = replay.deliver(job, [sample(time=1), sample(time=49_001)])
    assert result.selectExpr(samples_taken).first()[0] == 4


def test_stream_join_spreads_skewed_cell_across_partitions(spark, tmp_path, configure):
    configure({BROADCAST_LIMIT_CONF_KEY: "0", "spark.sql.adaptive.enabled": "false"})
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS cell"
    )
    df.write.parquet(str(tmp_path / "feed"))
    stream_df = read_file_stream(spark, str(tmp_path / "feed"), df.schema)
    joined_df = Lookup(spark.range(2000).toDF("cell"), ["cell"]).join(stream_df)
    partition_counts = []

    def collect_partition_counts(batch_df, _) -> None:
        hot_cell_df = batch_df.withColumn("task", spark_partition_id()).filter(
            "cell = 0"
        )
        partition_counts.extend(hot_cell_df.groupBy("task").count().collect())

    start(
        joined_df,
        "append",
        collect_partition_counts,
        str(tmp_path),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    assert (
        sum(row["count"] for row in partition_counts) == 1000
        and max(row["count"] for row in partition_counts) < 400
    )


def test_partitioned_log_prunes_partitions_and_reads_few_versions(spark, tmp_path):
    log = PartitionedLog(spark, str(tmp_path), "value long", fan_in=2)
    for batch in range(5):
        batch_df, slots = log.append(
            table(spark, [(batch, 0), (batch, 1 + batch)], "value long, slot long"),
            batch,
        )
        assert batch_df.count() == 2 and slots == {0, 1 + batch}
    assert_rows(log.read({0}, 4).select("value"), zip(range(5)))
    assert len({Path(file).parent for file in log.read({0}, 4).inputFiles()}) == 2
    assert {Path(file).parent.name for file in log.read({2, 9}, 4).inputFiles()} == {
        "folder=2"
    }
    assert log.read({5}, 3).isEmpty()


def test_late_lane_stats_read_only_overlapping_partitions(spark, replay):
    job = SlowTraffic(spark, replay.output, slot_seconds=100)
    replay.deliver(job, [sample(time=time, speed=1) for time in (50, 150, 5050)], [])
    # Put a corrupt file in an unrelated partition to verify that the partition is never read.
    (
        next(Path(replay.output).glob("samples/*/folder=50")) / "part-garbage.parquet"
    ).write_text("garbage")
    late_stats = {
        "lane_id": "a_0",
        "interval_begin": 0.0,
        "interval_end": 200.0,
        "lane_speed": 9.0,
    }
    assert_rows(
        replay.deliver(job, [], [late_stats]).select("timestep_time"),
        [(50.0,), (150.0,)],
    )


def test_zone_visits_deduplicate_timestamps_without_state_store(
    shapes, replay, configure
):
    configure({BROADCAST_LIMIT_CONF_KEY: "0"})
    job = ZoneVisits(shapes, replay.output)
    replay.deliver(job, [sample(time=time) for time in (-0.0, *range(1700, 1900, 2))])
    result = replay.deliver(
        job, [sample(time=time) for time in (0.0, 10, 20.5, *range(1750, 1850))]
    )
    assert_rows(
        result,
        [(3, 1, 0.0, 10.0, 2), (3, 1, 20.5, 20.5, 1), (3, 1, 1700.0, 1898.0, 150)],
    )
    assert not replay.query.lastProgress["stateOperators"]


def test_batch_join_spreads_only_skewed_cell_across_partitions(
    spark, configure, monkeypatch
):
    configure({BROADCAST_LIMIT_CONF_KEY: "0", "spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr("roadplume.operators.lookup.ROWS_PER_SHARE", 100)
    df = spark.range(2100).selectExpr("id", "if(id < 2000, 0L, 1L) AS cell")
    joined_df = Lookup(spark.range(2).toDF("cell"), ["cell"]).join(
        df, share_crowded=True
    )
    by_cell = joined_df.withColumn("task", spark_partition_id()).groupBy("cell")
    assert_rows(
        by_cell.agg(count("*"), count_distinct("task") > 1),
        [(0, 2000, True), (1, 100, False)],
    )


def test_zone_visits_recover_from_failure_between_timestamp_and_visit_writes(
    shapes, replay, monkeypatch
):
    def simulate_failure(*_) -> None:
        raise RuntimeError("stopped")

    job = ZoneVisits(shapes, replay.output)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "stored_by", simulate_failure)
        replay.deliver(job, [sample(time=0), sample(time=5)])
    assert_rows(replay.deliver(job, []), [(3, 1, 0.0, 5.0, 2)])


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_zone_visits_scan_batch_and_new_timestamps_once(
    shapes, replay, configure, monkeypatch, broadcast_limit
):
    configure({BROADCAST_LIMIT_CONF_KEY: broadcast_limit})
    timestamp_scan_counts = []
    original_upsert = UpsertTable.upsert

    def count_scans(self, df, batch_id) -> None:
        if "seconds_seen" in df.columns:
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            timestamp_scan_counts.append(
                len(re.findall(r"Relation \[.*added#.*] parquet", plan))
            )
        original_upsert(self, df, batch_id)

    monkeypatch.setattr(UpsertTable, "upsert", count_scans)
    job = ZoneVisits(shapes, replay.output)
    replay.deliver(job, [sample(time=0)])
    assert_rows(
        replay.deliver(job, [sample(time=5), sample(time=50)]),
        [(3, 1, 0.0, 5.0, 2), (3, 1, 50.0, 50.0, 1)],
    )
    assert (replay.query.lastProgress["numInputRows"], timestamp_scan_counts) == (
        2,
        [1, 1],
    )


def test_redelivered_and_incomplete_samples_leave_zone_visits_unchanged(
    spark, shapes, replay, configure
):
    configure({BROADCAST_LIMIT_CONF_KEY: "0"})
    job = ZoneVisits(shapes, replay.output)
    num_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    complete_rows = [sample(time=time) for time in (0, 0, 10, 21, 1799, 1801)]
    incomplete_rows = [
        sample(None),
        sample(0),
        sample(time=None),
        sample(time=15, x=None),
    ]
    expected_visits = [
        (3, 1, 0.0, 10.0, 2),
        (3, 1, 21.0, 21.0, 1),
        (3, 1, 1799.0, 1801.0, 2),
    ]
    for rows in (complete_rows + incomplete_rows, complete_rows, incomplete_rows):
        assert_rows(replay.deliver(job, rows), expected_visits)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= num_cached_before
