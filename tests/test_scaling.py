"""Tests for physical plan properties that matter at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array_repeat, col, lit, rand, when

from roadplume.analytics import lanes as lane_analytics
from roadplume.operators.blocks import BLOCK_SIZE_SETTING
from roadplume.operators.lookup import KeyBloomFilter
from roadplume.operators.proximity import join_near_lines, sum_near_segments
from roadplume.operators.tiles import explode_segments
from roadplume.plans import analyst, bridges, cells, hotspot, lanes, shapes, vehicles
from roadplume.runtime import (
    BROADCAST_LIMIT_CONF_KEY,
    materialize_lookup_table,
    materialize,
    scratch_path,
)
from roadplume.schemas import SAMPLES
from roadplume.sources.delimited import parse_lines, read_csv_strict
from roadplume.sources.lines import read_numbered_lines
from tests.builders import lines, sample, samples, write_files
from tests.compare import QUERIES, assert_matches_sql, assert_rows, checking_sql


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def as_if_large(configure):
    """Disable broadcast joins and lower the AQE thresholds so a few hundred kilobytes count as skew."""
    configure(
        {
            BROADCAST_LIMIT_CONF_KEY: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        hotspot.pollution_hotspot,
        bridges.bridge_vehicle_count,
        analyst.spatial_sql_views,
    ],
)
def test_single_zone_query_pushes_down_bounding_box_without_join(spark, folders, query):
    plan = get_executed_plan(query(spark, folders["sf0.001"]))
    assert (
        "GreaterThanOrEqual(vehicle_x" in plan and "LessThanOrEqual(vehicle_y" in plan
    )
    assert "Join" not in plan and "vehicle_route" not in plan


@pytest.mark.parametrize(
    "query",
    [
        lanes.all_lane_zone_traffic,
        bridges.bridge_passages,
        shapes.zone_emission_totals,
        shapes.gate_crossings,
    ],
)
def test_spatial_joins_are_equi_joins_without_python_udfs(spark, folders, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|Pandas",
        get_executed_plan(query(spark, folders["sf0.001"])),
    )


@pytest.mark.parametrize("query", [vehicles.stop_episodes, vehicles.lane_travel_times])
def test_vehicle_windows_are_partitioned_by_block(spark, folders, query):
    secondary_keys = re.findall(
        r"windowspecdefinition\(vehicle_id#\w+, (\w+)",
        get_executed_plan(query(spark, folders["sf0.001"])),
    )
    assert set(secondary_keys) == {"block"}


def test_top_n_per_group_applies_limit_before_shuffle(spark, folders):
    totals_df = spark.range(9).selectExpr(
        "id % 2 AS hour_no", "string(id) AS lane_id", "id AS total_emission"
    )
    for df in (
        lane_analytics.get_top_lanes_per_hour(totals_df, 3),
        cells.thin_samples_for_map(spark, folders["sf0.001"]),
    ):
        assert re.search("WindowGroupLimit.*Partial", get_executed_plan(df))


@pytest.mark.parametrize(
    "query, pattern, most",
    [
        (hotspot.hotspot_lane_sample_join, "Exchange hashpartitioning", 0),
        (lanes.hourly_hotspots, r"SortMergeJoin \[hour_no#\w+]", 0),
        (vehicles.vehicle_trips, "Exchange hashpartitioning", 2),
        (vehicles.vehicle_trips, "FileScan", 1),
    ],
)
def test_plans_do_not_rely_on_automatic_broadcasts(
    spark, folders, configure, query, pattern, most
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        len(re.findall(pattern, get_executed_plan(query(spark, folders["sf0.001"]))))
        <= most
    )


@pytest.mark.parametrize(
    "name, keys",
    [
        ("bridge_grid_traffic", "q r vehicle_id"),
        ("all_lane_zone_traffic", "tile_x tile_y vehicle_id"),
    ],
)
def test_samples_are_preaggregated_by_location_and_vehicle_before_shuffle_join(
    spark, folders, as_if_large, name, keys
):
    result_df = QUERIES[name](spark, folders["sf0.001"])
    assert re.search(
        r"keys=\[" + ", ".join(rf"{key}#\w+" for key in keys.split()),
        get_executed_plan(result_df),
    )
    assert_matches_sql(result_df, checking_sql(name), folders["sf0.001"])


def test_zone_traffic_shuffles_between_join_and_partial_aggregation(spark, as_if_large):
    chord_samples = [
        sample(0, x=0, pos=0),
        sample(None, x=50, pos=50),
        sample(0, x=9000, lane="far", pos=0),
    ]
    interior = sample(1, lane=None)
    near_boundary = sample(1, y=174, lane=None, emits=2)
    edge_cases = [sample(2, y=-174, emits=None), sample(3, y=176), sample(4, x=None)]
    traffic_df = lane_analytics.aggregate_zone_traffic(
        samples(
            spark,
            [
                *chord_samples,
                interior,
                interior,
                near_boundary,
                near_boundary,
                *edge_cases,
            ],
        )
    )
    child_plan = re.split(
        r"keys=\[lane_id#\w+, vehicle_id#\w+], functions=\[partial_",
        get_executed_plan(traffic_df),
    )[1]
    assert_rows(traffic_df, [("a_0", 5, 2, 30.0), ("far", 0, 0, 0.0)])
    assert re.search("Exchange|Join", child_plan)[0] == "Exchange"


def test_aggregation_for_skewed_vehicle_is_split_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    vehicle_col = when(col("id") % 3 > 0, 7).alias("vehicle")
    near_boundary_cols = (
        rand(1).alias("x"),
        lit(149.0).alias("y"),
        col("id").alias("amount"),
    )
    points_df = spark.range(90_000, numPartitions=8).select(
        vehicle_col, *near_boundary_cols
    )
    segments_df = explode_segments(lines(spark, [(1, [(0, 0), (1, 0)])]), "id")
    sums_df = sum_near_segments(
        points_df, segments_df, "id", 150.0, "vehicle", ["amount"]
    )
    null_vehicle_total = sum(range(0, 90_000, 3))
    assert set(sums_df.collect()) == {
        (1, None, null_vehicle_total),
        (1, 7, sum(range(90_000)) - null_vehicle_total),
    }
    assert re.search("AQEShuffleRead.*skewed", get_executed_plan(sums_df))


def test_zone_bounding_box_is_pushed_down_to_sample_scan(spark, folders):
    assert "GreaterThanOrEqual(vehicle_x" in get_executed_plan(
        shapes.zone_emission_totals(spark, folders["sf0.001"])
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = KeyBloomFilter(spark.range(0, 100_000, 100), ["id"]).thin(
        spark.range(100_000).selectExpr("int(id) AS id")
    )
    assert (
        filtered_df.where("id % 100 = 0").count() == 1000 and filtered_df.count() < 1010
    )


def test_lines_are_numbered_and_parsed_without_python_udfs_or_shuffle(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": ["header", "1;2"]})
    for df in (
        parse_lines(read_numbered_lines(spark, input_dir), SAMPLES),
        read_csv_strict(spark, input_dir, SAMPLES),
    ):
        assert not re.search(
            "Python|InArrow|Pandas|Exchange hashpartitioning", get_executed_plan(df)
        )


def test_lookup_table_is_broadcast_only_within_size_limit(spark, configure):
    configure({BROADCAST_LIMIT_CONF_KEY: "100"})
    for array_size, expected_join in ((9, "BroadcastHashJoin"), (10, "SortMergeJoin")):
        lookup_df = materialize_lookup_table(
            spark.range(10).withColumn("items", array_repeat("id", array_size)),
            nested="items",
        )
        assert expected_join in get_executed_plan(spark.range(50).join(lookup_df, "id"))


def test_skewed_tile_triggers_skew_join(spark, as_if_large):
    x = when(col("id") % 3 == 0, 0).otherwise(col("id")) + rand(1)
    points_df = spark.range(90_000, numPartitions=8).select(
        x.alias("x"), rand(2).alias("y")
    )
    segments_df = explode_segments(lines(spark, [(1, [(0, 0), (90_000, 0)])]), "id")
    counts_df = (
        join_near_lines(points_df, segments_df, "id", 150.0).groupBy("id").count()
    )
    assert counts_df.collect()[0]["count"] == 90_000
    assert "skew=true" in get_executed_plan(counts_df)


def test_skewed_lane_triggers_skew_join(spark, as_if_large):
    lane_col = (
        when(col("id") % 3 == 0, 0)
        .otherwise(col("id") % 1000)
        .cast("string")
        .alias("lane_id")
    )
    position_cols = (
        rand(seed).alias(f"vehicle_{name}")
        for seed, name in enumerate(("pos", "x", "y"))
    )
    offsets_df = lane_analytics.compute_chord_offsets(
        spark.range(90_000, numPartitions=8).select(lane_col, *position_cols)
    )
    assert len(offsets_df.collect()) == 1000
    assert "skew=true" in get_executed_plan(offsets_df)


@pytest.mark.parametrize(
    "name, block_rows", [("bridge_structures", 1), ("road_distance_to_bridge", 5)]
)
def test_small_block_size_does_not_change_road_network_results(
    spark, folders, configure, name, block_rows
):
    configure({BLOCK_SIZE_SETTING: block_rows})
    assert_matches_sql(
        QUERIES[name](spark, folders["tangled"]), checking_sql(name), folders["tangled"]
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert all(
        str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
