"""End-to-end job tests, run through the CLI where a command exists."""

import json
from pathlib import Path

import pytest

from roadplume.analytics import hotspot
from roadplume.analytics.samples import validate, with_validation_status
from roadplume.cli import main
from roadplume.functions.frame import DEGREES
from roadplume.jobs import city_bridges
from roadplume.plans import (
    bridges_sql,
    hotspot_sql,
    lanes_sql,
    stores_sql,
    street_map_sql,
)
from roadplume.plans.street_map import MAIN_CITY
from roadplume.sources.delimited import write_csv
from roadplume.sources.features import export_bridges
from roadplume.sources.inputs import read_bridges
from roadplume.sources.tables import Tables
from roadplume.sources.versions import VersionedDirectory
from tests.builders import sample, samples, write_files
from tests.compare import assert_matches_sql, assert_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def files(spark, folders, tmp_path_factory) -> dict[str, str]:
    """Export the "tangled" dataset's samples, lane statistics and bridges as text files and return their paths."""
    tables = Tables(spark, folders["tangled"])
    export_dir = tmp_path_factory.mktemp("files")
    paths = {name: str(export_dir / name) for name in ("samples", "lanes", "bridges")}
    write_csv(tables.samples(), paths["samples"])
    write_csv(tables.lane_stats(), paths["lanes"])
    export_bridges(tables.bridges(), paths["bridges"])
    return paths


@pytest.fixture
def command(spark, tmp_path_factory):
    def run(*args: str, **options):
        result_path = str(tmp_path_factory.mktemp("saved") / "result")
        main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
                "--save",
                result_path,
            ]
        )
        return spark.read.parquet(result_path)

    return run


def test_city_report_from_files_matches_reference_sql(
    spark, folders, files, command, tmp_path
):
    summary = command("report", **files, output=tmp_path).first()
    report_dir = VersionedDirectory(spark, str(tmp_path)).latest()
    data_dir = folders["tangled"]
    sections = {
        "hotspot": hotspot_sql.POLLUTION_HOTSPOT,
        "lanes_by_emission": lanes_sql.LANE_EMISSION_RANKING,
        "lanes_by_vehicles": lanes_sql.LANE_VEHICLE_RANKING,
        "lane_summary": hotspot_sql.HOTSPOT_LANE_REPORT,
        "zone_lane_preview": hotspot_sql.HOTSPOT_LANE_PREVIEW,
        "farthest_samples": hotspot_sql.FARTHEST_FROM_HOTSPOT,
        "bridge_vehicles": bridges_sql.BRIDGE_VEHICLE_STATS,
        "longest_waits": bridges_sql.LONGEST_WAITING_VEHICLES,
    }
    for name, sql in sections.items():
        assert_matches_sql(
            spark.read.parquet(f"{report_dir}/{name}").drop("zone_wkt"), sql, data_dir
        )
    assert (
        summary.hotspot_lane
        == fetch_sql_rows(lanes_sql.TOP_EMISSION_LANE, data_dir)[0][0]
    )
    assert (
        summary.vehicle_on_bridge
        == fetch_sql_rows(bridges_sql.BRIDGE_VEHICLE_COUNT, data_dir)[0][0]
    )


def test_hotspot_and_grid_commands_accept_parameters(folders, files, command):
    zone_df = command("hotspot", samples=files["samples"], radius=150, min_vehicle_id=0)
    assert_matches_sql(
        zone_df.drop("zone_wkt"), hotspot_sql.POLLUTION_HOTSPOT_150, folders["tangled"]
    )
    assert zone_df.first().zone_wkt.startswith("POLYGON ((")

    inputs = {
        "samples": f"{folders['tangled']}/emissions.parquet",
        "bridges": files["bridges"],
    }
    pair_count_df = command("grid-count", **inputs)
    assert_matches_sql(
        pair_count_df, bridges_sql.BRIDGE_GRID_PAIR_COUNT, folders["tangled"]
    )
    assert (
        0
        < command("grid-count", **inputs, radius=30, cell_edge=10).first()[0]
        < pair_count_df.first()[0]
    )


def test_hotspot_without_chord_has_empty_zone(spark):
    df = samples(
        spark,
        [
            sample(lane="a", emits=9),
            sample(lane="b", pos=1),
            sample(lane="c", emits=99, pmx=0),
        ],
    )
    result = hotspot.find_hotspot(df)
    assert_rows(hotspot.summary(df, result), [("a", 45.0, None, 0, None)])
    assert (
        hotspot.get_sample_relations(df, result).isEmpty()
        and hotspot.farthest_samples(df, result).isEmpty()
    )


def test_unprojected_zone_does_not_contain_its_boundary(spark):
    def make_sample(vehicle, x, y, **overrides):
        return sample(vehicle, **overrides) | {"vehicle_x": x, "vehicle_y": y}

    df = samples(
        spark,
        [
            make_sample(1, 0, 0, pos=0),
            make_sample(0, 10, 0, pos=9),
            make_sample(2, 5, 2),
            make_sample(3, 5, 3),
            make_sample(4, None, 50),
        ],
    )
    relations_df = hotspot.get_sample_relations(
        df, hotspot.find_hotspot(df, 2.0, DEGREES)
    ).filter("vehicle_id > 0")
    expected = [
        (1, True, True, 0.0),
        (2, True, False, 2.0),
        (3, False, False, 3.0),
        (4, None, None, None),
    ]
    assert_rows(
        relations_df.select(
            "vehicle_id", "zone_intersects", "zone_contains", "distance_m"
        ),
        expected,
    )


def test_extract_bridges_rerun_writes_no_duplicates_and_reports_invalid_bridges(
    spark, folders, command, tmp_path
):
    unknown_city_df = command(
        "extract-bridges", map=folders["tangled"], city="Nowhere", output=tmp_path
    )
    assert unknown_city_df.filter("in_city").isEmpty()
    bridges_df = command(
        "extract-bridges", map=folders["tangled"], city=MAIN_CITY, output=tmp_path
    )
    assert {row.bridge_id for row in bridges_df.filter("in_city").collect()} == {
        10,
        12,
        13,
        14,
        16,
    }
    assert_rows(
        read_bridges(spark, f"{tmp_path}/features"),
        bridges_df.drop("in_city").collect(),
        tolerance=0,
    )
    invalid_df = city_bridges.read_invalid_bridges(spark, str(tmp_path)).select(
        "bridge_id", "status"
    )
    assert_rows(invalid_df, [(18, "missing_node"), (19, "too_short")])


def test_bridge_traffic_rebuilds_incomplete_export_and_reuses_complete_export(
    spark, folders, files, command, tmp_path
):
    line = {"type": "LineString", "coordinates": [[20.454, 44.797], [20.455, 44.797]]}
    write_files(
        tmp_path / "features" / "v0000000000-0000dead",
        {"part-0": [json.dumps({"id": 1, "geometry": line})]},
    )
    for _ in range(2):
        traffic_df = command(
            "bridge-traffic",
            map=folders["tangled"],
            samples=files["samples"],
            city=MAIN_CITY,
            output=tmp_path,
        )
        assert_matches_sql(
            traffic_df, street_map_sql.MAP_TO_BRIDGE_TRAFFIC, folders["tangled"]
        )
        assert len(VersionedDirectory(spark, f"{tmp_path}/features").paths()) == 1


def test_validation_preserves_all_rows_and_clean_rows_pass_revalidation(
    spark, folders, tmp_path
):
    samples_df = Tables(spark, folders["tangled"]).samples()
    assert_rows(
        validate(samples_df, str(tmp_path)).select(samples_df.columns),
        samples_df.collect(),
        tolerance=0,
    )
    clean_df = spark.read.parquet(
        str(next(Path(tmp_path).glob("*/shelf=clean")))
    ).select(samples_df.columns)
    assert_rows(
        with_validation_status(clean_df).select("verdict").distinct(), [("clean",)]
    )


def test_loading_streaming_and_query_commands(folders, files, command, tmp_path):
    data_dir = folders["tangled"]
    assert command(
        "load", "lanes", files=files["lanes"], output=tmp_path / "lanes"
    ).isEmpty()
    ranking_df = command(
        "stream", "hotspot-ranking", files=files["samples"], output=tmp_path / "live"
    )
    top_lane_df = ranking_df.filter("emission_rank = 1").select(
        "lane_id", "total_emission"
    )
    assert_matches_sql(top_lane_df, lanes_sql.TOP_EMISSION_LANE, data_dir)
    assert_matches_sql(
        command("query", "lane_extent", tables=data_dir),
        lanes_sql.LANE_EXTENT,
        data_dir,
    )
    lengths_df = command(
        "sql",
        "SELECT bridge_id, geo_length(coordinates) AS length_deg FROM bridges",
        tables=data_dir,
    )
    assert_matches_sql(
        lengths_df,
        f"SELECT bridge_id, length_deg FROM ({bridges_sql.BRIDGE_LENGTHS})",
        data_dir,
    )


def test_store_commands(folders, files, command, tmp_path):
    data_dir = folders["tangled"]
    window_args = "--box 20.455 44.797 20.465 44.803 --seconds 21600 36000".split()
    window_df = command(
        "window", *window_args, store=tmp_path / "store", samples=files["samples"]
    )
    assert window_df.count() == len(
        fetch_sql_rows(stores_sql.SPATIAL_STORE_WINDOW, data_dir)
    )

    load_stats_df = command(
        "load-new", files=files["samples"], output=tmp_path / "inbox"
    )
    assert_rows(
        load_stats_df.selectExpr("sum(row_count)"),
        fetch_sql_rows("SELECT count(*) FROM emissions", data_dir),
    )

    merge_stats_df = command(
        "merge-lanes",
        files=files["lanes"],
        start_from=files["lanes"],
        output=tmp_path / "lanes",
    )
    # Empty fields in updates are read as null, so a lane whose ID is the empty string can never be matched.
    expected_sql = """
        SELECT if(lane_id = '', 'kept', 'updated'), count(DISTINCT (lane_id, interval_begin)) FROM lane_stats
        WHERE lane_id IS NOT NULL AND interval_begin IS NOT NULL GROUP BY ALL"""
    assert_rows(merge_stats_df, fetch_sql_rows(expected_sql, data_dir))
