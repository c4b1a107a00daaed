"""Tests for loaders, exports and stores. The malformed input lines are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadplume.analytics.ways import build_way_lines
from roadplume.schemas import LANE_STATS, SAMPLES
from roadplume.sources import delimited, features, map_xml
from roadplume.sources.inputs import read_bridges
from roadplume.sources.lane_store import LaneStore
from roadplume.sources.sample_inbox import IncrementalSampleTable
from roadplume.sources.sample_store import MapWindow, SampleStore
from roadplume.sources.versions import VersionedDirectory
from tests.builders import sample, samples, table, write_files
from tests.compare import assert_rows

SMALL_SCHEMA = (
    StructType().add("id", "integer").add("name", "string").add("value", "double")
)
LINE_GEOMETRY = {
    "type": "LineString",
    "coordinates": [[20.123456789012345, 44.0], [1e-7, -2.0]],
}


def test_interrupted_publish_is_ignored_and_no_files_are_deleted(spark, tmp_path):
    versions = VersionedDirectory(
        spark, write_files(tmp_path, {"notes.txt": ["keep me"]})
    )
    with pytest.raises(FileNotFoundError):
        versions.latest()
    with versions.publish() as first_path:
        spark.range(1).write.parquet(first_path)
    with pytest.raises(KeyboardInterrupt), versions.publish() as interrupted_path:
        spark.range(2).write.parquet(interrupted_path)
        raise KeyboardInterrupt
    assert versions.latest() == first_path
    with versions.publish() as second_path:
        spark.range(3).write.parquet(second_path)
    assert versions.paths() == [second_path, first_path]
    assert (tmp_path / "notes.txt").exists() and Path(interrupted_path).exists()


@pytest.mark.parametrize("breaks", [[], ["two\nlines", "return\r\nfirst\r"]])
def test_csv_round_trip_preserves_values(spark, tmp_path, breaks):
    texts = [
        "",
        " padded ",
        'say "a;b"',
        "back\\slash\\",
        "#1",
        "Ж",
        "null",
        None,
        *breaks,
    ]
    samples_df = samples(
        spark,
        [
            {},
            *(
                sample(2**62, 0.1, 1 / 3, -7e5, text, 1e-30, route=text)
                for text in texts
            ),
        ],
    )
    delimited.write_csv(samples_df, str(tmp_path / "csv"))
    restored_df = delimited.read_csv(
        spark, str(tmp_path / "csv"), SAMPLES, multi_line=bool(breaks)
    )
    assert_rows(restored_df, samples_df.collect(), tolerance=0)


def test_malformed_csv_lines_are_retained_and_flagged(spark, tmp_path):
    valid = {
        '1;"a;""b""";-1.5e1': (1, 'a;"b"', -15.0),
        '"+2"; b ;': (2, " b ", None),
        ';"";': (None, None, None),
    }
    malformed = {
        "id;name;value": (None, "name", None),
        "3;c": (3, "c", None),
        "4;d;1;extra": (4, "d", 1.0),
        "5.0;e;1,5": (None, "e", None),
        "2147483648;f;.5": (None, "f", 0.5),
        "  ": (None, None, None),
    }
    file_name = "a+b 100%.csv"
    input_dir = write_files(
        tmp_path / "in",
        {file_name: ["", *valid, "", *malformed], "header only.csv": ["1;a;1"]},
    )
    result = delimited.load_csv_files(
        spark, input_dir, SMALL_SCHEMA, str(tmp_path / "out")
    )
    assert_rows(
        result.rows,
        [
            (file_name, *row, line in malformed)
            for line, row in (valid | malformed).items()
        ],
    )
    assert_rows(result.rejects, [(file_name, line) for line in malformed])


def test_split_csv_read_skips_only_headers_and_preserves_line_order(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    configure({"spark.sql.files.openCostInBytes": "1"})
    line_counts = {"a.csv": 300, "b.csv": 3, "c.csv": 4}
    input_dir = write_files(
        tmp_path,
        {
            name: [f"{n};x;1" for n in range(count)]
            for name, count in line_counts.items()
        },
    )
    rows = (
        delimited.read_csv_strict(spark, input_dir, SMALL_SCHEMA)
        .orderBy("file_name", "split_start", "line_no")
        .collect()
    )
    assert [(row.file_name, row.id) for row in rows] == [
        (name, n) for name in line_counts for n in range(1, line_counts[name])
    ]
    assert len({row.split_start for row in rows}) > 2


def test_loads_features_from_json_arrays_and_json_lines(spark, tmp_path):
    named_feature = json.dumps(
        {
            "type": "Feature",
            "id": 7,
            "geometry": LINE_GEOMETRY,
            "properties": {"name": ' Ж "x" '},
        }
    )
    minimal_feature = json.dumps(
        {"type": "Feature", "geometry": LINE_GEOMETRY, "properties": None}
    )
    point_feature = json.dumps(
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [1, 2]}}
    )
    lines = [
        f" [{named_feature}, {minimal_feature}, {point_feature}, 5][{named_feature}]",
        f"{minimal_feature} trailing",
        "",
        "[]",
        "]",
        named_feature[:-1],
        f"[{named_feature},",
    ]
    input_dir = write_files(
        tmp_path / "in",
        {"f.json": [*lines, json.dumps({"type": "Other", "geometry": LINE_GEOMETRY})]},
    )

    result = features.load_feature_files(spark, input_dir, str(tmp_path / "out"))
    row_without_id = ("f.json", None, LINE_GEOMETRY["coordinates"], None)
    assert_rows(
        result.rows,
        [
            ("f.json", 7, LINE_GEOMETRY["coordinates"], {"name": ' Ж "x" '}),
            row_without_id,
            row_without_id,
        ],
        0,
    )
    expected_reject_counts = [
        ("unreadable", 4),
        ("no_usable_line", 1),
        ("no_feature", 1),
    ]
    assert_rows(result.rejects.groupBy("problem").count(), expected_reject_counts)
    with pytest.warns(UserWarning, match="Skipped 5 .* f.json"):
        ids = [row.bridge_id for row in read_bridges(spark, input_dir).collect()]
    assert len(set(ids)) == 3 and 7 in ids


def test_distinct_features_with_duplicate_id_get_unique_ids(spark, tmp_path):
    other_geometry = {"type": "LineString", "coordinates": [[1, 2], [3, 4]]}
    first, second = (
        json.dumps({"type": "Feature", "id": 1, "geometry": line})
        for line in (LINE_GEOMETRY, other_geometry)
    )
    input_dir = write_files(
        tmp_path, {"a.json": [first], "b.json": [second], "c.json": [first]}
    )
    ids = [row.bridge_id for row in read_bridges(spark, input_dir).collect()]
    assert len(ids) == len(set(ids)) == 2 and 1 in ids


def test_pretty_printed_feature_file_is_skipped_with_warning(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "pretty.json": [
                json.dumps({"type": "Feature", "geometry": LINE_GEOMETRY}, indent=1)
            ]
        },
    )
    with pytest.warns(UserWarning, match="pretty.json"):
        assert read_bridges(spark, input_dir).isEmpty()


def test_export_is_valid_geojson_and_supersedes_previous_version(spark, tmp_path):
    schema = "bridge_id long, coordinates array<array<double>>, properties map<string,string>"
    tags = {"name": ' Ж "x" \\ \n'}
    bridges_df = table(
        spark,
        [
            (1, LINE_GEOMETRY["coordinates"], tags),
            (2, LINE_GEOMETRY["coordinates"], None),
            (3, None, tags),
        ],
        schema,
    )
    path = features.export_bridges(bridges_df, str(tmp_path))
    exported = [
        json.loads(line)
        for file in Path(path).glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(exported, key=lambda feature: feature["id"]) == [
        {"type": "Feature", "id": 1, "geometry": LINE_GEOMETRY, "properties": tags},
        {"type": "Feature", "id": 2, "geometry": LINE_GEOMETRY, "properties": {}},
    ]
    for subset_df in (bridges_df.filter("bridge_id = 1"), bridges_df.limit(0)):
        features.export_bridges(subset_df, str(tmp_path))
        assert_rows(
            features.read_exported_bridges(spark, str(tmp_path)),
            subset_df.collect(),
            tolerance=0,
        )


def test_load_map_files_parses_valid_elements_and_rejects_invalid_lines(
    spark, tmp_path
):
    valid = {
        "  <node lon='1.5' version='2' id='-1' lat='n/a' />": (
            "node",
            -1,
            1.5,
            None,
            None,
            None,
            {},
        ),
        '<way id="2"><nd ref="9"/><tag k="a" v="1"/><nd ref="8"/><tag k="a" v=" &#1046; &amp; > "/></way>': (
            ("way", 2, None, None, [9, 8], None, {"a": " Ж & > "})
        ),
        '<way id="2" lon="3"/>': ("way", 2, None, None, [], None, {}),
        '<relation id="3"><member type="way" ref="2" role=""/><tag k="b" v=""/></relation>': (
            ("relation", 3, None, None, None, ["way:2:"], {"b": ""})
        ),
    }
    malformed = [
        '<way id="4"><nd ref="1"/>',
        '<node id="5"/><node id="6"/>',
        '<node id="7"/> x',
    ]
    malformed += [
        '<node id="8" a="&"/>',
        '<way id="9"></way><way id="10"></way>',
        '<way id="11"><nd></way>',
    ]
    invalid_id_lines = ["<node/>", '<node lat="1" lon="1"/>', '<node id="1.5"/>']
    lines = [
        "<osm>",
        *valid,
        *malformed,
        *invalid_id_lines,
        '<nodes id="1"/>',
        "</osm>",
    ]
    input_dir = write_files(tmp_path / "in", {"m.osm": lines})
    result = map_xml.load_map_files(spark, input_dir, str(tmp_path / "out"))
    assert_rows(result.rows, valid.values())
    assert_rows(result.rejects.select("line_text"), zip(malformed + invalid_id_lines))
    assert {path.name for path in tmp_path.glob("out/*/[a-z]*")} == {
        "nodes",
        "ways",
        "relations",
        "rejects",
    }


@pytest.mark.parametrize("split_bytes", ["25", "150", "1m"])
def test_multiline_osm_document_is_parsed_regardless_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    document = """<?xml version="1.0"?><osm>
        <node id="1" lon="20" lat="44"/> <node id="2" lon="20" lat="45"/> <node id="2" lon="20" lat="45"/>
        <node id="3" lon="" lat="45"/>
        <way id="1">
            <nd ref="2"/>
            <nd ref="1"/>
        </way>
        <way id="2"><nd ref="1"/><nd ref="3"/></way>
        <relation id="1"><member type="node" ref="1" role=""/><member type="way" ref="1" role="a:b"/></relation>
    </osm>"""
    street_map = map_xml.to_street_map(
        map_xml.read_map_documents(spark, write_files(tmp_path, {"m.osm": [document]}))
    )
    lines_df = build_way_lines(street_map).select("way_id", "status", "coordinates")
    assert_rows(
        lines_df,
        [(1, "sound", [[20.0, 45.0], [20.0, 44.0]]), (2, "missing_node", None)],
    )
    assert_rows(street_map.members, [(1, 1, 1, "a:b")])


def test_sample_files_are_loaded_exactly_once_despite_redelivery_and_interruption(
    spark, tmp_path
):
    files = {
        "a[1].csv": ["h", "5;0;1.5", "5;0;1.5", "x;0;2"],
        "b.csv": ["h"],
        "c.csv": ["h", "9"],
        "d.csv": ["h", "1"],
    }
    landing_dir = tmp_path / "landing"
    sample_table = IncrementalSampleTable(spark, str(tmp_path / "store"))
    assert sample_table.summary().isEmpty()
    write_files(
        landing_dir / "monday", {name: files[name] for name in ("a[1].csv", "b.csv")}
    )
    assert sample_table.load_new_files(str(landing_dir)) == 2

    write_files(landing_dir / "tuesday", files)
    write_files(landing_dir / "wednesday", files)
    sample_table.rows().write.parquet(
        str(tmp_path / "store" / "v0000000001-0000dead" / "rows")
    )
    assert sample_table.load_new_files(str(landing_dir), files_per_load=1) == 2
    assert sample_table.load_new_files(str(landing_dir)) == 0
    expected = [
        (3, 5.0, 5.0, 5.0),
        (0, None, None, None),
        (1, 9.0, 9.0, None),
        (1, 1.0, 1.0, None),
    ]
    assert_rows(
        sample_table.summary(), [(name, *stats) for name, stats in zip(files, expected)]
    )


def test_loaded_file_manifest_is_compacted(spark, tmp_path):
    file_names = [f"{i}.csv" for i in range(6)]
    sample_table = IncrementalSampleTable(spark, str(tmp_path / "store"), merge_at=3)
    landing_dir = write_files(
        tmp_path / "landing", {name: ["h", "1"] for name in file_names}
    )
    sample_table.files().write.parquet(
        str(tmp_path / "store" / "record" / "v0000000009-0000dead")
    )
    assert sample_table.load_new_files(landing_dir, files_per_load=1) == 6
    assert (
        len({path.rpartition("/")[0] for path in sample_table.files().inputFiles()})
        == 2
    )
    assert sample_table.load_new_files(landing_dir) == 0
    assert_rows(
        sample_table.summary().select("file_name", "row_count"),
        [(name, 1) for name in file_names],
    )


def make_lane_measurement(lane_id, entered, **overrides):
    return {
        "lane_id": lane_id,
        "interval_begin": 0.0,
        "lane_entered": entered,
        **overrides,
    }


def make_lane_csv_line(lane_id, entered):
    return ";".join(
        str(make_lane_measurement(lane_id, entered).get(name, ""))
        for name in LANE_STATS.names
    )


def test_lane_upsert_replaces_whole_rows_and_is_idempotent(spark, tmp_path):
    store = LaneStore(spark, str(tmp_path / "store"))
    initial_rows = [
        make_lane_measurement("a", 1, interval_id="x"),
        make_lane_measurement("a", 9),
        make_lane_measurement("b", 2, lane_left=5),
        {},
    ]
    store.create(table(spark, initial_rows, LANE_STATS))
    files = {
        "1.csv": [
            "h",
            make_lane_csv_line("c", 1),
            make_lane_csv_line("c", 2),
            make_lane_csv_line("b", 8),
        ],
        "2.csv": ["h", make_lane_csv_line("b", "")],
        "3.csv": ["h", make_lane_csv_line("c", "n/a"), make_lane_csv_line("", 1)],
    }
    input_dir = write_files(tmp_path / "in", files)
    for _ in range(2):
        store.merge_files(input_dir)
        stored_df = store.read().select(
            "lane_id", "lane_entered", "lane_left", "outcome"
        )
        assert_rows(
            stored_df,
            [
                ("a", 1, None, "kept"),
                ("b", None, None, "updated"),
                ("c", 2, None, "inserted"),
            ],
        )
    assert_rows(store.quarantine().select("problem"), [("damaged",), ("no_key",)])


def test_merge_rewrites_only_affected_partitions_and_create_resets_store(
    spark, tmp_path
):
    store = LaneStore(spark, str(tmp_path / "store"))
    store.create(
        table(
            spark,
            [
                make_lane_measurement("a", 1),
                make_lane_measurement("a", 2, interval_begin=-5.0),
            ],
            LANE_STATS,
        )
    )
    store.merge_files(
        write_files(tmp_path / "in", {"1.csv": ["h", make_lane_csv_line("a", 3)]})
    )
    assert [path.name for path in tmp_path.glob("store/*/merged/day=*")] == ["day=0"]
    assert_rows(
        store.read().select("lane_entered", "outcome"), [(3, "updated"), (2, "kept")]
    )
    store.create(table(spark, [], LANE_STATS))
    assert store.read().isEmpty()


def test_map_window_read_prunes_partitions_and_returns_matching_rows(spark, tmp_path):
    positions = [
        (t, x, y)
        for t in (-1.0, 100.0, 21600.0, None)
        for x in (-0.125, 0.1, 0.25, None)
        for y in (0.0, 3.0)
    ]
    samples_df = samples(
        spark,
        [
            dict(zip(("timestep_time", "vehicle_x", "vehicle_y"), position))
            for position in positions * 2
        ],
    )
    store = SampleStore(spark, str(tmp_path))
    store.write(samples_df)
    assert_rows(store.read(), samples_df.collect())

    # Write a corrupt file to a partition outside the window to verify that the partition is never read.
    (
        next(tmp_path.glob("*/*/period=0/sheet_x=2/sheet_y=0")) / "part-garbage.parquet"
    ).write_text("garbage")
    in_window = (
        col("vehicle_x").isin(-0.125, 0.1)
        & (col("vehicle_y") == 0)
        & (col("timestep_time") < 21600)
    )
    assert_rows(
        store.read(MapWindow(-0.125, 0, 0.1, 1, -1, 21600)),
        samples_df.filter(in_window).collect(),
    )
    with pytest.raises(AnalysisException):
        SampleStore(spark, str(tmp_path), sheet_degrees=1).read()
