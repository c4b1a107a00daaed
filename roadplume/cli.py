"""Run the traffic, emission and street-map jobs from a shell or with spark-submit."""

from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadplume.analytics import bridge_traffic, hotspot, samples, views
from roadplume.analytics.bridges import BRIDGE_RADIUS, get_buffer_cells
from roadplume.analytics.cells import with_cell_attributes
from roadplume.analytics.lanes import ZONE_RADIUS
from roadplume.analytics.longest_bridge import NEAR_DEGREES
from roadplume.functions.frame import CITY_FRAME, DEGREES, Frame
from roadplume.functions.hexgrid import CITY_GRID, HexGrid
from roadplume.jobs import city_bridges, city_report, scenarios
from roadplume.jobs.city_extracts import CityExtracts
from roadplume.plans.catalog import discover_queries
from roadplume.runtime import session_builder, write_table
from roadplume.schemas import LANE_STATS, SAMPLES, SHAPES
from roadplume.sources.delimited import load_csv_files
from roadplume.sources.features import load_feature_files
from roadplume.sources.inputs import (
    read_bridges,
    read_lane_stats,
    read_samples,
    read_street_map,
)
from roadplume.sources.lane_store import LaneStore
from roadplume.sources.map_xml import load_map_files
from roadplume.sources.sample_inbox import IncrementalSampleTable
from roadplume.sources.sample_store import MapWindow, SampleStore
from roadplume.sources.tables import Tables
from roadplume.streaming.feeds import AVAILABLE_NOW_TRIGGER, read_file_stream
from roadplume.streaming.lanes import HotspotRanking, LaneEmissions, SlowTraffic
from roadplume.streaming.spatial import BridgeTraffic, ZoneVisits
from roadplume.streaming.vehicles import DeduplicatedSamples, VehiclePositions

_OPTION_HELP = {
    "samples": "semicolon CSV files of vehicle samples, or a .parquet table",
    "lanes": "semicolon CSV files of lane statistics, or a .parquet table",
    "bridges": "GeoJSON files, an export folder, or a .parquet table",
    "map": ".osm files, or a folder with the five osm_*.parquet tables",
    "city": "the exact name tag of the city",
    "files": "the folder of input files",
    "tables": "a folder of Parquet tables",
    "store": "the folder of the sample store",
    "output": "the folder to publish to; earlier content is superseded, not deleted",
}

_STREAMS = {
    "lane-emissions": lambda spark, args: LaneEmissions(spark, args.output),
    "hotspot-ranking": lambda spark, args: HotspotRanking(spark, args.output),
    "distinct-samples": lambda spark, args: DeduplicatedSamples(spark, args.output),
    "vehicle-positions": lambda spark, args: VehiclePositions(spark, args.output),
    "bridge-traffic": lambda spark, args: BridgeTraffic(
        read_bridges(spark, _get_join_arg(args)),
        args.output,
        grid=HexGrid(frame=args.frame),
    ),
    "zone-visits": lambda spark, args: ZoneVisits(
        spark.read.schema(SHAPES).parquet(_get_join_arg(args)), args.output
    ),
    "slow-traffic": lambda spark, args: SlowTraffic(spark, args.output),
}


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the hotspot, lane and longest-bridge reports."""
    options = {
        "radius": args.radius,
        "bridge_distance": args.bridge_distance,
        "frame": args.frame,
    }
    paths = args.samples, args.lanes, args.bridges, args.output
    return city_report.run_on_files(spark, *paths, args.multi_line, **options)


def _run_hotspot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the most polluted lane, its zone polygon and the vehicles in it."""
    samples_df = read_samples(spark, args.samples)
    return hotspot.summary(
        samples_df,
        hotspot.find_hotspot(samples_df, args.radius, args.frame),
        args.min_vehicle_id,
    )


def _run_grid_count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the samples that share a grid cell with a bridge's buffer."""
    count_fn = (
        bridge_traffic.grid_traffic
        if args.per_bridge
        else bridge_traffic.grid_pair_count
    )
    grid = HexGrid(args.cell_edge, args.frame)
    return count_fn(
        read_samples(spark, args.samples),
        read_bridges(spark, args.bridges),
        args.radius,
        grid,
    )


def _run_extract_bridges(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a map's major-road bridges as GeoJSON and flag those in a city."""
    bridges_df = city_bridges.extract_bridges(
        read_street_map(spark, args.map), args.city, args.output
    )
    print(
        f"Left out as unsound: {city_bridges.read_invalid_bridges(spark, args.output).count()} bridge ways"
    )
    return bridges_df


def _run_bridge_traffic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract a city's bridges from a map and compute the traffic around them."""
    street_map = read_street_map(spark, args.map)
    samples_df = read_samples(spark, args.samples)
    return city_bridges.compute_bridge_traffic(
        street_map, samples_df, args.city, args.output, args.radius, args.frame
    )


def _run_split_map(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a map and write one extract per city."""
    extracts = CityExtracts(spark, args.output)
    extracts.write(read_street_map(spark, args.map))
    return extracts.inventory().groupBy("city_kind", "city_id", "element_kind").count()


def _run_compare_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the sample files of a second simulation run with the baseline run, per lane."""
    comparison = scenarios.compare_with_files(
        read_samples(spark, args.samples), args.files, args.output
    )
    print(f"Left out as damaged: {comparison.rejects.count()} lines")
    return comparison.rows


def _run_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load text files into typed tables and show the rejected records."""
    if args.kind in ("samples", "lanes"):
        return load_csv_files(
            spark,
            args.files,
            SAMPLES if args.kind == "samples" else LANE_STATS,
            args.output,
        ).rejects
    return (load_feature_files if args.kind == "bridges" else load_map_files)(
        spark, args.files, args.output
    ).rejects


def _run_load_new(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load the sample files that have not been ingested yet."""
    table = IncrementalSampleTable(spark, args.output)
    table.load_new_files(args.files)
    return table.summary()


def _run_merge_lanes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert new and corrected measurements from CSV files into the stored lane table."""
    store = LaneStore(spark, args.output)
    if args.start_from:
        store.create(read_lane_stats(spark, args.start_from))
    store.merge_files(args.files)
    return store.read().groupBy("outcome").count()


def _run_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate samples and split them into clean and quarantine tables."""
    return samples.summarize_validation(
        samples.validate(read_samples(spark, args.samples), args.output)
    )


def _run_window(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the sample store by bounding box and time range, writing it first if --samples is given."""
    store = SampleStore(spark, args.store)
    if args.samples:
        store.write(read_samples(spark, args.samples))
    return store.read(MapWindow(*args.box, *args.seconds))


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a stored table up to date with the sample files that arrive in a folder."""
    job = _STREAMS[args.table](spark, args)
    streams = [read_file_stream(spark, args.files, SAMPLES, args.format)]
    if isinstance(job, SlowTraffic):
        streams.append(
            read_file_stream(spark, _get_join_arg(args), LANE_STATS, args.format)
        )
    job.start(
        *streams,
        trigger={"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return job.read()


def _get_join_arg(args: Namespace) -> str:
    if not args.join:
        raise SystemExit(f"{args.table} needs --join")
    return args.join


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the named views, with the geo_ functions available."""
    tables = Tables(spark, args.tables)
    extra_tables = {
        "lane_stats": tables.lane_stats(),
        "bridges": tables.bridges(),
        "shapes": tables.shapes(),
    }
    grid = HexGrid(frame=args.frame)
    bridge_cells_df = with_cell_attributes(
        get_buffer_cells(extra_tables["bridges"], grid=grid), grid
    )
    views.register_views(
        tables.samples(), grid, bridge_cells=bridge_cells_df, **extra_tables
    )
    if any(name in args.text.lower() for name in views.PLACE_VIEWS):
        views.register_place_views(
            tables.samples(), extra_tables["bridges"], args.radius, args.frame
        )
    return spark.sql(args.text)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query."""
    return discover_queries()[args.name](spark, args.tables)


def _parse_frame(text: str) -> Frame:
    return DEGREES if text == "degrees" else Frame.around(*map(float, text.split(",")))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="roadplume", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str,
        handler: Callable,
        *required: str,
        radius: float = 0.0,
        with_frame: bool = False,
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=ArgumentDefaultsHelpFormatter
        )
        command.set_defaults(run=handler)
        for option in required:
            command.add_argument(
                f"--{option}", required=True, help=_OPTION_HELP[option]
            )
        if radius:
            command.add_argument(
                "--radius", type=float, default=radius, help="in the units of the frame"
            )
        if radius or with_frame:
            frame_help = "'LON,LAT' to measure metres around that point, or 'degrees' for unprojected coordinates"
            command.add_argument(
                "--frame", type=_parse_frame, default=CITY_FRAME, help=frame_help
            )
        command.add_argument(
            "--save", help="a new Parquet folder for the whole result that is shown"
        )
        return command

    command = add(
        "report",
        _run_report,
        "samples",
        "lanes",
        "bridges",
        "output",
        radius=ZONE_RADIUS,
    )
    command.add_argument(
        "--bridge-distance", type=float, default=NEAR_DEGREES, help="in degrees"
    )
    command.add_argument(
        "--multi-line", action="store_true", help="CSV fields may hold line breaks"
    )

    command = add("hotspot", _run_hotspot, "samples", radius=ZONE_RADIUS)
    command.add_argument(
        "--min-vehicle-id", type=int, default=1, help="lower ids are not counted"
    )

    command = add(
        "grid-count", _run_grid_count, "samples", "bridges", radius=BRIDGE_RADIUS
    )
    command.add_argument(
        "--cell-edge",
        type=float,
        default=CITY_GRID.edge,
        help="in the units of the frame",
    )
    command.add_argument(
        "--per-bridge",
        action="store_true",
        help="give samples and vehicles for each bridge",
    )

    add("extract-bridges", _run_extract_bridges, "map", "city", "output")
    add(
        "bridge-traffic",
        _run_bridge_traffic,
        "map",
        "samples",
        "city",
        "output",
        radius=BRIDGE_RADIUS,
    )
    add("split-map", _run_split_map, "map", "output")
    add("compare-runs", _run_compare_runs, "samples", "files", "output")
    add("load", _run_load, "files", "output").add_argument(
        "kind", choices=["samples", "lanes", "bridges", "map"]
    )
    add("load-new", _run_load_new, "files", "output")
    add("merge-lanes", _run_merge_lanes, "files", "output").add_argument(
        "--start-from", help=_OPTION_HELP["lanes"]
    )
    add("validate", _run_validate, "samples", "output")

    command = add("window", _run_window, "store")
    command.add_argument("--samples", help=_OPTION_HELP["samples"])
    command.add_argument(
        "--box",
        required=True,
        type=float,
        nargs=4,
        metavar=("WEST", "SOUTH", "EAST", "NORTH"),
    )
    command.add_argument(
        "--seconds", required=True, type=float, nargs=2, metavar=("BEGIN", "END")
    )

    command = add("stream", _run_stream, "files", "output", with_frame=True)
    command.add_argument("table", choices=_STREAMS)
    command.add_argument(
        "--join",
        help="the bridges, the shapes table or the folder of arriving lane statistics",
    )
    command.add_argument(
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="of the arriving files",
    )
    command.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of catching up",
    )

    add("sql", _sql, "tables", radius=ZONE_RADIUS).add_argument("text")

    command = add("query", _run_query, "tables")
    command.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:32} {query.__doc__}" for name, query in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result_df = args.run(session_builder().getOrCreate(), args)
    (write_table(result_df, args.save) if args.save else result_df).show(truncate=100)
