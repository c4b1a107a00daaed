"""Build the city traffic report, covering the pollution hotspot, lane traffic and the longest bridge."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, min_by, when

from roadplume.analytics import hotspot, lanes, longest_bridge
from roadplume.analytics.samples import IDENTITY_COLUMNS
from roadplume.functions.frame import CITY_FRAME, Frame
from roadplume.functions.readings import (
    DRIVING_COLUMNS,
    POLLUTANT_COLUMNS,
    all_not_null,
)
from roadplume.operators.ranking import with_rank
from roadplume.runtime import run_concurrently, materialize, write_table
from roadplume.sources.inputs import read_bridges, read_lane_stats, read_samples
from roadplume.sources.versions import VersionedDirectory


def run(
    samples: DataFrame,
    lane_stats: DataFrame,
    bridges: DataFrame,
    output: str,
    radius: float = lanes.ZONE_RADIUS,
    bridge_distance: float = longest_bridge.NEAR_DEGREES,
    frame: Frame = CITY_FRAME,
    top_n: int = 20,
) -> DataFrame:
    """Publish every section of the report as a Parquet table under `output` and return its one-row summary.

    `radius` is in the units of the frame and `bridge_distance` in degrees. The inputs are usually text files, so
    they are materialized in columnar form to avoid parsing them again for each section.
    """
    pruned_samples = samples.select(
        *IDENTITY_COLUMNS,
        "lane_id",
        "vehicle_pos",
        *POLLUTANT_COLUMNS,
        *DRIVING_COLUMNS,
    )
    samples, lane_stats, bridge = run_concurrently(
        partial(materialize, pruned_samples),
        partial(materialize, lane_stats),
        partial(longest_bridge.find_longest, bridges),
    )
    polluting_lanes = materialize(
        lanes.filter_polluting_lanes(lanes.aggregate_pollutants_by_lane(samples))
    )
    hotspot_zone = hotspot.find_hotspot_from_totals(
        polluting_lanes, samples, radius, frame
    )
    section_builders = {
        "hotspot": lambda: hotspot.summary(samples, hotspot_zone),
        "lanes_by_emission": lambda: with_rank(
            polluting_lanes, lanes.emission_sort_order(), "emission_rank"
        ),
        "lanes_by_vehicles": lambda: lanes.rank_by_vehicle_count(lane_stats, samples),
        "lane_summary": lambda: hotspot.build_lane_report(
            lane_stats, samples, hotspot_zone
        ),
        "zone_lane_preview": lambda: hotspot.preview_lane_metrics(
            lane_stats, samples, hotspot_zone, top_n
        ),
        "farthest_samples": lambda: hotspot.farthest_samples(
            samples, hotspot_zone, top_n
        ),
        "bridge_vehicles": lambda: longest_bridge.compute_vehicle_stats(
            samples, bridge, bridge_distance
        ),
    }
    with VersionedDirectory(samples.sparkSession, output).publish() as path:

        def write_section(name: str) -> DataFrame:
            return write_table(section_builders[name](), f"{path}/{name}")

        sections = dict(
            zip(
                section_builders,
                run_concurrently(
                    *(partial(write_section, name) for name in section_builders)
                ),
            )
        )
        longest_bridge.get_top_waiting_vehicles(
            sections["bridge_vehicles"], top_n
        ).write.parquet(f"{path}/longest_waits")
        return write_table(_build_summary(sections, bridge), f"{path}/summary")


def run_on_files(
    spark: SparkSession,
    samples: str,
    lane_stats: str,
    bridges: str,
    output: str,
    multi_line: bool = False,
    **options,
) -> DataFrame:
    """Read the inputs from semicolon-delimited CSV and GeoJSON files, or from Parquet tables, and call `run`."""
    measurements = read_samples(spark, samples, multi_line), read_lane_stats(
        spark, lane_stats, multi_line
    )
    return run(*measurements, read_bridges(spark, bridges), output, **options)


def _build_summary(
    sections: dict[str, DataFrame], bridge: longest_bridge.Bridge
) -> DataFrame:
    def scalar_subquery(section: str, agg_expr: Column) -> Column:
        return sections[section].agg(agg_expr).scalar()

    busiest_lane_id = min_by(
        "lane_id", when(all_not_null("lane_id"), col("vehicle_rank"))
    )
    zone_summary = sections["hotspot"].agg(
        first("lane_id").alias("hotspot_lane"),
        first("zone_area").alias("zone_area"),
        coalesce(first("vehicle_count"), lit(0)).alias("zone_vehicles"),
    )
    return zone_summary.withColumns(
        {
            "farthest_distance": scalar_subquery(
                "farthest_samples", F.max("distance_m")
            ),
            "busiest_lane": scalar_subquery("lanes_by_vehicles", busiest_lane_id),
            "reported_lanes": scalar_subquery("lane_summary", count("*")),
            "longest_bridge_id": bridge.id_column(),
            "vehicle_on_bridge": scalar_subquery("bridge_vehicles", count("*")),
        }
    )
