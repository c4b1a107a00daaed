"""Export major-road bridges from a street map and compute traffic statistics around them."""

from pyspark.sql import DataFrame, SparkSession

from roadplume.analytics.bridge_traffic import compute_exact_traffic
from roadplume.analytics.bridges import BRIDGE_RADIUS, lengths
from roadplume.analytics.places import find_city, flag_bridges_in_city
from roadplume.analytics.ways import is_major_bridge, is_valid_way
from roadplume.functions.frame import CITY_FRAME, Frame
from roadplume.runtime import run_concurrently, materialize
from roadplume.sources.features import export_bridges, read_exported_bridges
from roadplume.sources.tables import StreetMap
from roadplume.sources.versions import VersionedDirectory


def export(bridge_ways: DataFrame, output_dir: str) -> DataFrame:
    """Publish valid resolved ways to `output_dir`/features and invalid ones to `output_dir`/unsound."""
    ways = bridge_ways.selectExpr(
        "way_id AS bridge_id", "status", "coordinates", "tags AS properties"
    )
    with VersionedDirectory(
        ways.sparkSession, f"{output_dir}/unsound"
    ).publish() as path:
        ways.filter(~is_valid_way()).drop("coordinates").write.parquet(path)
    bridges = ways.filter(is_valid_way()).drop("status")
    export_bridges(bridges, f"{output_dir}/features")
    return bridges


def read_invalid_bridges(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the bridge ways rejected by the latest export, including their `status`."""
    return spark.read.parquet(
        VersionedDirectory(spark, f"{output_dir}/unsound").latest()
    )


def extract_bridges(street_map: StreetMap, city: str, output_dir: str) -> DataFrame:
    """Export bridges both inside and outside the city, and return them with an `in_city` flag."""
    city_match = find_city(street_map, city, also_resolve=is_major_bridge())
    return flag_bridges_in_city(
        *run_concurrently(
            lambda: export(city_match.ways, output_dir), city_match.area_index
        )
    )


def compute_bridge_traffic(
    street_map: StreetMap,
    samples: DataFrame,
    city: str,
    output_dir: str,
    radius: float = BRIDGE_RADIUS,
    frame: Frame = CITY_FRAME,
) -> DataFrame:
    """Return the name, length and traffic statistics of each bridge in the city, using the export in `output_dir`.

    On restart, a completed export is reused and an incomplete one is rerun.
    """
    spark = samples.sparkSession
    features_dir = f"{output_dir}/features"
    city_match = find_city(street_map, city, also_resolve=is_major_bridge())

    def get_or_create_export() -> DataFrame:
        if not VersionedDirectory(spark, features_dir).paths():
            export(city_match.ways, output_dir)
        return materialize(read_exported_bridges(spark, features_dir))

    all_bridges, boundary_index = run_concurrently(
        get_or_create_export, city_match.area_index
    )
    bridges = materialize(
        flag_bridges_in_city(all_bridges, boundary_index).filter("in_city")
    )
    report = lengths(bridges, frame).join(
        compute_exact_traffic(samples, bridges, radius, frame), "bridge_id"
    )
    return report.select(
        "bridge_id",
        "bridge_name",
        "length_m",
        "sample_count",
        "vehicle_count",
        "avg_vehicle_speed",
    )
