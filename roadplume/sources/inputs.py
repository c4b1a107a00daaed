"""Read job inputs as Parquet if the path ends in `.parquet`, otherwise in the input's text format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadplume.schemas import BRIDGE_FEATURES, LANE_STATS, SAMPLES
from roadplume.sources.delimited import read_csv
from roadplume.sources.features import parse_bridge_lines, read_bridge_features
from roadplume.sources.map_xml import read_map_documents, to_street_map
from roadplume.sources.tables import StreetMap, Tables
from roadplume.sources.versions import VersionedDirectory


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_parquet_or_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(path)
        if _is_parquet_path(path)
        else read_csv(spark, path, schema, multi_line)
    )


def read_samples(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    return _read_parquet_or_csv(spark, path, SAMPLES, multi_line)


def read_lane_stats(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    return _read_parquet_or_csv(spark, path, LANE_STATS, multi_line)


def read_bridges(spark: SparkSession, path: str) -> DataFrame:
    """Read bridges with a valid LineString from a feature table, GeoJSON files or a directory's latest export."""
    if _is_parquet_path(path):
        return parse_bridge_lines(spark.read.schema(BRIDGE_FEATURES).parquet(path))
    return parse_bridge_lines(
        read_bridge_features(spark, VersionedDirectory(spark, path).paths()[:1] or path)
    )


def read_street_map(spark: SparkSession, path: str) -> StreetMap:
    """Read a street map from XML files (`.osm` or `.xml`, globs allowed) or a directory of the five map tables."""
    if path.endswith((".osm", ".xml")):
        return to_street_map(read_map_documents(spark, path))
    return Tables(spark, path).street_map()
