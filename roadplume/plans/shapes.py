"""Queries for user-defined shapes and their traffic metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadplume.analytics import shape_traffic, shapes
from roadplume.analytics.samples import IDENTITY_COLUMNS
from roadplume.functions.readings import position
from roadplume.functions.wkt import AREA_KINDS, point_wkt, shape_wkt
from roadplume.sources.tables import Tables


def _load_samples_and_shapes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.samples(), tables.shapes()


def parse_wkt_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid WKT shapes into one row per vertex. See `malformed_shapes` for invalid shapes."""
    return shapes.explode_vertices(Tables(spark, data_dir).shapes())


def malformed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shapes whose WKT cannot be parsed."""
    return shapes.malformed(Tables(spark, data_dir).shapes())


def parse_delimited_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse comma-separated coordinates into points and linestrings."""
    return shapes.delimited(Tables(spark, data_dir).shapes())


def normalised_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each valid shape as canonical WKT."""
    wkt_col = shape_wkt(col("kind"), col("parts")).alias("wkt")
    return shapes.parse_shapes(Tables(spark, data_dir).shapes()).select(
        "shape_id", wkt_col
    )


def shape_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, area, bounding box and GeoJSON of each valid shape."""
    return shapes.measure_shapes(Tables(spark, data_dir).shapes())


def zone_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each polygon and multipolygon in square metres."""
    return (
        shape_measures(spark, data_dir)
        .filter(col("kind").isin(*AREA_KINDS))
        .select("shape_id", "area_m2")
    )


def zone_grid_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polyfill each zone with grid cells."""
    return shapes.polyfill_zones(Tables(spark, data_dir).shapes())


def samples_meeting_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample to the zones it intersects, including points on the boundary."""
    samples_df, shapes_df = _load_samples_and_shapes(spark, data_dir)
    return shape_traffic.in_zones(
        samples_df, shapes.parse_zones(shapes_df), *IDENTITY_COLUMNS
    )


def samples_inside_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample to the zones that contain it, excluding points on the boundary."""
    return (
        samples_meeting_zones(spark, data_dir).filter("NOT on_border").drop("on_border")
    )


def zone_intersection_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sample positions that intersect each zone as WKT points."""
    intersections_df = (
        samples_meeting_zones(spark, data_dir)
        .select("shape_id", *position())
        .distinct()
    )
    return intersections_df.select(
        "shape_id", point_wkt(*position()).alias("point_wkt")
    )


def zone_emission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and emissions by zone."""
    return shape_traffic.aggregate_by_zone(*_load_samples_and_shapes(spark, data_dir))


def gate_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle crossings of each counting line by direction."""
    return shape_traffic.count_line_crossings(
        *_load_samples_and_shapes(spark, data_dir)
    )


def monitor_point_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly NOx and particulate exposure at each monitoring point."""
    return shape_traffic.compute_monitor_exposure(
        *_load_samples_and_shapes(spark, data_dir)
    )


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps between user-defined zones, where zone totals double-count traffic."""
    return shapes.find_zone_overlaps(Tables(spark, data_dir).shapes())
