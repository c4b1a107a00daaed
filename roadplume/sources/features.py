"""Read and write newline-delimited GeoJSON, with one Feature or one array of Features per line."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from roadplume.functions.arrays import explode_if
from roadplume.functions.geojson import (
    line_feature,
    parse_feature,
    parse_line,
    parse_properties,
    split_features,
)
from roadplume.runtime import materialize, materialize_measured, write_table
from roadplume.sources.lines import LoadResult, Paths, read_lines
from roadplume.sources.versions import VersionedDirectory


def parse_bridge_lines(features_df: DataFrame) -> DataFrame:
    """Return `bridge_id`, `coordinates` and `properties` for features with a valid LineString geometry."""
    coordinates = explode_if(parse_line(col("geometry")), isnotnull).alias(
        "coordinates"
    )
    return features_df.select(
        "bridge_id",
        coordinates,
        parse_properties(col("properties")).alias("properties"),
    )


def _scan_features(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return one row per record, with its raw `text` and, if it is a JSON object, the parsed `feature` struct."""
    lines_df = read_lines(spark, paths).filter(col("line_text").rlike(r"\S"))
    json_strings = coalesce(split_features(col("line_text")), array("line_text"))
    records_df = lines_df.select("file_name", explode(json_strings).alias("text"))
    return records_df.withColumn("feature", parse_feature(col("text")))


def _rejection_reason() -> Column:
    has_wrong_type = ~col("feature.type").eqNullSafe("Feature")
    return when(col("feature").isNull(), "unreadable").when(
        has_wrong_type, "no_feature"
    )


def read_bridge_features(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read Features as `bridge_id`, `type`, `geometry` and `properties`, leaving the last two as JSON strings.

    IDs are unique. If distinct Features share an integer ID, the first when sorted by content keeps it. The rest,
    and Features without an ID, get a content hash; duplicates without an ID each get a different hash. Non-Feature
    records, such as lines of pretty-printed JSON, are skipped with a warning; `load_feature_files` lists them all.
    """
    content_cols = ["type", "geometry", "properties"]
    is_feature = _rejection_reason().isNull()
    records_df = _scan_features(spark, paths).select(
        "file_name", "feature.*", is_feature.alias("is_feature")
    )
    skipped_record_file = when(~col("is_feature"), col("file_name"))
    records_df, metrics = materialize_measured(
        records_df,
        skipped=count(skipped_record_file),
        example=F.min(skipped_record_file),
    )
    if metrics["skipped"]:
        message = f"Skipped {metrics['skipped']} texts that are no GeoJSON Feature, as in {metrics['example']}"
        warnings.warn(message, stacklevel=2)

    source_id = col("feature_id")
    content_hash = xxhash64(*content_cols, "feature_id", "copy")
    copy_numbers = sequence(lit(1), when(source_id.isNull(), col("count")).otherwise(1))
    numbered_df = (
        records_df.filter("is_feature")
        .groupBy("feature_id", *content_cols)
        .count()
        .withColumn("copy", explode(copy_numbers))
    )
    candidate_id = coalesce(source_id, content_hash)
    is_first = (
        row_number().over(Window.partitionBy(candidate_id).orderBy(*content_cols)) == 1
    )
    return numbered_df.select(
        when(is_first, candidate_id).otherwise(content_hash).alias("bridge_id"),
        *content_cols,
    )


def load_feature_files(spark: SparkSession, paths: Paths, output: str) -> LoadResult:
    """Publish Features with a valid LineString (`rows`) and all other records (`rejects`) under `output`."""
    parsed_df = _scan_features(spark, paths).withColumn(
        "coordinates", parse_line(col("feature.geometry"))
    )
    parsed_df = parsed_df.withColumn(
        "problem",
        _rejection_reason().when(col("coordinates").isNull(), "no_usable_line"),
    )
    is_valid = col("problem").isNull()
    parsed_df = materialize(
        parsed_df.select(
            "file_name",
            "feature.feature_id",
            "coordinates",
            parse_properties(col("feature.properties")).alias("properties"),
            "problem",
            when(~is_valid, col("text")).alias("text"),
        )
    )
    with VersionedDirectory(spark, output).publish() as version_dir:
        valid_df = write_table(
            parsed_df.filter(is_valid).drop("problem", "text"), f"{version_dir}/rows"
        )
        rejects_df = write_table(
            parsed_df.filter(~is_valid).select("file_name", "problem", "text"),
            f"{version_dir}/rejects",
        )
    return LoadResult(valid_df, rejects_df)


def export_bridges(bridges_df: DataFrame, export_dir: str) -> str:
    """Write bridges in parallel, one Feature per line, superseding any previous export in `export_dir`.

    Returns the path of the new version.
    """
    feature = line_feature(col("bridge_id"), col("coordinates"), col("properties"))
    with VersionedDirectory(
        bridges_df.sparkSession, export_dir
    ).publish() as version_dir:
        bridges_df.filter(size("coordinates") > 0).select(feature).write.text(
            version_dir
        )
    return version_dir


def read_exported_bridges(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read bridges from the latest committed export in `export_dir`."""
    return parse_bridge_lines(
        read_bridge_features(spark, VersionedDirectory(spark, export_dir).latest())
    )
