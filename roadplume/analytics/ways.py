"""Line geometries for OpenStreetMap ways, and integrity checks for map extracts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from roadplume.functions.frame import CITY_FRAME, Frame
from roadplume.functions.geometry import line_length, remove_repeated_points, point
from roadplume.runtime import materialize
from roadplume.sources.tables import StreetMap

# Relation types whose member ways outline an area.
AREA_TYPES = ("multipolygon", "boundary")


def tag(key: str) -> Column:
    return col("tags")[key]


def is_road() -> Column:
    return tag("highway").isNotNull()


def is_major_bridge() -> Column:
    """Match bridges on primary roads (including link roads) or secondary roads (excluding link roads)."""
    return (tag("bridge") == "yes") & (
        tag("highway").contains("primary") | (tag("highway") == "secondary")
    )


def resolve_ways(street_map: StreetMap, ways: DataFrame) -> DataFrame:
    """Add a validation `status` and the ordered nodes to each of the given ways.

    `node_ids` and `positions` have one element per node reference, and `head` and `tail` are the first and
    last node id. `coordinates` is the line with consecutive duplicate positions removed. `status` is 'sound' for
    valid ways, otherwise 'missing_node' or 'too_short'; missing nodes are never skipped. Collecting a way into one
    row is safe because OpenStreetMap limits ways to 2,000 nodes.
    """
    node_refs = street_map.way_nodes.join(ways.select("way_id"), "way_id", "left_semi")
    node = struct("seq", "node_id", point(col("lon"), col("lat")).alias("position"))
    nodes_by_way = (
        node_refs.join(street_map.nodes, "node_id", "left")
        .groupBy("way_id")
        .agg(
            sort_array(collect_list(node)).alias("stops"),
            (count("lon") < count("*")).alias("has_gap"),
            ((F.min("lon") < F.max("lon")) | (F.min("lat") < F.max("lat"))).alias(
                "has_extent"
            ),
        )
    )
    status = (
        when(col("has_gap"), "missing_node")
        .when(col("has_extent"), "sound")
        .otherwise("too_short")
    )
    return ways.join(nodes_by_way, "way_id", "left").select(
        *ways.columns,
        status.alias("status"),
        col("stops.node_id").alias("node_ids"),
        col("stops.position").alias("positions"),
        remove_repeated_points(col("stops.position")).alias("coordinates"),
        col("stops")[0]["node_id"].alias("head"),
        element_at("stops", -1)["node_id"].alias("tail"),
    )


def is_valid_way() -> Column:
    return col("status") == "sound"


def get_valid_lines(street_map: StreetMap, predicate: Column) -> DataFrame:
    """Return the valid resolved ways whose tags match `predicate`. The predicate is applied before any join."""
    return resolve_ways(street_map, street_map.ways.filter(predicate)).filter(
        is_valid_way()
    )


def build_way_lines(street_map: StreetMap, frame: Frame = CITY_FRAME) -> DataFrame:
    """Return each way's status and, for valid ways, its coordinates, point count, `is_closed` flag and length."""
    line = col("coordinates")
    attributes = {
        "coordinates": line,
        "point_count": size(line),
        "is_closed": col("head") == col("tail"),
        "length_m": line_length(line, frame),
    }
    columns_if_valid = (
        when(is_valid_way(), column).alias(name) for name, column in attributes.items()
    )
    return resolve_ways(street_map, street_map.ways.select("way_id")).select(
        "way_id", "status", *columns_if_valid
    )


def build_integrity_report(street_map: StreetMap) -> DataFrame:
    """Return one row per failed check for each way or relation, with the affected node or member count in `amount`."""
    way_window = Window.partitionBy("way_id").orderBy("seq")
    way_stats = (
        street_map.way_nodes.join(street_map.nodes, "node_id", "left")
        .withColumn("repeats", col("node_id") == lag("node_id").over(way_window))
        .groupBy("way_id")
        .agg(
            count("*").alias("listed"),
            count_if(col("lon").isNull()).alias("missing_node"),
            count_if("repeats").alias("repeated_node"),
            array(min_by("node_id", "seq"), max_by("node_id", "seq")).alias("ends"),
        )
    )
    ways = materialize(
        street_map.ways.select("way_id")
        .join(way_stats, "way_id", "left")
        .fillna(0, "listed")
    )
    members = (
        street_map.members.groupBy("relation_id", "way_id")
        .count()
        .join(
            street_map.relations.select(
                "relation_id", tag("type").isin(*AREA_TYPES).alias("is_area")
            ),
            "relation_id",
        )
        .join(ways, "way_id", "left")
    )
    relation_stats = members.groupBy("relation_id").agg(
        count_if(col("listed").isNull()).alias("missing_way"),
        F.sum(col("count") - 1).alias("repeated_member"),
    )
    ring_stats = (
        members.filter("is_area")
        .select("relation_id", explode("ends").alias("node_id"))
        .groupBy("relation_id", "node_id")
        .count()
        .groupBy("relation_id")
        .agg(F.sum(col("count") % 2).alias("open_ring"))
    )

    def unpivot_checks(df: DataFrame, kind: str, *check_names: str) -> DataFrame:
        elements = df.withColumns(
            {"element_kind": lit(kind), "element_id": col(f"{kind}_id")}
        )
        return elements.unpivot(
            ["element_kind", "element_id"], list(check_names), "problem", "amount"
        )

    check_results = [
        unpivot_checks(
            ways.withColumnRenamed("listed", "too_short"),
            "way",
            "missing_node",
            "too_short",
            "repeated_node",
        ),
        unpivot_checks(relation_stats, "relation", "missing_way", "repeated_member"),
        unpivot_checks(ring_stats, "relation", "open_ring"),
    ]
    is_violation = when(col("problem") == "too_short", col("amount") < 2).otherwise(
        col("amount") > 0
    )
    return reduce(DataFrame.unionByName, check_results).filter(is_violation)
