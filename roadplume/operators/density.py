"""Density clustering (DBSCAN) of weighted points on an integer lattice."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, exists, struct

from roadplume.functions.hexgrid import cell_id
from roadplume.operators.components import with_component
from roadplume.operators.tiles import TILE_KEYS, explode_nearby_tiles, with_tile
from roadplume.runtime import materialize_lookup_table, materialize


def with_density_cluster(
    points: DataFrame, radius: float, min_weight: int
) -> DataFrame:
    """Add `is_core` and `cluster` to distinct points with integer `x` and `y` and a positive `weight`.

    A point is core if the total weight within `radius`, including its own, is at least `min_weight`. Connected core
    points form a cluster, labelled by its smallest (x, y). A non-core point takes the smallest label within `radius`.

    Tiles are small enough that all points in a tile are neighbours. A dense tile is therefore all core and in one
    cluster without any pairwise comparison, and only the few points in sparse tiles are compared individually.
    """
    tile_size = math.floor(radius / math.sqrt(2)) + 1
    tile_radius = math.ceil(radius / tile_size)
    point = struct("x", "y")

    def is_within_radius(a: Column, b: Column) -> Column:
        return F.pow(a["x"] - b["x"], 2) + F.pow(a["y"] - b["y"], 2) <= radius**2

    def join_neighbours(
        query_points: DataFrame, candidates: DataFrame, value_col: str
    ) -> DataFrame:
        nearby = explode_nearby_tiles(
            query_points.select("x", "y", *TILE_KEYS), tile_radius
        )
        pairs = nearby.join(
            candidates.select(*TILE_KEYS, point.alias("other"), value_col), TILE_KEYS
        )
        return pairs.filter(is_within_radius(point, col("other")))

    is_dense = F.sum("weight").over(Window.partitionBy(*TILE_KEYS)) >= min_weight
    tiled = materialize(with_tile(points, tile_size).withColumn("is_heavy", is_dense))
    sparse_pairs = join_neighbours(tiled.filter("NOT is_heavy"), tiled, "weight")
    nearby_weights = sparse_pairs.groupBy("x", "y").agg(F.sum("weight").alias("near"))
    is_core = (col("is_heavy") | (col("near") >= min_weight)).alias("is_core")
    classified = materialize(
        tiled.join(nearby_weights, ["x", "y"], "left").select(
            *points.columns, *TILE_KEYS, is_core
        )
    )

    core_points = classified.filter("is_core").withColumn(
        "a", cell_id(col("tile_x"), col("tile_y"))
    )
    tiles = core_points.groupBy(*TILE_KEYS, "a").agg(collect_list(point).alias("own"))
    neighbours = explode_nearby_tiles(tiles, tile_radius).withColumnsRenamed(
        {"a": "b", "own": "others"}
    )
    is_connected = exists(
        "own", lambda a: exists("others", lambda b: is_within_radius(a, b))
    )
    links = tiles.join(neighbours, TILE_KEYS).filter(
        (col("a") < col("b")) & is_connected
    )
    components = with_component(core_points, "a", links)
    cluster_labels = materialize_lookup_table(
        components.groupBy("component").agg(F.min(point).alias("cluster"))
    )
    labelled_core = components.join(cluster_labels, "component").select(
        *classified.columns, "cluster"
    )

    non_core = classified.filter("NOT is_core")
    border_points = (
        join_neighbours(non_core, labelled_core, "cluster")
        .groupBy("x", "y")
        .agg(F.min("cluster").alias("cluster"))
    )
    return labelled_core.unionByName(
        non_core.join(border_points, ["x", "y"], "left")
    ).drop(*TILE_KEYS)
