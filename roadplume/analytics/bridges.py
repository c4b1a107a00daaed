"""Geometry operations on bridge DataFrames with `bridge_id`, `coordinates` and `properties` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, posexplode, reverse, size

from roadplume.functions.frame import CITY_FRAME, Frame, web_mercator
from roadplume.functions.geometry import area, line_length
from roadplume.functions.hexgrid import CITY_GRID, HexGrid
from roadplume.functions.wkt import polygon_wkt
from roadplume.operators.buffers import buffer_lines
from roadplume.operators.proximity import cells_near_lines
from roadplume.operators.ranking import with_rank
from roadplume.operators.tiles import explode_segments

# Default buffer radius around a bridge, in metres.
BRIDGE_RADIUS = 150.0


def bridge_name() -> Column:
    return col("properties")["name"].alias("bridge_name")


def segments(bridges: DataFrame, frame: Frame = CITY_FRAME) -> DataFrame:
    """Explode each bridge into one row per segment, projected into `frame`."""
    return explode_segments(bridges, "bridge_id", frame=frame)


def lengths(bridges: DataFrame, frame: Frame = CITY_FRAME) -> DataFrame:
    """Return each bridge's name, vertex count, and length in both unprojected degrees and metres."""
    line = col("coordinates")
    return bridges.select(
        "bridge_id",
        bridge_name(),
        size(line).alias("point_count"),
        line_length(line).alias("length_deg"),
        line_length(line, frame).alias("length_m"),
    )


def rank_by_length(bridges: DataFrame, frame: Frame = CITY_FRAME) -> DataFrame:
    """Rank bridges by length in degrees and in metres. The ranks differ because degrees overstate east-west lengths."""
    ranked_by_degrees = with_rank(
        lengths(bridges, frame), [desc("length_deg"), "bridge_id"], "rank_deg"
    )
    return with_rank(ranked_by_degrees, [desc("length_m"), "bridge_id"], "rank_m")


def project_vertices(bridges: DataFrame, frame: Frame = CITY_FRAME) -> DataFrame:
    """Project each bridge vertex to local metres, Web Mercator, and Web Mercator with swapped axes."""
    lon = col("point")[0]
    lat = col("point")[1]
    mercator = col("mercator")
    x, y = frame.project(lon, lat)
    vertices = bridges.select(
        "bridge_id", posexplode("coordinates").alias("index", "point")
    )
    return vertices.withColumn("mercator", web_mercator(lon, lat)).select(
        "bridge_id",
        (col("index") + 1).alias("point_no"),
        x.alias("local_x"),
        y.alias("local_y"),
        mercator[0].alias("mercator_x"),
        mercator[1].alias("mercator_y"),
        reverse(mercator).alias("flipped"),
    )


def build_buffer_polygons(
    bridges: DataFrame, radius: float = BRIDGE_RADIUS, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Build each bridge's buffer polygon in `frame`, with holes where the line encloses an area outside the buffer."""
    buffers = buffer_lines(segments(bridges, frame), "bridge_id", radius).select(
        "bridge_id",
        area(array("rings")).alias("zone_area"),
        polygon_wkt(col("rings")).alias("zone_wkt"),
    )
    return (
        lengths(bridges, frame)
        .select("bridge_id", "length_m")
        .join(buffers, "bridge_id")
    )


def get_buffer_cells(
    bridges: DataFrame, radius: float = BRIDGE_RADIUS, grid: HexGrid = CITY_GRID
) -> DataFrame:
    """Return one row per bridge and cell (q, r) whose centre is closer to that bridge than `radius`."""
    return cells_near_lines(segments(bridges, grid.frame), "bridge_id", radius, grid)
