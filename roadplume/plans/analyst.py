"""Spark SQL analyst queries over the registered views and spatial functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadplume.analytics import views
from roadplume.analytics.bridges import BRIDGE_RADIUS
from roadplume.analytics.lanes import ZONE_RADIUS
from roadplume.analytics.longest_bridge import NEAR_DEGREES
from roadplume.sources.tables import Tables

STUDY_LINE = "LINESTRING (20.455 44.798, 20.465 44.801)"
STUDY_RADIUS = 0.002
# Tiles with more samples than this are salted to spread them across tasks.
SAMPLES_PER_SHARE = 10_000

POLLUTING_LANE_LINES = """
    SELECT lane_id, total_emission, geo_length(line) AS chord_deg, geo_line_wkt(line) AS line_wkt
    FROM lane_totals JOIN lane_chords USING (lane_id)
"""

SHAPE_SIZES = """
    WITH parsed AS (
        SELECT shape_id,
               geo_point_from_wkt(wkt) AS spot,
               coalesce(geo_line_from_wkt(wkt), geo_line(geo_points_from_text(coords, ','))) AS line,
               geo_multipolygon_from_wkt(wkt) AS zone
        FROM shapes
    )
    SELECT shape_id, geo_point_wkt(spot) AS point_wkt, geo_length(line) AS length_deg,
           geo_multipolygon_area(zone) AS area_deg2
    FROM parsed
"""

VEHICLES_AT_PLACES = """
    WITH at_zone AS (
        SELECT vehicle_id, count_if(zone_contains) AS samples, sum(if(zone_contains, emission, 0)) AS emission,
               max(distance_m) AS farthest_m
        FROM hotspot_samples WHERE vehicle_id > 0 GROUP BY vehicle_id
    ),
    at_bridge AS (
        SELECT vehicle_id, count(*) AS samples, max(vehicle_waiting) AS max_vehicle_waiting
        FROM longest_bridge_samples WHERE vehicle_id > 0 AND distance_deg < :distance GROUP BY vehicle_id
    )
    SELECT vehicle_id, (SELECT max(lane_id) FROM hotspot) AS hotspot_lane,
           (SELECT max(bridge_id) FROM longest_bridge) AS bridge_id, at_zone.samples AS zone_samples,
           coalesce(at_bridge.samples, 0) AS bridge_samples, emission AS zone_emission, max_vehicle_waiting, farthest_m
    FROM at_zone LEFT JOIN at_bridge USING (vehicle_id)
    WHERE at_zone.samples > 0 OR at_bridge.samples > 0
"""

# Exploded shape parts are much larger than Spark's size estimate for generator output, hence the MERGE hints below.
CORRIDORS = """
    WITH lines AS (
        SELECT 'bridge' AS line_kind, bridge_id AS line_id, geo_to_metres(coordinates) AS line FROM bridges
        UNION ALL
        SELECT 'shape', shape_id, geo_to_metres(geo_line_from_wkt(wkt)) FROM shapes
    ),
    buffered AS (SELECT line_kind, line_id, geo_length(line) AS length_m, geo_buffer(line, :radius) AS zone FROM lines)
    SELECT *, geo_area_tiles(zone, :tile) AS tiles FROM buffered
"""

_PLACED = """
    spots AS (SELECT vehicle_id, geo_point_to_metres(location) AS spot FROM samples WHERE vehicle_id > 0),
    placed AS (SELECT *, geo_tile(spot, :tile) AS tile FROM spots)
"""

# Find hot tiles to salt. AQE detects skew by byte size, but a tile's polygon tests stall the join at far smaller sizes.
CROWDED_TILES = f"""
    WITH {_PLACED}
    SELECT tile, ceil(count(*) / :share) AS shares FROM placed GROUP BY tile HAVING shares > 1
"""

CORRIDOR_TRAFFIC = f"""
    WITH {_PLACED},
    dealt AS (
        SELECT /*+ BROADCAST(crowded_tiles) */ *, pmod(xxhash64(vehicle_id, spot), coalesce(shares, 1)) AS share
        FROM placed LEFT JOIN crowded_tiles USING (tile)
    ),
    parts AS (
        SELECT /*+ BROADCAST(crowded_tiles) */ *, explode(sequence(0L, coalesce(shares, 1) - 1)) AS share
        FROM (SELECT line_kind, line_id, inline(tiles) FROM corridors) LEFT JOIN crowded_tiles USING (tile)
    ),
    traffic AS (
        SELECT /*+ MERGE(parts) */ line_kind, line_id, count(*) AS samples, count(DISTINCT vehicle_id) AS vehicles
        FROM dealt JOIN parts USING (tile, share)
        WHERE is_inside OR geo_contains(part, spot) GROUP BY line_kind, line_id
    )
    SELECT line_kind, line_id, length_m, geo_polygon_wkt(zone) AS zone_wkt, geo_area(zone) AS zone_area,
           coalesce(samples, 0) AS sample_count, coalesce(vehicles, 0) AS vehicle_count
    FROM corridors LEFT JOIN traffic USING (line_kind, line_id)
    WHERE length_m IS NOT NULL
"""

TILED_SHAPES = """
    WITH parsed AS (
        SELECT shape_id, geo_multipolygon_from_wkt(wkt) AS zone, geo_point_from_wkt(wkt) AS spot FROM shapes
    )
    SELECT shape_id, array_size(zone) AS polygon_count, spot, geo_tile(spot, :tile) AS own_tile,
           geo_multipolygon_area(geo_multipolygon_to_metres(zone)) AS area_m2,
           geo_tiles(geo_sides(flatten(zone)), :tile) AS tiles
    FROM parsed
"""

TILED_BRIDGES = """
    SELECT bridge_id, slice(coordinates, 1, 2) AS first_side, geo_tile(coordinates[0], :tile) AS first_tile,
           geo_tiles(geo_sides(array(coordinates)), :tile) AS tiles
    FROM bridges
"""

# A bridge intersects a zone if its first segment does, or if any other segment crosses the zone boundary.
ZONE_CONTENTS = """
    WITH zone_parts AS (SELECT shape_id, inline(tiles) FROM tiled_shapes),
    bridge_parts AS (SELECT bridge_id, first_side, first_tile, inline(tiles) AS (tile, sides) FROM tiled_bridges),
    monitors AS (SELECT shape_id AS monitor_id, spot, own_tile AS tile FROM tiled_shapes),
    met AS (
        SELECT /*+ MERGE(zone_parts) */ shape_id, sort_array(collect_set(bridge_id)) AS ids
        FROM zone_parts JOIN bridge_parts USING (tile)
        WHERE tile = first_tile AND geo_line_meets_area(first_side, part) OR geo_sides_meet(sides, part)
        GROUP BY shape_id
    ),
    watched AS (
        SELECT /*+ MERGE(zone_parts) */ shape_id, sort_array(collect_set(monitor_id)) AS ids
        FROM zone_parts JOIN monitors USING (tile) WHERE geo_contains(part, spot) GROUP BY shape_id
    )
    SELECT shape_id, polygon_count, area_m2, coalesce(met.ids, array()) AS bridge_ids,
           coalesce(watched.ids, array()) AS monitor_ids
    FROM tiled_shapes LEFT JOIN met USING (shape_id) LEFT JOIN watched USING (shape_id)
    WHERE polygon_count IS NOT NULL
"""

SHAPE_CELLS = """
    WITH parsed AS (
        SELECT shape_id, geo_point_to_metres(geo_point_from_wkt(wkt)) AS spot,
               flatten(geo_multipolygon_to_metres(geo_multipolygon_from_wkt(wkt))) AS rings
        FROM shapes
    ),
    sized AS (SELECT *, explode(:edges) AS edge_m FROM parsed)
    SELECT edge_m, shape_id, if(spot IS NULL, geo_cells(rings, edge_m), array(geo_cell(spot, edge_m))) AS cell_ids
    FROM sized
"""

GRID_TRAFFIC = """
    WITH covers AS (SELECT edge_m, shape_id, explode(cell_ids) AS cell FROM shape_cells),
    areas AS (
        SELECT edge_m, shape_id, sum(cell_area) AS area
        FROM (SELECT *, geo_cell_area(cell, edge_m) AS cell_area FROM covers) GROUP BY edge_m, shape_id
    ),
    sized AS (SELECT vehicle_id, location, explode(:edges) AS edge_m FROM samples),
    indexed AS (SELECT edge_m, vehicle_id, geo_cell(geo_point_to_metres(location), edge_m) AS cell FROM sized),
    visits AS (SELECT edge_m, cell, vehicle_id, count(*) AS samples FROM indexed GROUP BY edge_m, cell, vehicle_id),
    traffic AS (
        SELECT /*+ MERGE(covers) */ edge_m, shape_id, sum(samples) AS samples, count(DISTINCT vehicle_id) AS vehicles
        FROM covers JOIN visits USING (edge_m, cell) GROUP BY edge_m, shape_id
    )
    SELECT edge_m, shape_id, cell_ids, coalesce(area, 0) AS grid_area, coalesce(samples, 0) AS sample_count,
           coalesce(vehicles, 0) AS vehicle_count
    FROM shape_cells LEFT JOIN areas USING (edge_m, shape_id) LEFT JOIN traffic USING (edge_m, shape_id)
    WHERE cell_ids IS NOT NULL
"""


def spatial_sql_views(
    spark: SparkSession,
    data_dir: str,
    line: str = STUDY_LINE,
    radius: float = STUDY_RADIUS,
) -> DataFrame:
    """Aggregate traffic by vehicle type along a user-supplied line."""
    views.register_views(Tables(spark, data_dir).samples())
    return views.query_traffic_along_line(spark, line, radius)


def polluting_lane_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two lane views to return the total emission and centre line of every polluting lane."""
    views.register_views(Tables(spark, data_dir).samples())
    return spark.sql(POLLUTING_LANE_LINES)


def shape_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every shape and measure it in degrees using the spatial SQL functions."""
    tables = Tables(spark, data_dir)
    views.register_views(tables.samples(), shapes=tables.shapes())
    return spark.sql(SHAPE_SIZES)


def sql_hotspot_bridge_vehicles(
    spark: SparkSession,
    data_dir: str,
    radius: float = ZONE_RADIUS,
    bridge_distance: float = NEAR_DEGREES,
) -> DataFrame:
    """Return the vehicles with samples in the hotspot zone, near the longest bridge, or both."""
    tables = Tables(spark, data_dir)
    views.register_place_views(tables.samples(), tables.bridges(), radius)
    return spark.sql(VEHICLES_AT_PLACES, args={"distance": bridge_distance})


def sql_line_corridors(
    spark: SparkSession, data_dir: str, radius: float = BRIDGE_RADIUS
) -> DataFrame:
    """Buffer every bridge and user-drawn line into a corridor polygon and count the traffic inside it."""
    tables = Tables(spark, data_dir)
    tile_size = radius / 2
    views.register_views(
        tables.samples(), shapes=tables.shapes(), bridges=tables.bridges()
    )
    views.materialize_view(spark, "corridors", CORRIDORS, radius=radius, tile=tile_size)
    views.materialize_view(
        spark, "crowded_tiles", CROWDED_TILES, tile=tile_size, share=SAMPLES_PER_SHARE
    )
    return spark.sql(CORRIDOR_TRAFFIC, args={"tile": tile_size})


def sql_zone_contents(
    spark: SparkSession, data_dir: str, tile_degrees: float = 2.0**-8
) -> DataFrame:
    """Return each zone's area, the bridges that intersect it and the monitoring points it contains."""
    tables = Tables(spark, data_dir)
    views.register_views(
        tables.samples(), shapes=tables.shapes(), bridges=tables.bridges()
    )
    views.materialize_view(spark, "tiled_shapes", TILED_SHAPES, tile=tile_degrees)
    views.materialize_view(spark, "tiled_bridges", TILED_BRIDGES, tile=tile_degrees)
    return spark.sql(ZONE_CONTENTS)


def sql_grid_traffic(
    spark: SparkSession, data_dir: str, edges: Sequence[int] = (76, 201)
) -> DataFrame:
    """Map every point and zone to grid cells at each cell size in `edges` and count the traffic in those cells."""
    tables = Tables(spark, data_dir)
    views.register_views(tables.samples(), shapes=tables.shapes())
    views.materialize_view(spark, "shape_cells", SHAPE_CELLS, edges=list(edges))
    return spark.sql(GRID_TRAFFIC, args={"edges": list(edges)})
