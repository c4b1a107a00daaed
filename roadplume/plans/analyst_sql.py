"""DuckDB reference SQL for the analyst queries."""

from roadplume.plans.bridges_sql import LONGEST_BRIDGE_CTE
from roadplume.plans.common_sql import (
    BRIDGES_CTE,
    CELL_ID,
    CHORDS_CTE,
    POINTS_CTE,
    POLLUTING_LANES_CTE,
    SHAPES_CTE,
    TRAFFIC_AGGREGATES,
    buffer_sides,
    cell,
    distance,
    east,
    segments_intersect,
    north,
    position_text,
    point_in_polygon,
    segments,
    side,
)
from roadplume.plans.hotspot_sql import hotspot
from roadplume.plans.shapes_sql import PARSE_DELIMITED_SHAPES

SPATIAL_SQL_VIEWS = f"""
    WITH {POINTS_CTE},
    study_line AS (
        SELECT 1 AS line_id, 20.455e0 AS x1, 44.798e0 AS y1, 20.465e0 AS x2, 44.801e0 AS y2,
               sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS line_length),
    inside AS (
        SELECT row_no FROM points, ({buffer_sides("study_line", "line_id", 0.002)})
        GROUP BY row_no HAVING min({side("vehicle_x", "vehicle_y", "corner_x corner_y next_x next_y")}) > 0)
    SELECT vehicle_type, {TRAFFIC_AGGREGATES}, avg({distance("vehicle_x", "vehicle_y")}) AS mean_distance, line_length,
           2 * 0.002 * line_length + 16 * 0.002 ^ 2 * sin(pi() / 16) AS zone_area
    FROM points JOIN inside USING (row_no), study_line WHERE vehicle_id > 0 GROUP BY vehicle_type, line_length"""

POLLUTING_LANE_LINES = f"""
    WITH {POLLUTING_LANES_CTE}, {CHORDS_CTE}
    SELECT lane_id, total_emission, sqrt((end_x - start_x) ^ 2 + (end_y - start_y) ^ 2) AS chord_deg, line_wkt
    FROM polluting JOIN chords USING (lane_id)"""

SHAPE_SIZES = f"""
    WITH {SHAPES_CTE},
    typed_lines AS ({segments(f"({PARSE_DELIMITED_SHAPES})", "shape_id")}),
    rings AS (
        SELECT shape_id, abs(sum((lon2 - lon1) * (lat1 + lat2 - 2 * 44.8e0))) / if(ring_no = 1, 2, -2) AS signed_area
        FROM zone_edges GROUP BY shape_id, polygon_no, ring_no)
    SELECT shape_id,
           (SELECT 'POINT (' || {position_text("parts[1][1][1][1]", "parts[1][1][1][2]")} || ')' FROM parsed
            WHERE parsed.shape_id = shapes.shape_id AND kind = 'POINT') AS point_wkt,
           coalesce(
               (SELECT sum(degrees) FROM shape_edges
                WHERE shape_edges.shape_id = shapes.shape_id AND kind = 'LINESTRING'),
               (SELECT sum(degrees) FROM typed_lines WHERE typed_lines.shape_id = shapes.shape_id)) AS length_deg,
           (SELECT sum(signed_area) FROM rings WHERE rings.shape_id = shapes.shape_id) AS area_deg2
    FROM shapes"""

SQL_HOTSPOT_BRIDGE_VEHICLES = f"""
    WITH at_zone AS (
        WITH {hotspot()}
        SELECT vehicle_id, (SELECT lane_id FROM top_lane) AS hotspot_lane, count(*) FILTER (depth > 0) AS zone_samples,
               coalesce(sum(emission) FILTER (depth > 0), 0) AS zone_emission, max(distance_m) AS farthest_m
        FROM points LEFT JOIN (SELECT row_no, depth, distance_m FROM related) USING (row_no)
        WHERE vehicle_id > 0 GROUP BY vehicle_id),
    at_bridge AS (
        WITH {LONGEST_BRIDGE_CTE}
        SELECT vehicle_id, (SELECT bridge_id FROM longest) AS bridge_id, count(distance_deg) AS bridge_samples,
               max(vehicle_waiting) FILTER (distance_deg IS NOT NULL) AS max_vehicle_waiting
        FROM points LEFT JOIN (SELECT row_no, distance_deg FROM measured WHERE distance_deg < 0.05) USING (row_no)
        GROUP BY vehicle_id)
    SELECT vehicle_id, hotspot_lane, bridge_id, zone_samples, bridge_samples, zone_emission, max_vehicle_waiting,
           farthest_m
    FROM at_zone JOIN at_bridge USING (vehicle_id) WHERE zone_samples + bridge_samples > 0"""

_MONITORS_CTE = """
    monitors AS (
        SELECT shape_id AS monitor_id, parts[1][1][1][1] AS lon, parts[1][1][1][2] AS lat
        FROM parsed WHERE kind = 'POINT')"""

SQL_ZONE_CONTENTS = f"""
    WITH {SHAPES_CTE}, {BRIDGES_CTE}, {_MONITORS_CTE},
    starts AS (SELECT bridge_id, coordinates[1][1] AS lon, coordinates[1][2] AS lat FROM bridges),
    met AS (
        SELECT shape_id, bridge_id FROM ({point_in_polygon("starts", "shape_id, bridge_id", "zone_edges", "lon", "lat")})
        UNION SELECT shape_id, bridge_id FROM bridge_segments s JOIN zone_edges e ON {segments_intersect("s", "e")}),
    watched AS ({point_in_polygon("monitors", "shape_id, monitor_id", "zone_edges", "lon", "lat")}),
    rings AS (
        SELECT shape_id, polygon_no, abs(sum((x2 - x1) * (y1 + y2))) / if(ring_no = 1, 2, -2) AS signed_area
        FROM zone_edges GROUP BY shape_id, polygon_no, ring_no)
    SELECT shape_id, max(polygon_no)::INT AS polygon_count, sum(signed_area) AS area_m2,
           ARRAY(SELECT bridge_id FROM met WHERE met.shape_id = rings.shape_id ORDER BY 1) AS bridge_ids,
           ARRAY(SELECT monitor_id FROM watched WHERE watched.shape_id = rings.shape_id AND NOT on_border ORDER BY 1)
               AS monitor_ids
    FROM rings GROUP BY shape_id"""

SQL_GRID_TRAFFIC = f"""
    WITH {POINTS_CTE}, {SHAPES_CTE}, {_MONITORS_CTE},
    sizes(edge_m) AS (VALUES (76), (201)),
    grid_rows AS (
        SELECT edge_m, min(x1) / (edge_m * sqrt(3)) AS west, max(x1) / (edge_m * sqrt(3)) AS east,
               unnest(range(floor(min(y1) / 1.5e0 / edge_m)::BIGINT, floor(max(y1) / 1.5e0 / edge_m)::BIGINT + 2)) AS r
        FROM zone_edges, sizes GROUP BY shape_id, edge_m),
    centres AS (
        SELECT DISTINCT edge_m, q, r, edge_m * sqrt(3) * (q + r / 2) AS x, 1.5e0 * edge_m * r AS y
        FROM (
            SELECT edge_m, r, unnest(range(floor(west - r / 2)::BIGINT, floor(east - r / 2)::BIGINT + 2)) AS q
            FROM grid_rows)),
    covers AS (
        SELECT edge_m, shape_id, q, r
        FROM ({point_in_polygon("centres", "edge_m, shape_id, q, r", "zone_edges", "x", "y", "x1 y1 x2 y2")})
        WHERE NOT on_border
        UNION ALL
        SELECT edge_m, monitor_id, own.q, own.r
        FROM (SELECT *, {cell("edge_m", east("lon"), north("lat"))} AS own FROM monitors, sizes)),
    areas AS (
        SELECT edge_m, shape_id, list_sort(list({CELL_ID})) AS cell_ids,
               sum(1.5 * sqrt(3) * (edge_m / 1000) ^ 2 * cos(radians(44.8 + 1.5e0 * edge_m * r / 111195)))
                   / cos(radians(44.8)) AS grid_area
        FROM covers GROUP BY edge_m, shape_id),
    traffic AS (
        SELECT edge_m, shape_id, {TRAFFIC_AGGREGATES}
        FROM (SELECT edge_m, vehicle_id, unnest({cell("edge_m")}) FROM points, sizes) JOIN covers USING (edge_m, q, r)
        GROUP BY edge_m, shape_id)
    SELECT edge_m, shape_id, coalesce(cell_ids, []) AS cell_ids, coalesce(grid_area, 0) AS grid_area,
           coalesce(sample_count, 0) AS sample_count, coalesce(vehicle_count, 0) AS vehicle_count
    FROM parsed CROSS JOIN sizes LEFT JOIN areas USING (edge_m, shape_id) LEFT JOIN traffic USING (edge_m, shape_id)
    WHERE kind <> 'LINESTRING' """
