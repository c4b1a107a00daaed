"""DuckDB reference SQL for the shape queries."""

from roadplume.plans.common_sql import (
    CELL_ID,
    SAMPLE_KEY_COLUMNS,
    IN_ZONES_CTE,
    NUMBER_PATTERN,
    POINTS_CTE,
    SHAPES_CTE,
    TRACKS_CTE,
    east,
    north,
    position_text,
    point_in_polygon,
    side,
)

PARSE_WKT_SHAPES = f"""
    WITH {SHAPES_CTE}
    SELECT shape_id, COLUMNS('_no')::INT, kind, p[1] AS x, p[2] AS y
    FROM (
        SELECT * EXCLUDE (coordinates), generate_subscripts(coordinates, 1) AS point_no, unnest(coordinates) AS p
        FROM shape_rings)"""

MALFORMED_SHAPES = f"""
    WITH {SHAPES_CTE}
    SELECT shape_id, shape_name, wkt FROM shapes ANTI JOIN parsed USING (shape_id) WHERE wkt IS NOT NULL"""

PARSE_DELIMITED_SHAPES = f"""
    SELECT shape_id, CASE WHEN len(coordinates) = 1 THEN 'POINT' WHEN len(coordinates) > 1 THEN 'LINESTRING'
               ELSE 'INVALID' END AS kind,
           len(coordinates)::INT AS point_count, coordinates
    FROM (
        SELECT shape_id, if(
            regexp_full_match(coords || ',', '( *{NUMBER_PATTERN} *, *{NUMBER_PATTERN} *,)+'),
            [TRY_CAST(string_split(pair, ',') AS DOUBLE[]) FOR pair IN regexp_extract_all(coords, '[^,]+,[^,]+')],
            NULL) AS coordinates
        FROM shapes WHERE coords IS NOT NULL)"""

NORMALISED_WKT = f"""
    WITH {SHAPES_CTE},
    rings AS (
        SELECT *, '(' || array_to_string([{position_text("p[1]", "p[2]")} FOR p IN coordinates], ', ') || ')' AS body
        FROM shape_rings),
    polygons AS (
        SELECT shape_id, kind, polygon_no, string_agg(body, ', ' ORDER BY ring_no) AS body FROM rings GROUP BY ALL)
    SELECT shape_id, format(
        CASE kind WHEN 'MULTIPOLYGON' THEN '{{}} (({{}}))' WHEN 'POLYGON' THEN '{{}} ({{}})' ELSE '{{}} {{}}' END,
        kind, string_agg(body, '), (' ORDER BY polygon_no)) AS wkt
    FROM polygons GROUP BY shape_id, kind"""

SHAPE_MEASURES = f"""
    WITH {SHAPES_CTE},
    rings AS (
        SELECT shape_id, sum(metres) AS metres, abs(sum((x2 - x1) * (y1 + y2))) / if(ring_no = 1, 2, -2) AS signed_area
        FROM shape_edges GROUP BY shape_id, polygon_no, ring_no),
    sizes AS (SELECT shape_id, sum(metres) AS metres, sum(signed_area) AS area FROM rings GROUP BY shape_id),
    boxes AS (
        SELECT shape_id, min(p[1]) AS min_lon, min(p[2]) AS min_lat, max(p[1]) AS max_lon, max(p[2]) AS max_lat
        FROM (SELECT shape_id, unnest(coordinates) AS p FROM shape_rings) GROUP BY shape_id)
    SELECT shape_id, kind, coalesce(metres, 0) AS length_m, if(kind LIKE '%POLYGON', area, 0) AS area_m2,
           boxes.* EXCLUDE (shape_id),
           (CASE kind
               WHEN 'POINT' THEN json_object('type', 'Point', 'coordinates', parts[1][1][1])
               WHEN 'LINESTRING' THEN json_object('type', 'LineString', 'coordinates', parts[1][1])
               WHEN 'POLYGON' THEN json_object('type', 'Polygon', 'coordinates', parts[1])
               ELSE json_object('type', 'MultiPolygon', 'coordinates', parts) END)::VARCHAR AS geojson
    FROM parsed JOIN boxes USING (shape_id) LEFT JOIN sizes USING (shape_id)"""

ZONE_AREAS = (
    f"SELECT shape_id, area_m2 FROM ({SHAPE_MEASURES}) WHERE kind LIKE '%POLYGON'"
)

ZONE_GRID_COVER = f"""
    WITH {SHAPES_CTE},
    grid_rows AS (
        SELECT min(x1) / (76 * sqrt(3)) AS west, max(x1) / (76 * sqrt(3)) AS east,
               unnest(range(floor(min(y1) / 114)::BIGINT, floor(max(y1) / 114)::BIGINT + 2)) AS r
        FROM zone_edges GROUP BY shape_id),
    centres AS (
        SELECT DISTINCT q, r, 76 * sqrt(3) * (q + r / 2) AS x, 114e0 * r AS y
        FROM (
            SELECT r, unnest(range(floor(west - r / 2)::BIGINT, floor(east - r / 2)::BIGINT + 2)) AS q FROM grid_rows))
    SELECT shape_id, q, r, {CELL_ID} AS ix
    FROM ({point_in_polygon("centres", "shape_id, q, r", "zone_edges", "x", "y", "x1 y1 x2 y2")}) WHERE NOT on_border"""

SAMPLES_MEETING_ZONES = f"WITH {IN_ZONES_CTE} SELECT {SAMPLE_KEY_COLUMNS}, shape_id, on_border FROM in_zones"
SAMPLES_INSIDE_ZONES = f"WITH {IN_ZONES_CTE} SELECT {SAMPLE_KEY_COLUMNS}, shape_id FROM in_zones WHERE NOT on_border"

ZONE_INTERSECTION_POINTS = f"""
    WITH {IN_ZONES_CTE}
    SELECT DISTINCT shape_id, 'POINT (' || {position_text("vehicle_x", "vehicle_y")} || ')' AS point_wkt
    FROM in_zones"""

ZONE_EMISSION_TOTALS = f"""
    WITH {IN_ZONES_CTE}
    SELECT shape_id, count(*) FILTER (NOT on_border) AS inside_samples, count(*) FILTER (on_border) AS border_samples,
           count(DISTINCT vehicle_id) FILTER (NOT on_border AND vehicle_id > 0) AS vehicle_count,
           coalesce(sum(emission) FILTER (NOT on_border), 0) AS total_emission
    FROM (SELECT DISTINCT shape_id FROM zone_edges) LEFT JOIN in_zones USING (shape_id) GROUP BY shape_id"""

_MOVEMENT_SEGMENT_COLUMNS = "from_x from_y vehicle_x vehicle_y"

GATE_CROSSINGS = f"""
    WITH {TRACKS_CTE}, {SHAPES_CTE},
    gates AS (SELECT * FROM shape_edges WHERE kind = 'LINESTRING'),
    crossings AS (
        SELECT shape_id, vehicle_id, {side("vehicle_x", "vehicle_y")} > 0 AS ends_left
        FROM steps, gates
        WHERE gap <= 5 AND ends_left <> ({side("from_x", "from_y")} > 0)
          AND sign({side("lon1", "lat1", _MOVEMENT_SEGMENT_COLUMNS)}) * sign({side("lon2", "lat2", _MOVEMENT_SEGMENT_COLUMNS)}) <= 0)
    SELECT shape_id, count(*) FILTER (ends_left) AS to_left, count(*) FILTER (NOT ends_left) AS to_right,
           count(DISTINCT vehicle_id) AS vehicle_count
    FROM (SELECT DISTINCT shape_id FROM gates) LEFT JOIN crossings USING (shape_id) GROUP BY shape_id"""

MONITOR_POINT_EXPOSURE = f"""
    WITH {POINTS_CTE}, {SHAPES_CTE},
    monitors AS (SELECT shape_id, parts[1][1][1][1] AS lon, parts[1][1][1][2] AS lat FROM parsed WHERE kind = 'POINT')
    SELECT shape_id, hour_no, count(*) AS sample_count,
           sum(vehicle_nox * (1 - d / 175)) AS nox_exposure, sum(vehicle_pmx * (1 - d / 175)) AS pmx_exposure
    FROM (SELECT *, sqrt((x - {east("lon")}) ^ 2 + (y - {north("lat")}) ^ 2) AS d FROM points, monitors)
    WHERE hour_no IS NOT NULL AND d < 175 GROUP BY ALL"""
