"""DuckDB reference SQL for the bridge queries."""

from roadplume.plans.common_sql import (
    BRIDGES_CTE,
    CELL_ATTRIBUTES,
    CELL_ID,
    CELLS_CTE,
    DRIVING_AGGREGATES,
    SAMPLE_KEY_COLUMNS,
    POINTS_CTE,
    TRAFFIC_AGGREGATES,
    bridge_cells,
    cell,
    distance,
    east,
    north,
    side,
    within_distance,
)

LONGEST_BRIDGE_CTE = f"""{POINTS_CTE}, {BRIDGES_CTE},
    longest AS (
        SELECT bridges.*, length_deg AS bridge_length FROM bridges JOIN bridge_lengths USING (bridge_id)
        ORDER BY length_deg DESC, bridge_id LIMIT 1),
    measured AS (
        SELECT row_no, bridge_id, min({distance("vehicle_x", "vehicle_y", "lon1 lat1 lon2 lat2")}) AS distance_deg,
               bool_or({side("vehicle_x", "vehicle_y")} = 0
                   AND (vehicle_x - lon1) * (vehicle_x - lon2) + (vehicle_y - lat1) * (vehicle_y - lat2) <= 0
               ) AS on_line
        FROM samples, (SELECT * FROM bridge_segments SEMI JOIN longest USING (bridge_id))
        GROUP BY ALL),
    near AS (SELECT * FROM samples JOIN measured USING (row_no) WHERE vehicle_id > 0 AND distance_deg < 0.05),
    vehicles AS (
        SELECT *, (row_number() OVER (ORDER BY max_vehicle_waiting DESC NULLS LAST, vehicle_id))::INT AS wait_rank
        FROM (SELECT vehicle_id, bridge_id, {DRIVING_AGGREGATES} FROM near GROUP BY ALL))"""

GRID_PAIRS_CTE = f"""{CELLS_CTE}, {BRIDGES_CTE},
    grid_pairs AS (SELECT * FROM in_cells JOIN ({bridge_cells()}) USING (q, r))"""

_TRUE_PAIRS_CTE = f"""{POINTS_CTE}, {BRIDGES_CTE},
    true_pairs AS MATERIALIZED (
        SELECT * FROM (SELECT DISTINCT row_no, bridge_id FROM points JOIN bridge_segments ON {within_distance(150)})
        JOIN points USING (row_no))"""

BRIDGE_LINES = f"WITH {BRIDGES_CTE} SELECT * FROM bridges"
BRIDGE_LENGTHS = f"WITH {BRIDGES_CTE} SELECT * FROM bridge_lengths"

BRIDGE_GEOJSON = f"""
    WITH {BRIDGES_CTE}
    SELECT bridge_id, json_object('type', 'LineString', 'coordinates', coordinates)::VARCHAR AS geojson FROM bridges"""

BRIDGE_LENGTH_RANKING = f"""
    WITH {BRIDGES_CTE}
    SELECT *, row_number() OVER (ORDER BY length_deg DESC, bridge_id) AS rank_deg,
           row_number() OVER (ORDER BY length_m DESC, bridge_id) AS rank_m
    FROM bridge_lengths"""

PROJECT_BRIDGE_VERTICES = f"""
    WITH {BRIDGES_CTE}
    SELECT bridge_id, point_no::INT AS point_no, {east("p[1]")} AS local_x, {north("p[2]")} AS local_y,
           if(abs(p[2]) <= 85.06, 6378137 * radians(p[1]), NULL) AS mercator_x,
           if(abs(p[2]) <= 85.06, 6378137 * atanh(sin(radians(p[2]))), NULL) AS mercator_y,
           if(abs(p[2]) <= 85.06, [mercator_y, mercator_x], NULL) AS flipped
    FROM (SELECT bridge_id, generate_subscripts(coordinates, 1) AS point_no, unnest(coordinates) AS p FROM bridges)"""

BRIDGE_ZONE_CELLS = (
    f"WITH {BRIDGES_CTE} SELECT *, {CELL_ATTRIBUTES} FROM ({bridge_cells()})"
)
BRIDGE_CELL_SETS = f"SELECT bridge_id, list(ix ORDER BY ix) AS ix_set FROM ({BRIDGE_ZONE_CELLS}) GROUP BY bridge_id"

LONGEST_BRIDGE = f"WITH {LONGEST_BRIDGE_CTE} SELECT * FROM longest"
SAMPLES_NEAR_LONGEST_BRIDGE = (
    f"WITH {LONGEST_BRIDGE_CTE} SELECT {SAMPLE_KEY_COLUMNS} FROM near"
)
BRIDGE_VEHICLE_COUNT = f"WITH {LONGEST_BRIDGE_CTE} SELECT count(DISTINCT vehicle_id) AS vehicle_on_bridge FROM near"
BRIDGE_VEHICLE_STATS = (
    f"WITH {LONGEST_BRIDGE_CTE} SELECT * EXCLUDE (wait_rank) FROM vehicles"
)
LONGEST_WAITING_VEHICLES = (
    f"WITH {LONGEST_BRIDGE_CTE} SELECT * FROM vehicles WHERE wait_rank <= 20"
)

LONGEST_BRIDGE_TRAFFIC = f"""
    WITH {LONGEST_BRIDGE_CTE} SELECT * REPLACE (if(wait_rank <= 20, wait_rank, NULL) AS wait_rank) FROM vehicles"""

LONGEST_BRIDGE_SAMPLE_RELATIONS = f"""
    WITH {LONGEST_BRIDGE_CTE}
    SELECT {SAMPLE_KEY_COLUMNS}, on_line AS line_intersects,
           on_line AND (head = tail OR [vehicle_x, vehicle_y] NOT IN (head, tail)) AS line_contains, distance_deg
    FROM samples JOIN measured USING (row_no), (SELECT coordinates[1] AS head, coordinates[-1] AS tail FROM longest)"""

BRIDGE_GRID_PAIRS = f"WITH {GRID_PAIRS_CTE} SELECT bridge_id, {CELL_ID} AS ix, {SAMPLE_KEY_COLUMNS} FROM grid_pairs"
BRIDGE_GRID_PAIR_COUNT = (
    f"WITH {GRID_PAIRS_CTE} SELECT count(*) AS pair_count FROM grid_pairs"
)
BRIDGE_GRID_TRAFFIC = f"WITH {GRID_PAIRS_CTE} SELECT bridge_id, {TRAFFIC_AGGREGATES} FROM grid_pairs GROUP BY bridge_id"

BRIDGE_EXACT_TRAFFIC = f"""
    WITH {_TRUE_PAIRS_CTE}
    SELECT bridge_id, count(row_no) AS sample_count, count(DISTINCT vehicle_id) AS vehicle_count, {DRIVING_AGGREGATES}
    FROM bridge_lengths LEFT JOIN (SELECT * FROM true_pairs WHERE vehicle_id > 0) USING (bridge_id)
    GROUP BY bridge_id"""

BRIDGE_PASSAGES = f"""
    WITH {_TRUE_PAIRS_CTE},
    gaps AS (
        SELECT *, timestep_time::DOUBLE
            - lag(timestep_time) OVER (PARTITION BY bridge_id, vehicle_id ORDER BY timestep_time) AS gap
        FROM true_pairs WHERE vehicle_id > 0 AND timestep_time IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 10) OVER (PARTITION BY bridge_id, vehicle_id ORDER BY timestep_time) AS passage
        FROM gaps)
    SELECT * EXCLUDE (avg_vehicle_electricity) FROM (
        SELECT bridge_id, vehicle_id, min(timestep_time) AS enter_time, max(timestep_time) AS leave_time,
               count(*) AS sample_count, {DRIVING_AGGREGATES}
        FROM numbered GROUP BY bridge_id, vehicle_id, passage)"""


def _grid_accuracy_sql(edge_m: int) -> str:
    return f"""
    SELECT {edge_m} AS edge_m, count(*) FILTER (is_true AND is_matched) AS found_pairs,
           count(*) FILTER (is_matched IS NULL) AS missed_pairs, count(*) FILTER (is_true IS NULL) AS false_pairs
    FROM (SELECT row_no, bridge_id, true AS is_true FROM true_pairs)
    FULL JOIN (
        SELECT row_no, bridge_id, true AS is_matched
        FROM (SELECT row_no, unnest({cell(str(edge_m))}) FROM points) JOIN ({bridge_cells(edge_m)}) USING (q, r))
    USING (row_no, bridge_id)"""


GRID_JOIN_ACCURACY = f"WITH {_TRUE_PAIRS_CTE} {_grid_accuracy_sql(29)} UNION ALL {_grid_accuracy_sql(76)} UNION ALL {_grid_accuracy_sql(201)}"

NEAREST_BRIDGE = f"""
    WITH {POINTS_CTE}, {BRIDGES_CTE},
    positions AS (SELECT vehicle_x, vehicle_y, x, y, count(*) AS sample_count FROM points GROUP BY ALL),
    best AS (SELECT positions.*, min({distance()}) AS least_distance FROM positions, bridge_segments GROUP BY ALL)
    SELECT vehicle_x, vehicle_y, sample_count, unnest(min({{'bridge_id': bridge_id, 'distance_m': {distance()}}}))
    FROM best, bridge_segments
    WHERE {distance()} <= least_distance + 1e-6
    GROUP BY vehicle_x, vehicle_y, sample_count"""
