"""DuckDB reference SQL for the hotspot queries. A point is inside the zone if it lies left of every polygon edge."""

from roadplume.plans.common_sql import (
    CHORDS_CTE,
    SAMPLE_KEY_COLUMNS,
    METRICS_CTE,
    POINTS_CTE,
    POLLUTING_LANES_CTE,
    buffer_sides,
    distance,
    side,
)

_LEFT_OF_SIDE = side("x", "y", "corner_x corner_y next_x next_y")
_AREA = "sum(corner_x * next_y - next_x * corner_y) / 2"


def hotspot(radius: float = 175, min_vehicle_id: int = 1) -> str:
    return f"""{POINTS_CTE}, {POLLUTING_LANES_CTE}, {CHORDS_CTE}, {METRICS_CTE},
    top_lane AS (SELECT * FROM polluting WHERE lane_id IS NOT NULL ORDER BY total_emission DESC, lane_id LIMIT 1),
    chord AS (SELECT * FROM chords SEMI JOIN top_lane USING (lane_id)),
    sides AS ({buffer_sides("chord", "lane_id", radius)}),
    depths AS (
        SELECT row_no, min({_LEFT_OF_SIDE}) AS depth
        FROM samples, sides GROUP BY row_no),
    related AS (SELECT samples.*, depth, {distance()} AS distance_m FROM samples JOIN depths USING (row_no), chord),
    in_zone AS (SELECT * FROM related WHERE depth > 0 AND vehicle_id >= {min_vehicle_id})"""


_SUMMARY_QUERY = f"""
    SELECT lane_id, total_emission, (SELECT {_AREA} FROM sides) AS zone_area,
           (SELECT count(DISTINCT vehicle_id) FROM in_zone) AS vehicle_count
    FROM top_lane"""

POLLUTION_HOTSPOT = f"WITH {hotspot()} {_SUMMARY_QUERY}"
POLLUTION_HOTSPOT_150 = f"WITH {hotspot(150, 0)} {_SUMMARY_QUERY}"
ZONE_SAMPLES = f"WITH {hotspot()} SELECT {SAMPLE_KEY_COLUMNS}, lane_id FROM in_zone"
ZONE_VEHICLES = f"WITH {hotspot()} SELECT DISTINCT vehicle_id FROM in_zone"
ZONE_VEHICLE_COUNT = (
    f"WITH {hotspot()} SELECT count(DISTINCT vehicle_id) AS vehicle_count FROM in_zone"
)

TOP_POLLUTION_HOTSPOTS = f"""
    WITH {POINTS_CTE}, {POLLUTING_LANES_CTE}, {CHORDS_CTE},
    leaders AS (SELECT * FROM polluting WHERE lane_id IS NOT NULL ORDER BY total_emission DESC, lane_id LIMIT 10),
    sides AS MATERIALIZED ({buffer_sides("(FROM chords SEMI JOIN leaders USING (lane_id))", "lane_id", 175)}),
    inside AS (
        SELECT sides.lane_id, vehicle_id FROM points, sides WHERE vehicle_id > 0
        GROUP BY sides.lane_id, vehicle_id, row_no HAVING min({_LEFT_OF_SIDE}) > 0)
    SELECT lane_id, total_emission, (SELECT {_AREA} FROM sides WHERE lane_id = leaders.lane_id) AS zone_area,
           (SELECT count(DISTINCT vehicle_id) FROM inside WHERE lane_id = leaders.lane_id) AS vehicle_count
    FROM leaders"""

HOTSPOT_SAMPLE_RELATIONS = f"""
    WITH {hotspot()}
    SELECT {SAMPLE_KEY_COLUMNS}, depth >= 0 AS zone_intersects, depth > 0 AS zone_contains, distance_m,
           if(depth >= 0, [vehicle_x, vehicle_y], NULL) AS intersection_point
    FROM related"""

FARTHEST_FROM_HOTSPOT = f"""
    WITH {hotspot()}
    SELECT (row_number() OVER (ORDER BY distance_m DESC))::INT AS distance_rank, distance_m
    FROM related WHERE vehicle_id > 0 AND distance_m IS NOT NULL QUALIFY distance_rank <= 20"""

HOTSPOT_LANE_SAMPLE_JOIN = f"""
    WITH {hotspot()}
    SELECT lane_id, vehicle_id, timestep_time, float_metrics.* EXCLUDE (lane_id, interval_id)
    FROM in_zone JOIN float_metrics USING (lane_id)"""

HOTSPOT_LANE_PREVIEW = f"{HOTSPOT_LANE_SAMPLE_JOIN} ORDER BY ALL NULLS FIRST LIMIT 20"

HOTSPOT_LANE_REPORT = f"""
    WITH {hotspot()}
    SELECT *, (SELECT count(*) FROM in_zone WHERE in_zone.lane_id = lane_summary.lane_id) AS zone_samples
    FROM lane_summary"""
