"""DuckDB reference SQL for the lane queries."""

from roadplume.plans.common_sql import (
    ALL_POSITIVE,
    CHORDS_CTE,
    SAMPLE_KEY_COLUMNS,
    METRICS_CTE,
    POINTS_CTE,
    POLLUTING_LANES_CTE,
    TOTAL_EMISSION,
    POLLUTANT_AGGREGATES,
    buffer_sides,
    distance,
    side,
    within_distance,
)

_MEASUREMENT_KEY_COLUMNS = "lane_id, interval_id, interval_begin"

LANE_POLLUTANT_TOTALS = f"WITH {POLLUTING_LANES_CTE} SELECT * FROM lane_totals"
POLLUTING_LANES = (
    f"WITH {POLLUTING_LANES_CTE} SELECT * EXCLUDE (total_emission) FROM polluting"
)
LANE_TOTAL_EMISSION = (
    f"WITH {POLLUTING_LANES_CTE} SELECT lane_id, total_emission FROM polluting"
)
TOP_EMISSION_LANE = f"{LANE_TOTAL_EMISSION} WHERE lane_id IS NOT NULL ORDER BY total_emission DESC, lane_id LIMIT 1"

LANE_EMISSION_RANKING = f"""
    WITH {POLLUTING_LANES_CTE}
    SELECT *, row_number() OVER (ORDER BY total_emission DESC, lane_id NULLS LAST) AS emission_rank FROM polluting"""

HOURLY_HOTSPOTS = f"""
    WITH {POINTS_CTE},
    ranked AS (
        SELECT hour_no, lane_id, {TOTAL_EMISSION} AS total_emission,
               row_number() OVER (PARTITION BY hour_no ORDER BY total_emission DESC, lane_id) AS place,
               total_emission / sum(total_emission) OVER (PARTITION BY hour_no) AS emission_share
        FROM (SELECT hour_no, lane_id, {POLLUTANT_AGGREGATES} FROM samples GROUP BY ALL)
        WHERE hour_no IS NOT NULL AND lane_id IS NOT NULL AND {ALL_POSITIVE})
    SELECT now.hour_no, now.place::INT AS emission_rank, now.lane_id, now.total_emission, now.emission_share,
           earlier.place AS previous_rank
    FROM ranked now LEFT JOIN ranked earlier ON earlier.lane_id = now.lane_id AND earlier.hour_no = now.hour_no - 1
    WHERE now.place <= 3"""

COMBINED_LANE_SAMPLES = (
    "SELECT * FROM lane_stats UNION ALL BY NAME SELECT * FROM emissions"
)

LANE_VEHICLE_COUNTS = f"""
    SELECT lane_id, count(DISTINCT vehicle_id) AS vehicle_count FROM ({COMBINED_LANE_SAMPLES}) GROUP BY lane_id"""

LANE_VEHICLE_RANKING = f"""
    SELECT *, row_number() OVER (ORDER BY vehicle_count DESC, lane_id NULLS LAST) AS vehicle_rank
    FROM ({LANE_VEHICLE_COUNTS})"""

LANE_POSITIONS = "SELECT lane_id, vehicle_pos AS lane_pos, vehicle_x AS lon, vehicle_y AS lat FROM emissions"

LANE_EXTENT = """
    SELECT lane_id, min(vehicle_pos) AS start_pos_lane, max(vehicle_pos) AS end_pos_lane
    FROM emissions GROUP BY lane_id"""

LANE_START_SAMPLES = """
    SELECT lane_id, vehicle_pos, vehicle_x, vehicle_y, vehicle_id FROM emissions WHERE lane_id IS NOT NULL
    QUALIFY vehicle_pos = min(vehicle_pos) OVER (PARTITION BY lane_id)"""

LANE_ENDPOINTS = f"WITH {CHORDS_CTE} SELECT * FROM ends"

STACKED_LANE_ENDPOINTS = f"""
    WITH {CHORDS_CTE}
    SELECT lane_id, 1 AS point_no, start_x AS lon, start_y AS lat FROM ends
    UNION ALL SELECT lane_id, 2, end_x, end_y FROM ends"""

LANE_CENTRE_LINES = f"""
    WITH {CHORDS_CTE},
    means AS (
        SELECT lane_id, floor(vehicle_pos::DOUBLE / 10) AS stretch, avg(vehicle_x) AS lon, avg(vehicle_y) AS lat
        FROM emissions WHERE lane_id IS NOT NULL AND vehicle_pos + vehicle_x + vehicle_y IS NOT NULL GROUP BY ALL)
    SELECT lane_id, [[start_x, start_y]] || points[2:-2] || [[end_x, end_y]] AS coordinates
    FROM ends
    JOIN (SELECT lane_id, list([lon, lat] ORDER BY stretch) AS points FROM means GROUP BY lane_id) USING (lane_id)"""

LANE_CHORDS = f"""
    WITH {CHORDS_CTE}
    SELECT * EXCLUDE (x1, y1, x2, y2, line_wkt), sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS chord_m, line_wkt FROM chords"""

LANE_CHORD_OFFSETS = f"""
    WITH {POINTS_CTE}, {CHORDS_CTE}
    SELECT lane_id, avg({distance()}) AS mean_offset_m, max({distance()}) AS max_offset_m
    FROM points JOIN chords USING (lane_id) GROUP BY lane_id"""

SAMPLES_ON_CHORDS = f"""
    WITH {CHORDS_CTE}
    SELECT lane_id, {SAMPLE_KEY_COLUMNS},
           [start_x, start_y] = [end_x, end_y] OR [vehicle_x, vehicle_y] NOT IN ([start_x, start_y], [end_x, end_y])
               AS is_interior
    FROM emissions JOIN ends USING (lane_id)
    WHERE {side("vehicle_x", "vehicle_y", "start_x start_y end_x end_y")} = 0
      AND (vehicle_x - start_x) * (vehicle_x - end_x) + (vehicle_y - start_y) * (vehicle_y - end_y) <= 0"""

LANE_ZONE_MEASURES = f"""
    WITH {CHORDS_CTE}
    SELECT lane_id, (count(*) + 1)::INT AS ring_points,
           any_value(350 * sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) + 16 * 175 ^ 2 * sin(pi() / 16)) AS zone_area,
           min(corner_x) AS min_x, min(corner_y) AS min_y, max(corner_x) AS max_x, max(corner_y) AS max_y
    FROM ({buffer_sides("chords", "lane_id", 175)}) JOIN chords USING (lane_id)
    GROUP BY lane_id"""

ALL_LANE_ZONE_TRAFFIC = f"""
    WITH {POINTS_CTE}, {CHORDS_CTE},
    near AS (SELECT chords.lane_id, vehicle_id, emission FROM points JOIN chords ON {within_distance(175)} WHERE vehicle_id > 0)
    SELECT lane_id, count(vehicle_id) AS sample_count, count(DISTINCT vehicle_id) AS vehicle_count,
           coalesce(sum(emission), 0) AS nearby_emission
    FROM chords LEFT JOIN near USING (lane_id) GROUP BY lane_id"""

LANE_INTERVAL_METRICS = f"WITH {METRICS_CTE} SELECT * FROM float_metrics"
LANE_LENGTH = f"WITH {METRICS_CTE} SELECT {_MEASUREMENT_KEY_COLUMNS}, lane_length FROM float_metrics"
LANE_DISTANCE_TRAVELLED = f"WITH {METRICS_CTE} SELECT {_MEASUREMENT_KEY_COLUMNS}, total_distance_travelled FROM float_metrics"
LANE_TRAFFIC_VOLUME = f"WITH {METRICS_CTE} SELECT {_MEASUREMENT_KEY_COLUMNS}, COLUMNS('volume') FROM float_metrics"
LANE_TRAFFIC_SUMMARY = f"WITH {METRICS_CTE} SELECT * FROM lane_summary"

EDGE_CONGESTION = """
    SELECT *, lag(relative_speed) OVER (PARTITION BY edge_id ORDER BY interval_begin) AS previous_speed
    FROM (
        SELECT edge_id, interval_begin, count(DISTINCT lane_id) AS lane_count,
               0.15e0 * sum(lane_entered) AS hourly_flow, sum(lane_timeloss) AS time_loss,
               sum(lane_speedrelative * weight) / sum(weight) AS relative_speed
        FROM (
            SELECT *, if(lane_speedrelative IS NOT NULL AND lane_sampledseconds > 0, lane_sampledseconds::DOUBLE, NULL)
                AS weight
            FROM lane_stats)
        WHERE edge_id IS NOT NULL AND interval_begin IS NOT NULL
        GROUP BY ALL)"""

LANE_SOURCE_COMPARISON = """
    SELECT reported.*, count(timestep_time) AS sample_count, avg(vehicle_speed) AS sampled_speed,
           count(timestep_time) / nullif(reported_seconds, 0) AS coverage
    FROM (
        SELECT lane_id, interval_begin, interval_end,
               avg(lane_sampledseconds) AS reported_seconds, avg(lane_speed) AS reported_speed
        FROM lane_stats WHERE lane_id IS NOT NULL AND interval_begin IS NOT NULL AND interval_end IS NOT NULL
        GROUP BY ALL) reported
    LEFT JOIN emissions ON emissions.lane_id = reported.lane_id
        AND interval_begin <= timestep_time AND timestep_time < interval_end
    GROUP BY 1, 2, 3, 4, 5"""
