"""DuckDB reference SQL for the vehicle queries."""

from roadplume.plans.common_sql import (
    SAMPLE_KEY_COLUMNS,
    POINTS_CTE,
    TRACKS_CTE,
    cell,
    position_text,
    connected_components_cte,
)

_TRIPS = f"""{TRACKS_CTE},
    trips AS (
        SELECT vehicle_id, trip_no::INT AS trip_no, min(timestep_time) AS start_time, max(timestep_time) AS end_time,
               count(*) AS point_count,
               sum(if(gap <= 60, sqrt(((vehicle_x - from_x) * 78901) ^ 2 + ((vehicle_y - from_y) * 111195) ^ 2), 0))
                   AS length_m,
               list([vehicle_x, vehicle_y] ORDER BY timestep_time) AS coordinates,
               arg_min([x, y], timestep_time) AS origin, arg_max([x, y], timestep_time) AS destination
        FROM (
            SELECT *, 1 + count(*) FILTER (gap > 60) OVER (PARTITION BY vehicle_id ORDER BY timestep_time) AS trip_no
            FROM steps)
        GROUP BY vehicle_id, trip_no)"""

_LANE_STEPS = """
    lane_steps AS (
        SELECT *, if(time - lag(time) OVER by_time <= 5, lag(lane_id) OVER by_time, NULL) AS from_lane
        FROM (
            SELECT vehicle_id, timestep_time::DOUBLE AS time, min(lane_id) AS lane_id FROM emissions
            WHERE vehicle_id > 0 AND timestep_time IS NOT NULL AND lane_id IS NOT NULL GROUP BY ALL)
        WINDOW by_time AS (PARTITION BY vehicle_id ORDER BY time))"""

VEHICLE_SAMPLES = (
    f"SELECT {SAMPLE_KEY_COLUMNS}, lane_id FROM emissions WHERE vehicle_id > 0"
)

SAMPLE_LOCATIONS = """
    SELECT timestep_time, vehicle_id, if(vehicle_x + vehicle_y IS NULL, NULL, [vehicle_x, vehicle_y]) AS location
    FROM emissions"""

SAMPLE_POINTS_WKT = f"""
    SELECT timestep_time, vehicle_id, lane_id, vehicle_x AS lon, vehicle_y AS lat,
           'POINT (' || {position_text("vehicle_x", "vehicle_y")} || ')' AS wkt
    FROM emissions"""

VEHICLE_TRIPS = f"WITH {_TRIPS} SELECT * EXCLUDE (origin, destination) FROM trips"

ORIGIN_DESTINATION_MATRIX = f"""
    WITH {_TRIPS}
    SELECT a.q AS origin_q, a.r AS origin_r, b.q AS destination_q, b.r AS destination_r, count(*) AS trip_count,
           count(DISTINCT vehicle_id) AS vehicle_count, avg(end_time::DOUBLE - start_time) AS mean_seconds
    FROM (
        SELECT *, {cell("532", "origin[1]", "origin[2]")} AS a, {cell("532", "destination[1]", "destination[2]")} AS b
        FROM trips WHERE point_count > 1)
    GROUP BY ALL"""

STOP_EPISODES = """
    WITH kept AS (
        SELECT *, vehicle_speed::DOUBLE < 0.1e0 AS stands FROM emissions
        WHERE vehicle_id > 0 AND timestep_time IS NOT NULL AND vehicle_speed >= 0
        QUALIFY row_number() OVER (
            PARTITION BY vehicle_id, timestep_time
            ORDER BY vehicle_speed, vehicle_fuel NULLS LAST, lane_id NULLS LAST) = 1),
    linked AS (
        SELECT *, lag(stands) OVER by_time AND timestep_time::DOUBLE - lag(timestep_time) OVER by_time <= 5 AS continues
        FROM kept WINDOW by_time AS (PARTITION BY vehicle_id ORDER BY timestep_time)),
    numbered AS (
        SELECT *,
            count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY vehicle_id ORDER BY timestep_time) AS episode
        FROM linked WHERE stands)
    SELECT vehicle_id, min(timestep_time) AS start_time, max(timestep_time) AS end_time,
           first(lane_id ORDER BY timestep_time) AS lane_id, count(*) AS sample_count, sum(vehicle_fuel) AS idle_fuel
    FROM numbered GROUP BY vehicle_id, episode HAVING end_time::DOUBLE - start_time >= 3"""

STOP_CLUSTERS = f"""
    WITH RECURSIVE {POINTS_CTE},
    spots AS MATERIALIZED (
        SELECT floor(x)::BIGINT AS spot_x, floor(y)::BIGINT AS spot_y, count(DISTINCT vehicle_id) AS vehicle_count,
               row_number() OVER (ORDER BY spot_x, spot_y) AS spot
        FROM points WHERE vehicle_id > 0 AND vehicle_speed >= 0 AND vehicle_speed::DOUBLE < 0.1e0
        GROUP BY spot_x, spot_y),
    neighbours AS MATERIALIZED (
        SELECT one.spot AS a, other.spot AS b, other.vehicle_count AS weight FROM spots one, spots other
        WHERE (one.spot_x - other.spot_x) ^ 2 + (one.spot_y - other.spot_y) ^ 2 <= 400),
    cores AS MATERIALIZED (SELECT a FROM neighbours GROUP BY a HAVING sum(weight) >= 4),
    links AS MATERIALIZED (SELECT a, b FROM neighbours WHERE a IN (FROM cores) AND b IN (FROM cores)),
    {connected_components_cte("FROM cores", "links")},
    named AS (SELECT a, min(label) AS label FROM neighbours JOIN labels ON node = b GROUP BY a)
    SELECT spots.* EXCLUDE (spot), spots.spot IN (FROM cores) AS is_core,
           leader.spot_x AS cluster_x, leader.spot_y AS cluster_y
    FROM spots LEFT JOIN named ON a = spots.spot LEFT JOIN spots leader ON leader.spot = label"""

LANE_TRAVEL_TIMES = f"""
    WITH {_LANE_STEPS},
    visits AS (
        SELECT lane_id, lead(time) OVER by_time - time AS duration
        FROM lane_steps WHERE from_lane IS DISTINCT FROM lane_id
        WINDOW by_time AS (PARTITION BY vehicle_id ORDER BY time)
        QUALIFY from_lane IS NOT NULL AND lead(from_lane) OVER by_time IS NOT NULL)
    SELECT lane_id, count(*) AS visit_count, avg(duration) AS mean_seconds,
           list_sort(list(duration))[(count(*) + 1) // 2] AS median_seconds,
           list_sort(list(duration))[(9 * count(*) + 9) // 10] AS p90_seconds
    FROM visits GROUP BY lane_id"""

LANE_FLOW_RANK = f"""
    WITH RECURSIVE {_LANE_STEPS},
    moves AS MATERIALIZED (SELECT from_lane, lane_id AS to_lane FROM lane_steps WHERE from_lane <> lane_id),
    lanes AS MATERIALIZED (
        SELECT lane_id, sum(entering)::BIGINT AS in_moves, sum(1 - entering)::BIGINT AS out_moves, count(*) OVER () AS n
        FROM (SELECT unnest([from_lane, to_lane]) AS lane_id, unnest([0, 1]) AS entering FROM moves) GROUP BY lane_id),
    walk(step, lane_id, score) AS (
        SELECT 0, lane_id, 1 / n FROM lanes
        UNION ALL
        SELECT step + 1, lane_id, coalesce(inflow, 0) + (1 - sum(inflow) OVER ()) / n
        FROM walk JOIN lanes USING (lane_id) LEFT JOIN (
            SELECT to_lane AS lane_id, 0.85 * sum(score / out_moves) AS inflow
            FROM walk JOIN lanes USING (lane_id) JOIN moves ON from_lane = walk.lane_id
            GROUP BY to_lane) USING (lane_id)
        WHERE step < 180)
    SELECT lane_id, in_moves, out_moves, score AS flow_score FROM walk JOIN lanes USING (lane_id) WHERE step = 180"""

FLEET_EMISSION_FACTORS = """
    SELECT CASE grouping(vehicle_eclass, speed_band) WHEN 0 THEN 'band' WHEN 1 THEN 'class' ELSE 'fleet' END AS detail,
           vehicle_eclass, speed_band, count(*) AS sample_count, sum(vehicle_speed) / 1000 AS distance_km,
           sum(vehicle_co2) / nullif(sum(vehicle_speed), 0) AS co2_g_km,
           sum(vehicle_nox) / nullif(sum(vehicle_speed), 0) AS nox_g_km,
           sum(vehicle_fuel) / nullif(sum(vehicle_speed), 0) AS fuel_g_km
    FROM (SELECT *, 5 * floor(vehicle_speed::DOUBLE / 5)::BIGINT AS speed_band FROM emissions)
    WHERE vehicle_speed >= 0 AND vehicle_co2 >= 0 AND vehicle_nox >= 0 AND vehicle_fuel >= 0
    GROUP BY ROLLUP (vehicle_eclass, speed_band) HAVING sample_count > 0"""

DETECT_HIGH_EMITTERS = """
    WITH vehicles AS (
        SELECT vehicle_id, vehicle_eclass, sum(vehicle_nox) / sum(vehicle_fuel) AS nox_per_fuel FROM emissions
        WHERE vehicle_id > 0 AND vehicle_eclass IS NOT NULL AND vehicle_fuel > 0 AND vehicle_nox >= 0
        GROUP BY ALL HAVING count(*) >= 10),
    centred AS (SELECT *, median(nox_per_fuel) OVER (PARTITION BY vehicle_eclass) AS class_median FROM vehicles),
    spread AS (
        SELECT *, median(abs(nox_per_fuel - class_median)) OVER (PARTITION BY vehicle_eclass) AS class_spread
        FROM centred)
    SELECT *, class_spread > 0 AND nox_per_fuel > class_median + 5 * class_spread AS is_high_emitter FROM spread"""

FOLLOWING_GAPS = """
    WITH kept AS (
        SELECT * FROM emissions
        WHERE vehicle_id > 0 AND timestep_time + vehicle_pos IS NOT NULL AND lane_id IS NOT NULL AND vehicle_speed >= 0
        QUALIFY row_number() OVER (
            PARTITION BY vehicle_id, timestep_time ORDER BY lane_id, vehicle_pos, vehicle_speed) = 1),
    led AS (
        SELECT lane_id, timestep_time, f.vehicle_id AS follower_id, l.vehicle_id AS leader_id,
               l.vehicle_pos::DOUBLE - f.vehicle_pos AS gap, f.vehicle_speed::DOUBLE - l.vehicle_speed AS closing
        FROM kept f JOIN kept l USING (lane_id, timestep_time) WHERE gap > 0
        QUALIFY row_number() OVER (PARTITION BY follower_id, timestep_time ORDER BY l.vehicle_pos, leader_id) = 1)
    SELECT lane_id, follower_id, leader_id, count(*) AS sample_count, min(timestep_time) AS first_time,
           max(timestep_time) AS last_time, min(gap) AS min_gap_m, avg(gap) AS mean_gap_m,
           min(gap / closing) FILTER (closing > 0) AS min_collision_seconds
    FROM led GROUP BY ALL"""
