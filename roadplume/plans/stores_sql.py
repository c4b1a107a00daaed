"""DuckDB reference SQL for the store queries."""

from roadplume.plans.common_sql import BRIDGES_CTE, SAMPLE_KEY_COLUMNS
from roadplume.schemas import SAMPLES

VALIDATE_SAMPLES = f"""
    WITH alone AS (
        SELECT *, CASE
            WHEN timestep_time IS NULL THEN 'no_time'
            WHEN vehicle_id IS NULL OR vehicle_id < 0 THEN 'no_vehicle'
            WHEN vehicle_x IS NULL OR vehicle_y IS NULL THEN 'no_position'
            WHEN least(vehicle_speed, vehicle_fuel, vehicle_co, vehicle_co2, vehicle_hc, vehicle_nox, vehicle_pmx) < 0
                THEN 'negative_reading'
            WHEN row_number() OVER (PARTITION BY {", ".join(SAMPLES.names)}) > 1 THEN 'repeat' END AS defect
        FROM emissions),
    judged AS (
        SELECT *, coalesce(defect, if(
            count(*) FILTER (defect IS NULL) OVER (PARTITION BY vehicle_id, timestep_time) > 1, 'conflict', 'clean'))
            AS verdict
        FROM alone)
    SELECT verdict, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count, sum(vehicle_co2) AS total_co2
    FROM judged GROUP BY verdict"""

SPATIAL_STORE_WINDOW = f"""
    SELECT {SAMPLE_KEY_COLUMNS}, lane_id, vehicle_speed, vehicle_co2 FROM emissions
    WHERE vehicle_x BETWEEN 20.455e0 AND 20.465e0 AND vehicle_y BETWEEN 44.797e0 AND 44.803e0
      AND timestep_time >= 21600 AND timestep_time < 36000"""

EXPORT_BRIDGE_FEATURES = f"""
    WITH {BRIDGES_CTE} SELECT bridge_id, coordinates, coalesce(properties, map()) AS properties FROM bridges"""

EXPORTED_FEATURE_LINES = f"""
    SELECT json_object(
        'type', 'Feature', 'id', bridge_id,
        'geometry', json_object('type', 'LineString', 'coordinates', coordinates),
        'properties', properties)::VARCHAR AS feature
    FROM ({EXPORT_BRIDGE_FEATURES})"""
