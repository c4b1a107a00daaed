"""DuckDB reference SQL for the grid queries."""

from roadplume.plans.common_sql import (
    CELL_ATTRIBUTES,
    CELL_ID,
    CELLS_CTE,
    SAMPLE_KEY_COLUMNS,
    POINTS_CTE,
    POLLUTANT_AGGREGATES,
    TRAFFIC_AGGREGATES,
    cell,
    connected_components_cte,
)

_CELL_TOTALS_CTE = f"""{CELLS_CTE},
    totals AS (SELECT q, r, {CELL_ID} AS ix, sum(emission) AS total_emission FROM in_cells GROUP BY q, r)"""
_ADJACENCY_CONDITION = "greatest(abs(one.q - other.q), abs(one.r - other.r), abs(one.q + one.r - other.q - other.r)) <= 1"

SAMPLE_GRID_CELLS = f"""
    WITH {CELLS_CTE}
    SELECT {SAMPLE_KEY_COLUMNS}, q, r, {CELL_ATTRIBUTES} FROM samples LEFT JOIN (SELECT row_no, q, r FROM in_cells) USING (row_no)"""

OCCUPIED_CELL_AREAS = (
    f"WITH {CELLS_CTE} SELECT DISTINCT q, r, {CELL_ATTRIBUTES} FROM in_cells"
)

EMISSION_HEATMAP = f"""
    WITH {POINTS_CTE}
    SELECT edge_m, q, r, {TRAFFIC_AGGREGATES}, {POLLUTANT_AGGREGATES}
    FROM (SELECT *, unnest({cell("edge_m")}) FROM points, unnest([76, 201, 532]) sizes(edge_m))
    GROUP BY ALL"""

NOISE_MAP = f"""
    WITH {CELLS_CTE}
    SELECT q, r, hour_no, count(*) AS sample_count, max(vehicle_noise) AS max_db,
           10 * log10(sum(10 ^ (vehicle_noise::DOUBLE / 10)) / 3600) AS level_db
    FROM in_cells WHERE hour_no IS NOT NULL AND vehicle_noise IS NOT NULL GROUP BY ALL"""

SIGNIFICANT_HOT_CELLS = f"""
    WITH {_CELL_TOTALS_CTE},
    overall AS (SELECT count(*) AS n, avg(total_emission) AS m, stddev_pop(total_emission) AS s FROM totals),
    around AS (
        SELECT one.q, one.r, one.total_emission, count(*) AS w, sum(other.total_emission) AS summed
        FROM totals one JOIN totals other ON {_ADJACENCY_CONDITION} GROUP BY ALL)
    SELECT q, r, total_emission, w::INT AS neighbourhood_cells,
           if(s = 0 OR w = n, NULL, (summed - m * w) / (s * sqrt((n * w - w * w) / (n - 1)))) AS z_score,
           coalesce(z_score > 1.96, false) AS is_hot
    FROM around, overall"""

POLLUTED_REGIONS = f"""
    WITH RECURSIVE {_CELL_TOTALS_CTE},
    polluted AS MATERIALIZED (SELECT * FROM totals QUALIFY total_emission > avg(total_emission) OVER ()),
    links AS MATERIALIZED (SELECT one.ix AS a, other.ix AS b FROM polluted one JOIN polluted other ON {_ADJACENCY_CONDITION}),
    {connected_components_cte("SELECT ix FROM polluted", "links")}
    SELECT arg_min(q, ix) AS region_q, arg_min(r, ix) AS region_r, count(*) AS cell_count,
           sum(total_emission) AS total_emission, max(total_emission) AS peak_emission
    FROM polluted JOIN labels ON node = ix GROUP BY label"""

EXACT_CELL_VEHICLES = f"""
    WITH {CELLS_CTE}
    SELECT ['cell_hour', 'cell', 'hour', 'all'][grouping(q, hour_no) + 1] AS detail, q, r, hour_no, {TRAFFIC_AGGREGATES}
    FROM in_cells WHERE vehicle_id > 0 AND hour_no IS NOT NULL
    GROUP BY GROUPING SETS ((q, r, hour_no), (q, r), (hour_no), ()) HAVING sample_count > 0"""
