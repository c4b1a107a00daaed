"""DuckDB SQL fragments shared by the reference queries: column lists, formulas and common table expressions."""

POLLUTANTS = ("co", "co2", "hc", "nox", "pmx")
POLLUTANT_AGGREGATES = ", ".join(
    f"sum(vehicle_{name}) AS total_{name}" for name in POLLUTANTS
)
ALL_POSITIVE = " AND ".join(f"total_{name} > 0" for name in POLLUTANTS)
TOTAL_EMISSION = " + ".join(f"total_{name}" for name in POLLUTANTS)
EMISSION = " + ".join(f"coalesce(vehicle_{name}::DOUBLE, 0)" for name in POLLUTANTS)
SAMPLE_KEY_COLUMNS = "timestep_time, vehicle_id, vehicle_x, vehicle_y"
TRAFFIC_AGGREGATES = (
    "count(*) AS sample_count, count(DISTINCT vehicle_id) AS vehicle_count"
)
DRIVING_AGGREGATES = """sum(vehicle_fuel) AS sum_vehicle_fuel, avg(vehicle_speed) AS avg_vehicle_speed,
    avg(vehicle_electricity) AS avg_vehicle_electricity, max(vehicle_waiting) AS max_vehicle_waiting"""
CELL_ID = "(q + 1073741824) * 2147483648 + r + 1073741824"
CELL_ATTRIBUTES = f"""{CELL_ID} AS ix,
    1.5 * sqrt(3) * 0.076 ^ 2 * cos(radians(44.8 + 114 * r / 111195)) / cos(radians(44.8)) AS grid_area"""


def east(lon: str) -> str:
    return f"(({lon} - 20.46e0) * 78901)"


def north(lat: str) -> str:
    return f"(({lat} - 44.8e0) * 111195)"


def distance(px: str = "x", py: str = "y", endpoints: str = "x1 y1 x2 y2") -> str:
    """Build a point-to-segment distance expression, clamping the point's projection to the segment."""
    x1, y1, x2, y2 = endpoints.split()
    dx, dy = f"({x2} - {x1})", f"({y2} - {y1})"
    fraction = f"(({px} - {x1}) * {dx} + ({py} - {y1}) * {dy}) / nullif({dx} * {dx} + {dy} * {dy}, 0)"
    clamped_fraction = f"least(1, greatest(0, {fraction}))"
    return f"sqrt(({px} - {x1} - {clamped_fraction} * {dx}) ^ 2 + ({py} - {y1} - {clamped_fraction} * {dy}) ^ 2)"


def within_distance(radius: float, px: str = "x", py: str = "y") -> str:
    """Build a join condition matching points strictly within `radius` of a segment."""
    return f"""{px} BETWEEN least(x1, x2) - {radius} AND greatest(x1, x2) + {radius}
        AND {py} BETWEEN least(y1, y2) - {radius} AND greatest(y1, y2) + {radius} AND {distance(px, py)} < {radius}"""


def side(px: str, py: str, endpoints: str = "lon1 lat1 lon2 lat2") -> str:
    x1, y1, x2, y2 = endpoints.split()
    return f"(({x2} - {x1}) * ({py} - {y1}) - ({y2} - {y1}) * ({px} - {x1}))"


def segments_intersect(left_table: str, right_table: str) -> str:
    """Build a join condition matching intersecting segments from two tables."""

    def endpoint_cols(table: str) -> str:
        return f"{table}.lon1 {table}.lat1 {table}.lon2 {table}.lat2"

    return " AND ".join(
        f"""least({a}.lon1, {a}.lon2) <= greatest({b}.lon1, {b}.lon2)
        AND least({a}.lat1, {a}.lat2) <= greatest({b}.lat1, {b}.lat2)
        AND sign({side(f"{a}.lon1", f"{a}.lat1", endpoint_cols(b))}) * sign({side(f"{a}.lon2", f"{a}.lat2", endpoint_cols(b))}) <= 0"""
        for a, b in ((left_table, right_table), (right_table, left_table))
    )


def cell(edge_m: str = "76", px: str = "x", py: str = "y") -> str:
    """Build a struct with the point's cell (q, r), found by comparing distances to the surrounding cell centres."""
    fractional_q = f"({px} / ({edge_m} * sqrt(3)) - r / 2)"
    squared_distance = f"(({fractional_q} - q) * {edge_m} * sqrt(3)) ^ 2 + ({py} - 1.5e0 * {edge_m} * r) ^ 2"
    return f"""list_min(flatten([
        [{{'squared': {squared_distance}, 'west': -q - r / 2, 'q': q, 'r': r}}
            FOR q IN [floor({fractional_q})::BIGINT, floor({fractional_q})::BIGINT + 1]]
        FOR r IN [floor({py} / (1.5e0 * {edge_m}))::BIGINT, floor({py} / (1.5e0 * {edge_m}))::BIGINT + 1]]))"""


def segments(table: str, keys: str) -> str:
    """Build a query that splits a table's `coordinates` into segments, in both degrees and metres."""
    return f"""
        SELECT *, sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS metres, sqrt((lon2 - lon1) ^ 2 + (lat2 - lat1) ^ 2) AS degrees
        FROM (
            SELECT {keys}, segment_no, a[1] AS lon1, a[2] AS lat1, b[1] AS lon2, b[2] AS lat2,
                   {east("a[1]")} AS x1, {north("a[2]")} AS y1, {east("b[1]")} AS x2, {north("b[2]")} AS y2
            FROM (
                SELECT {keys}, unnest(range(1, len(coordinates))) AS segment_no,
                       unnest(coordinates[:-2]) AS a, unnest(coordinates[2:]) AS b
                FROM {table}))"""


def buffer_sides(chords: str, key: str, radius: float) -> str:
    """Build a query for the counter-clockwise edges of the buffer polygon around each chord (x1, y1, x2, y2)."""
    return f"""
        SELECT {key}, corner_x, corner_y,
               coalesce(lead(corner_x) OVER ring, first(corner_x) OVER ring) AS next_x,
               coalesce(lead(corner_y) OVER ring, first(corner_y) OVER ring) AS next_y
        FROM (
            SELECT {key}, cap, step, atan2(y2 - y1, x2 - x1) + pi() * (cap - 0.5 + step / 16) AS angle,
                   if(cap = 0, x2, x1) + {radius} * cos(angle) AS corner_x,
                   if(cap = 0, y2, y1) + {radius} * sin(angle) AS corner_y
            FROM {chords}, range(2) caps(cap), range(17) steps(step)
            WHERE step < 16 OR x1 <> x2 OR y1 <> y2)
        WINDOW ring AS (PARTITION BY {key} ORDER BY cap, step)"""


def point_in_polygon(
    points: str,
    keys: str,
    edges: str,
    px: str,
    py: str,
    endpoints: str = "lon1 lat1 lon2 lat2",
) -> str:
    """Build a ray-casting query that returns one row per point and covering polygon, with an `on_border` flag."""
    x1, y1, x2, y2 = endpoints.split()
    return f"""
        SELECT {keys}, bool_or({distance(px, py, endpoints)} < 1e-13) AS on_border
        FROM {points} JOIN {edges} ON {py} BETWEEN least({y1}, {y2}) AND greatest({y1}, {y2})
        GROUP BY ALL
        HAVING on_border OR count(*) FILTER (
            ({y1} > {py}) <> ({y2} > {py}) AND {px} < {x1} + ({py} - {y1}) / ({y2} - {y1}) * ({x2} - {x1})) % 2 = 1"""


def number_text(number: str) -> str:
    return rf"regexp_replace({number}::VARCHAR, '\.0$', '')"


def position_text(px: str, py: str) -> str:
    return f"{number_text(px)} || ' ' || {number_text(py)}"


POINTS_CTE = f"""
    samples AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no, {east("vehicle_x")} AS x, {north("vehicle_y")} AS y,
               {EMISSION} AS emission, floor(timestep_time::DOUBLE / 3600)::BIGINT AS hour_no
        FROM emissions),
    points AS (SELECT * FROM samples WHERE x IS NOT NULL AND y IS NOT NULL)"""

CELLS_CTE = f"""{POINTS_CTE},
    in_cells AS (SELECT *, nearest.q AS q, nearest.r AS r FROM (SELECT *, {cell()} AS nearest FROM points))"""

POLLUTING_LANES_CTE = f"""
    lane_totals AS (SELECT lane_id, {POLLUTANT_AGGREGATES} FROM emissions GROUP BY lane_id),
    polluting AS (SELECT *, {TOTAL_EMISSION} AS total_emission FROM lane_totals WHERE {ALL_POSITIVE})"""

CHORDS_CTE = f"""
    ends AS (
        SELECT lane_id, along[1].pos AS start_pos_lane, along[-1].pos AS end_pos_lane,
               along[1].lon AS start_x, along[1].lat AS start_y, along[-1].lon AS end_x, along[-1].lat AS end_y
        FROM (
            SELECT lane_id, list_sort(list({{'pos': vehicle_pos, 'lon': vehicle_x, 'lat': vehicle_y}})) AS along
            FROM emissions
            WHERE lane_id IS NOT NULL AND vehicle_pos + vehicle_x + vehicle_y IS NOT NULL
            GROUP BY lane_id)),
    chords AS (
        SELECT *, {east("start_x")} AS x1, {north("start_y")} AS y1, {east("end_x")} AS x2, {north("end_y")} AS y2,
               'LINESTRING (' || {position_text("start_x", "start_y")} || ', '
                   || {position_text("end_x", "end_y")} || ')' AS line_wkt
        FROM ends)"""

METRICS_CTE = """
    metrics AS (
        SELECT lane_id, interval_id, interval_begin,
               lane_sampledseconds::DOUBLE / 24 / nullif(lane_lanedensity, 0) AS lane_length,
               lane_sampledseconds::DOUBLE * lane_speedrelative AS total_distance_travelled,
               0.15e0 * lane_entered AS traffic_volume_begin, 0.15e0 * lane_left AS traffic_volume_end
        FROM lane_stats),
    float_metrics AS (
        SELECT lane_id, interval_id, interval_begin, COLUMNS('length|distance|volume')::FLOAT FROM metrics),
    lane_summary AS (
        SELECT lane_id, avg(lane_length) AS avg_lane_length,
               sum(total_distance_travelled) AS sum_total_distance_travelled,
               avg(traffic_volume_begin) AS mean_traffic_volume_begin,
               avg(traffic_volume_end) AS mean_traffic_volume_end
        FROM metrics GROUP BY lane_id HAVING avg_lane_length > 0)"""

BRIDGES_CTE = f"""
    bridges AS MATERIALIZED (
        SELECT bridge_id, TRY_CAST(shape -> 'coordinates' AS DOUBLE[][]) AS coordinates,
               TRY_CAST(TRY_CAST(properties AS JSON) AS MAP(VARCHAR, VARCHAR)) AS properties
        FROM (SELECT *, TRY_CAST(geometry AS JSON) AS shape FROM bridge_features)
        WHERE (shape ->> 'type') = 'LineString' AND len(coordinates) >= 2
          AND len(coordinates) = len([p FOR p IN coordinates IF len(p) = 2 AND list_count(p) = 2])),
    bridge_segments AS MATERIALIZED ({segments("bridges", "bridge_id")}),
    bridge_lengths AS (
        SELECT bridge_id, properties['name'] AS bridge_name, len(coordinates)::INT AS point_count, length_deg, length_m
        FROM bridges JOIN (
            SELECT bridge_id, sum(degrees ORDER BY segment_no) AS length_deg,
                   sum(metres ORDER BY segment_no) AS length_m
            FROM bridge_segments GROUP BY bridge_id) USING (bridge_id))"""


def bridge_cells(edge_m: int = 76) -> str:
    """Build a query for the cells centred within 150 m of each bridge, scanning each segment's padded bounding box."""
    row_step = f"(1.5e0 * {edge_m})"
    column_step = f"({edge_m} * sqrt(3))"
    return f"""
        SELECT DISTINCT bridge_id, q, r
        FROM (
            SELECT *, unnest(range(
                floor((least(x1, x2) - 150) / {column_step} - r / 2)::BIGINT,
                floor((greatest(x1, x2) + 150) / {column_step} - r / 2)::BIGINT + 2)) AS q
            FROM (
                SELECT *, unnest(range(
                    floor((least(y1, y2) - 150) / {row_step})::BIGINT,
                    floor((greatest(y1, y2) + 150) / {row_step})::BIGINT + 2)) AS r
                FROM bridge_segments))
        WHERE {distance(f"{column_step} * (q + r / 2)", f"{row_step} * r")} < 150"""


NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# Validate the WKT structure with each coordinate pair replaced by '#', then convert the WKT to a nested list.
SHAPES_CTE = rf"""
    skeletons AS (
        SELECT shape_id, regexp_extract(upper(wkt), '[A-Z]+') AS kind,
               regexp_replace(regexp_replace(upper(wkt), '{NUMBER_PATTERN}\s+{NUMBER_PATTERN}', '#', 'g'),
                   '\s*([(),])\s*|^\s+', '\1', 'g') AS skeleton,
               translate(regexp_replace(regexp_extract(wkt, '(?s)\(.*\)'), '([^\s(),]+)\s+([^\s(),]+)', '[\1,\2]', 'g'),
                   '()', '[]') AS body
        FROM shapes),
    parsed AS MATERIALIZED (
        SELECT shape_id, kind, TRY_CAST(CASE kind
            WHEN 'MULTIPOLYGON' THEN body WHEN 'POLYGON' THEN '[' || body || ']' ELSE '[[' || body || ']]' END
            AS DOUBLE[][][][]) AS parts
        FROM skeletons
        WHERE regexp_full_match(skeleton, 'POINT\(#\)|LINESTRING\(#(,#)+\)')
           OR regexp_full_match(
                  regexp_replace(regexp_replace(skeleton, '\(#(,#){{3,}}\)', 'o', 'g'), '\(o(,o)*\)', '@', 'g'),
                  'POLYGON@|MULTIPOLYGON\(@(,@)*\)')
              AND list_bool_and([ring[1] = ring[-1] FOR ring IN flatten(parts)])),
    shape_rings AS (
        SELECT shape_id, kind, polygon_no, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS coordinates
        FROM (SELECT shape_id, kind, generate_subscripts(parts, 1) AS polygon_no, unnest(parts) AS rings FROM parsed)),
    shape_edges AS MATERIALIZED ({segments("shape_rings", "shape_id, kind, polygon_no, ring_no")}),
    zone_edges AS (SELECT * FROM shape_edges WHERE kind LIKE '%POLYGON')"""

IN_ZONES_CTE = f"""{POINTS_CTE}, {SHAPES_CTE},
    in_zones AS (
        SELECT * FROM ({point_in_polygon("points", "row_no, shape_id", "zone_edges", "vehicle_x", "vehicle_y")})
        JOIN points USING (row_no))"""

TRACKS_CTE = f"""{POINTS_CTE},
    track AS (
        SELECT * FROM points WHERE vehicle_id > 0 AND timestep_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestep_time ORDER BY vehicle_x, vehicle_y) = 1),
    steps AS (
        SELECT *, timestep_time::DOUBLE - lag(timestep_time) OVER by_time AS gap,
               lag(vehicle_x) OVER by_time AS from_x, lag(vehicle_y) OVER by_time AS from_y
        FROM track WINDOW by_time AS (PARTITION BY vehicle_id ORDER BY timestep_time))"""


def connected_components_cte(nodes: str, edges: str) -> str:
    """Build a recursive `labels` CTE that labels each node with the smallest node in its connected component.

    `edges` must contain each edge (a, b) in both directions.
    """
    return f"""
    labels(node, label) USING KEY (node) AS (
        SELECT node, node FROM ({nodes}) nodes(node)
        UNION ALL
        SELECT b, min(fresh.label)
        FROM labels fresh JOIN {edges} ON a = fresh.node JOIN recurring.labels known ON known.node = b
        WHERE fresh.label < known.label
        GROUP BY b)"""
