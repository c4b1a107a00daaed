"""DuckDB reference SQL for the street map queries."""

from roadplume.plans.common_sql import (
    POINTS_CTE,
    POLLUTANT_AGGREGATES,
    TRAFFIC_AGGREGATES,
    distance,
    segments_intersect,
    point_in_polygon,
    segments,
    side,
    connected_components_cte,
    within_distance,
)
from roadplume.plans.street_map import MAIN_CITY
from roadplume.plans.vehicles_sql import VEHICLE_TRIPS

_IS_BRIDGE = "tags['bridge'] = 'yes' AND (tags['highway'] LIKE '%primary%' OR tags['highway'] = 'secondary')"

_WAY_CTES = f"""
    listed AS (
        SELECT *, [lon, lat] IS DISTINCT FROM lag([lon, lat]) OVER (PARTITION BY way_id ORDER BY seq) AS moves
        FROM osm_way_nodes LEFT JOIN osm_nodes USING (node_id)),
    lines AS MATERIALIZED (
        SELECT *, CASE WHEN has_gap THEN 'missing_node' WHEN len(coordinates) >= 2 THEN 'sound' ELSE 'too_short' END
            AS status
        FROM osm_ways LEFT JOIN (
            SELECT way_id, list([lon, lat] ORDER BY seq) FILTER (moves) AS coordinates, bool_or(lon IS NULL) AS has_gap,
                   arg_min(node_id, seq) AS head, arg_max(node_id, seq) AS tail
            FROM listed GROUP BY way_id) USING (way_id)),
    way_segments AS MATERIALIZED ({segments("(SELECT * FROM lines WHERE status = 'sound')", "way_id")}),
    sound AS (
        SELECT * FROM lines
        JOIN (SELECT way_id, sum(metres) AS length_m FROM way_segments GROUP BY way_id) USING (way_id)),
    roads AS (SELECT * FROM sound WHERE tags['highway'] IS NOT NULL),
    bridges AS (SELECT * FROM sound WHERE {_IS_BRIDGE})"""

_AREA_CTES = f"""{_WAY_CTES},
    members AS (
        SELECT 'way' AS element_kind, way_id AS element_id, way_id, tags['place'] AS place, tags['name'] AS place_name
        FROM osm_ways
        UNION
        SELECT 'relation', relation_id, way_id, tags['place'], tags['name']
        FROM osm_relations LEFT JOIN osm_members USING (relation_id)
        WHERE tags['type'] IN ('multipolygon', 'boundary')),
    outlines AS (
        SELECT * EXCLUDE (defect, ends),
               coalesce(defect, if(ends[1:-1:2] <> ends[2:-1:2], 'open_ring', NULL)) AS problem
        FROM (
            SELECT element_kind, element_id, place, place_name, list_sort(list(head) || list(tail)) AS ends,
                   min(if(way_id IS NULL, 'no_members', nullif(coalesce(status, 'missing_way'), 'sound'))) AS defect
            FROM members LEFT JOIN lines USING (way_id) WHERE place IS NOT NULL GROUP BY ALL)),
    places AS (SELECT * EXCLUDE (problem) FROM outlines WHERE problem IS NULL),
    borders AS MATERIALIZED (
        SELECT members.* EXCLUDE (way_id), way_segments.* EXCLUDE (way_id, segment_no)
        FROM members SEMI JOIN places USING (element_kind, element_id) JOIN way_segments USING (way_id)),
    city_edges AS (
        SELECT element_kind AS city_kind, element_id AS city_id, place_name AS city_name, lon1, lat1, lon2, lat2
        FROM borders WHERE place = 'city'),
    main_city AS (
        SELECT * FROM places WHERE place = 'city' AND place_name = '{MAIN_CITY}'
        ORDER BY element_kind = 'way', element_id DESC LIMIT 1)"""

_SEGMENT = "s.lon1 s.lat1 s.lon2 s.lat2"
_EDGE = "e.lon1 e.lat1 e.lon2 e.lat2"
_CITY_COLUMNS = "city_kind, city_id, city_name"


def _share(px: str, py: str) -> str:
    return f"(({px} - s.lon1) * (s.lon2 - s.lon1) + ({py} - s.lat1) * (s.lat2 - s.lat1)) / s.degrees ^ 2"


# Split bridge segments at every city boundary, then run a point-in-polygon test on each subsegment's midpoint.
_CLIPPED_BRIDGE_CTES = f"""{_AREA_CTES},
    spans AS (SELECT * FROM way_segments SEMI JOIN bridges USING (way_id)),
    meetings AS MATERIALIZED (
        SELECT {_CITY_COLUMNS}, way_id, segment_no,
               {side("s.lon1", "s.lat1", _EDGE)} AS d1, {side("s.lon2", "s.lat2", _EDGE)} AS d2,
               if(d1 = d2, [{_share("e.lon1", "e.lat1")}, {_share("e.lon2", "e.lat2")}], [d1 / (d1 - d2)]) AS shares
        FROM spans s, city_edges e
        WHERE sign(d1) * sign(d2) <= 0
          AND sign({side("e.lon1", "e.lat1", _SEGMENT)}) * sign({side("e.lon2", "e.lat2", _SEGMENT)}) <= 0
          AND list_max(shares) >= -1e-12 AND list_min(shares) <= 1 + 1e-12),
    cuts AS (
        SELECT way_id, segment_no, least(1, greatest(0, unnest(shares))) AS cut FROM meetings
        UNION SELECT way_id, segment_no, 0 FROM spans),
    pieces AS (
        SELECT way_id, segment_no, cut, (next_cut - cut) * metres AS piece_m,
               lon1 + (lon2 - lon1) * (cut + next_cut) / 2 AS lon, lat1 + (lat2 - lat1) * (cut + next_cut) / 2 AS lat
        FROM (SELECT *, lead(cut, 1, 1) OVER (PARTITION BY way_id, segment_no ORDER BY cut) AS next_cut FROM cuts)
        JOIN spans USING (way_id, segment_no)),
    clipped AS (
        SELECT city_kind, city_id, way_id AS bridge_id, city_name, sum(piece_m) AS inside_m
        FROM (
            SELECT {_CITY_COLUMNS}, way_id, piece_m
            FROM ({point_in_polygon("pieces", f"{_CITY_COLUMNS}, way_id, segment_no, cut, piece_m", "city_edges", "lon", "lat")})
            UNION ALL SELECT {_CITY_COLUMNS}, way_id, 0 FROM meetings)
        GROUP BY ALL),
    in_main_city AS (
        SELECT bridge_id, inside_m FROM clipped JOIN main_city ON element_kind = city_kind AND element_id = city_id)"""

_ROAD_LINK_CTES = f"""{_WAY_CTES},
    forward AS (
        SELECT way_id, node_id AS a, lead(node_id) OVER along AS b,
               sqrt(((lead(lon) OVER along - lon) * 78901) ^ 2 + ((lead(lat) OVER along - lat) * 111195) ^ 2) AS metres
        FROM listed SEMI JOIN roads USING (way_id)
        WINDOW along AS (PARTITION BY way_id ORDER BY seq) QUALIFY b IS NOT NULL),
    links AS MATERIALIZED (SELECT * FROM forward UNION ALL SELECT way_id, b, a, metres FROM forward)"""


def _connected_components_ctes(ways: str) -> str:
    return f"""
    stops AS (SELECT * FROM osm_way_nodes SEMI JOIN {ways} USING (way_id)),
    touching AS MATERIALIZED (
        SELECT DISTINCT one.way_id AS a, other.way_id AS b FROM stops one JOIN stops other USING (node_id)),
    {connected_components_cte(f"SELECT way_id FROM {ways}", "touching")}"""


WAY_LINES = f"""
    WITH {_WAY_CTES}
    SELECT way_id, lines.status, sound.coordinates, len(sound.coordinates)::INT AS point_count,
           sound.head = sound.tail AS is_closed, length_m
    FROM lines LEFT JOIN sound USING (way_id)"""

MAP_INTEGRITY_REPORT = """
    WITH stops AS (
        SELECT *, lag(node_id) OVER along AS before, lead(node_id) OVER along AS after
        FROM osm_way_nodes SEMI JOIN osm_ways USING (way_id) WINDOW along AS (PARTITION BY way_id ORDER BY seq)),
    members AS (SELECT * FROM osm_members JOIN osm_relations USING (relation_id))
    SELECT 'way' AS element_kind, way_id AS element_id, 'missing_node' AS problem, count(*) AS amount
    FROM stops ANTI JOIN osm_nodes USING (node_id) GROUP BY way_id
    UNION ALL
    SELECT 'way', way_id, 'too_short', count(seq) FROM osm_ways LEFT JOIN stops USING (way_id)
    GROUP BY way_id HAVING count(seq) < 2
    UNION ALL
    SELECT 'way', way_id, 'repeated_node', count(*) FROM stops WHERE node_id = before GROUP BY way_id
    UNION ALL
    SELECT 'relation', relation_id, 'missing_way', count(DISTINCT way_id) FROM members ANTI JOIN osm_ways USING (way_id)
    GROUP BY relation_id
    UNION ALL
    SELECT 'relation', relation_id, 'repeated_member', count(*) - count(DISTINCT way_id) AS extra FROM members
    GROUP BY relation_id HAVING extra > 0
    UNION ALL
    SELECT 'relation', relation_id, 'open_ring', count(*)
    FROM (
        SELECT relation_id
        FROM (SELECT DISTINCT relation_id, way_id FROM members WHERE tags['type'] IN ('multipolygon', 'boundary'))
        JOIN stops USING (way_id)
        GROUP BY relation_id, node_id HAVING sum((before IS NULL)::INT + (after IS NULL)::INT) % 2 = 1)
    GROUP BY relation_id"""

MAJOR_BRIDGE_WAYS = f"SELECT * FROM osm_ways WHERE {_IS_BRIDGE}"
CITY_LOOKUP = f"WITH {_AREA_CTES} SELECT * FROM main_city"
BROKEN_PLACES = f"WITH {_AREA_CTES} SELECT * FROM outlines WHERE problem IS NOT NULL"
BRIDGES_IN_CITY = f"WITH {_CLIPPED_BRIDGE_CTES} SELECT * FROM in_main_city"
BRIDGES_BY_CITY = f"WITH {_CLIPPED_BRIDGE_CTES} SELECT * FROM clipped"

PLACE_BORDER_LENGTHS = f"""
    WITH {_AREA_CTES}
    SELECT element_kind, element_id, place, place_name, sum(metres) AS border_m FROM borders GROUP BY ALL"""

EXTRACT_CITY_BRIDGES = f"""
    WITH {_CLIPPED_BRIDGE_CTES}
    SELECT way_id AS bridge_id, coordinates, tags AS properties,
           way_id IN (SELECT bridge_id FROM in_main_city) AS in_city
    FROM bridges"""

MAP_TO_BRIDGE_TRAFFIC = f"""
    WITH {POINTS_CTE}, {_CLIPPED_BRIDGE_CTES},
    near AS (SELECT DISTINCT way_id, row_no, vehicle_id, vehicle_speed FROM points JOIN spans ON {within_distance(150)})
    SELECT bridge_id, tags['name'] AS bridge_name, length_m, count(row_no) AS sample_count,
           count(DISTINCT vehicle_id) AS vehicle_count, avg(vehicle_speed) AS avg_vehicle_speed
    FROM in_main_city JOIN bridges ON bridges.way_id = bridge_id
    LEFT JOIN near ON near.way_id = bridge_id AND vehicle_id > 0
    GROUP BY ALL"""

CITY_EMISSION_INVENTORY = f"""
    WITH {POINTS_CTE}, {_AREA_CTES}
    SELECT city_kind, city_id, vehicle_type, city_name, {TRAFFIC_AGGREGATES}, {POLLUTANT_AGGREGATES}
    FROM ({point_in_polygon("points", f"row_no, {_CITY_COLUMNS}", "city_edges", "vehicle_x", "vehicle_y")}) JOIN points USING (row_no)
    GROUP BY ALL"""

ROAD_EMISSION_TOTALS = f"""
    WITH {POINTS_CTE}, {_WAY_CTES},
    nearest AS (
        SELECT row_no, way_id, {distance()} AS d
        FROM points JOIN (SELECT * FROM way_segments SEMI JOIN roads USING (way_id)) ON {within_distance(25)}
        QUALIFY d <= min(d) OVER (PARTITION BY row_no) + 1e-6)
    SELECT way_id, tags['highway'] AS highway, count(*) AS sample_count,
           count(DISTINCT vehicle_id) FILTER (vehicle_id > 0) AS vehicle_count, sum(emission) AS total_emission
    FROM points LEFT JOIN (SELECT row_no, min(way_id) AS way_id FROM nearest GROUP BY row_no) USING (row_no)
    LEFT JOIN osm_ways USING (way_id)
    GROUP BY ALL"""

ROAD_COMPONENTS = f"""
    WITH RECURSIVE roads AS (SELECT way_id FROM osm_ways WHERE tags['highway'] IS NOT NULL), {_connected_components_ctes("roads")}
    SELECT node AS way_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_ways FROM labels"""

BRIDGE_STRUCTURES = f"""
    WITH RECURSIVE {_WAY_CTES}, {_connected_components_ctes("bridges")}
    SELECT label AS structure_id, list(way_id ORDER BY way_id) AS way_ids, sum(length_m) AS length_m,
           max(length_m) AS longest_piece_m
    FROM bridges JOIN labels ON node = way_id GROUP BY label"""

ROAD_DISTANCE_TO_BRIDGE = f"""
    WITH RECURSIVE {_ROAD_LINK_CTES},
    reached(node_id, distance_m) USING KEY (node_id) AS (
        SELECT DISTINCT a, 0e0 FROM links SEMI JOIN bridges USING (way_id)
        UNION ALL
        SELECT b, min(fresh.distance_m + metres)
        FROM reached fresh JOIN links ON a = fresh.node_id LEFT JOIN recurring.reached known ON known.node_id = b
        WHERE fresh.distance_m + metres < coalesce(known.distance_m, 'infinity')
        GROUP BY b)
    SELECT * FROM (SELECT DISTINCT a AS node_id FROM links) LEFT JOIN reached USING (node_id)"""

BRIDGE_CLOSURE_DETOURS = f"""
    WITH RECURSIVE {_ROAD_LINK_CTES},
    reached(closed, node, detour_m) USING KEY (closed, node) AS (
        SELECT way_id, head, 0e0 FROM bridges
        UNION ALL
        SELECT fresh.closed, b, min(fresh.detour_m + metres)
        FROM reached fresh JOIN links ON a = fresh.node AND way_id <> fresh.closed
        LEFT JOIN recurring.reached known ON known.closed = fresh.closed AND known.node = b
        WHERE fresh.detour_m + metres <= 1500 AND fresh.detour_m + metres < coalesce(known.detour_m, 'infinity')
        GROUP BY ALL)
    SELECT way_id AS bridge_id, length_m, detour_m
    FROM bridges LEFT JOIN reached ON closed = way_id AND node = tail WHERE head <> tail"""

BRIDGE_SPANS = f"""
    WITH {_WAY_CTES},
    obstacles AS (
        SELECT way_id AS obstacle_id, tags['name'] AS obstacle_name,
               [key FOR key IN ['waterway', 'railway', 'highway'] IF tags[key] IS NOT NULL][1] AS obstacle_kind
        FROM sound WHERE obstacle_kind IS NOT NULL),
    spans AS (
        SELECT *, sum(metres) OVER (PARTITION BY way_id ORDER BY segment_no) - metres AS before
        FROM way_segments SEMI JOIN bridges USING (way_id)),
    meetings AS (
        SELECT s.way_id AS bridge_id, e.way_id AS obstacle_id,
               {side("s.lon1", "s.lat1", _EDGE)} AS d1, {side("s.lon2", "s.lat2", _EDGE)} AS d2,
               greatest(0, least({_share("e.lon1", "e.lat1")}, {_share("e.lon2", "e.lat2")})) AS overlap_start,
               before + s.metres * if(d1 = d2, overlap_start, d1 / (d1 - d2)) AS along_m
        FROM spans s JOIN way_segments e ON {segments_intersect("s", "e")}),
    joined AS (
        SELECT one.way_id AS bridge_id, other.way_id AS obstacle_id
        FROM osm_way_nodes one JOIN osm_way_nodes other USING (node_id))
    SELECT bridge_id, obstacle_id, obstacle_kind, obstacle_name, min(along_m) AS along_m
    FROM meetings JOIN obstacles USING (obstacle_id) ANTI JOIN joined USING (bridge_id, obstacle_id) GROUP BY ALL"""

TRIP_SHORTEST_ROUTES = f"""
    WITH RECURSIVE {_ROAD_LINK_CTES},
    journeys AS MATERIALIZED (SELECT * FROM ({VEHICLE_TRIPS}) WHERE point_count > 1),
    offers AS (
        SELECT vehicle_id, trip_no, place, node_id,
               sqrt(((lon - coordinates[place][1]) * 78901) ^ 2 + ((lat - coordinates[place][2]) * 111195) ^ 2) AS away
        FROM journeys, (VALUES (1), (-1)) ends(place), (SELECT * FROM osm_nodes WHERE node_id IN (SELECT a FROM links))
        QUALIFY away <= min(away) OVER (PARTITION BY vehicle_id, trip_no, place) + 1e-6),
    snapped AS MATERIALIZED (
        SELECT vehicle_id, trip_no, min(node_id) FILTER (place = 1) AS origin_node,
               min(node_id) FILTER (place = -1) AS destination_node, length_m AS driven_m
        FROM journeys LEFT JOIN offers USING (vehicle_id, trip_no) GROUP BY ALL),
    reached(origin, node, shortest_m) USING KEY (origin, node) AS (
        SELECT DISTINCT origin_node, origin_node, 0e0 FROM snapped
        UNION ALL
        SELECT fresh.origin, b, min(fresh.shortest_m + metres)
        FROM reached fresh JOIN links ON a = fresh.node
        LEFT JOIN recurring.reached known ON known.origin = fresh.origin AND known.node = b
        WHERE known.node IS NULL OR fresh.shortest_m + metres < known.shortest_m
        GROUP BY ALL)
    SELECT snapped.*, shortest_m, driven_m - shortest_m AS excess_m
    FROM snapped LEFT JOIN reached ON origin = origin_node AND node = destination_node"""

SPLIT_MAP_BY_CITY = f"""
    WITH {_AREA_CTES},
    covered AS MATERIALIZED ({point_in_polygon("osm_nodes", "city_kind, city_id, node_id", "city_edges", "lon", "lat")}),
    own_ways AS MATERIALIZED (
        SELECT * FROM osm_ways JOIN (
            SELECT city_kind, city_id, way_id FROM covered JOIN osm_way_nodes USING (node_id)
            UNION SELECT city_kind, city_id, way_id FROM way_segments s JOIN city_edges e ON {segments_intersect("s", "e")})
        USING (way_id)),
    own_nodes AS (
        SELECT * FROM osm_nodes JOIN (
            SELECT city_kind, city_id, node_id FROM covered
            UNION SELECT city_kind, city_id, node_id FROM own_ways JOIN osm_way_nodes USING (way_id))
        USING (node_id))
    SELECT city_kind, city_id, 'node' AS element_kind, node_id AS element_id, lon, lat, NULL AS tags,
           NULL AS ref_count, NULL AS dangling_count
    FROM own_nodes
    UNION ALL
    SELECT city_kind, city_id, 'way', way_id, NULL, NULL, first(tags), count(node_id), count(node_id) - count(lon)
    FROM own_ways LEFT JOIN listed USING (way_id) GROUP BY city_kind, city_id, way_id
    UNION ALL
    SELECT city_kind, city_id, 'relation', relation_id, NULL, NULL, first(osm_relations.tags), first(parts),
           first(parts) - count(*)
    FROM own_ways JOIN (SELECT *, count(*) OVER (PARTITION BY relation_id) AS parts FROM osm_members) USING (way_id)
    JOIN osm_relations USING (relation_id) GROUP BY city_kind, city_id, relation_id"""
