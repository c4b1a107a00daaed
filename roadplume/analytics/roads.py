"""Road network analytics: traffic per road, connected components and shortest-path distances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    inline,
    sort_array,
    struct,
    when,
)

from roadplume.analytics.samples import project_sample_points
from roadplume.analytics.tracks import TRIP_KEYS, build_trips
from roadplume.analytics.ways import is_major_bridge, is_road, get_valid_lines, tag
from roadplume.functions.arrays import bind, map_adjacent_pairs
from roadplume.functions.frame import CITY_FRAME, Frame
from roadplume.functions.geometry import line_length
from roadplume.functions.readings import emission, is_vehicle, traffic_count_aggregates
from roadplume.functions.segments import Segment
from roadplume.operators.components import with_component
from roadplume.operators.nearest import join_nearest_line, snap_to_lines
from roadplume.operators.overlay import (
    first_intersection_fraction,
    join_intersecting_segments,
)
from roadplume.operators.paths import Network
from roadplume.operators.tiles import explode_segments, z_order
from roadplume.runtime import (
    materialize_lookup_table,
    materialize,
    materialize_measured,
)
from roadplume.sources.tables import StreetMap

# Tile size in metres, used to Z-order links when partitioning the network into blocks.
_POSITION_TILE_SIZE = 100.0
# Tag keys of the features a bridge can cross, in order of precedence.
_OBSTACLE_KEYS = ("waterway", "railway", "highway")


def _length_column(frame: Frame) -> Column:
    return line_length(col("coordinates"), frame).alias("length_m")


def aggregate_emissions_by_road(
    samples: DataFrame,
    street_map: StreetMap,
    radius: float = 25.0,
    frame: Frame = CITY_FRAME,
) -> DataFrame:
    """Aggregate traffic and emissions by nearest road. Samples with no road within `radius` share a null `way_id`."""
    segments = explode_segments(
        get_valid_lines(street_map, is_road()), "way_id", frame=frame
    )
    vehicle_id = when(is_vehicle(), col("vehicle_id")).alias("vehicle_id")
    points = project_sample_points(
        samples, frame, vehicle_id, emission().alias("emission")
    )
    snapped = snap_to_lines(points, segments, "way_id", radius)
    totals = snapped.groupBy("way_id").agg(
        *traffic_count_aggregates(), F.sum("emission").alias("total_emission")
    )
    road_classes = street_map.ways.filter(is_road()).select(
        "way_id", tag("highway").alias("highway")
    )
    return road_classes.join(totals, "way_id", "right")


def _with_component(ways: DataFrame, way_nodes: DataFrame) -> DataFrame:
    """Label each way with its connected `component`, where ways are connected through shared nodes.

    Each way is linked only to the minimum way id at each of its nodes, so a junction produces at most one link
    per way.
    """
    junctions = way_nodes.groupBy("node_id").agg(
        F.min("way_id").alias("b"), count("*").alias("uses")
    )
    links = way_nodes.join(
        materialize_lookup_table(junctions.filter("uses > 1")), "node_id"
    ).withColumnRenamed("way_id", "a")
    return with_component(ways, "way_id", links)


def find_road_components(ways: DataFrame, way_nodes: DataFrame) -> DataFrame:
    """Return each road with the id (minimum way id) and road count of its connected component."""
    roads = ways.filter(is_road()).select("way_id")
    labelled_roads = materialize(
        _with_component(roads, way_nodes.join(roads, "way_id", "left_semi"))
    )
    component_stats = labelled_roads.groupBy("component").agg(
        F.min("way_id").alias("component_id"), count("*").alias("component_ways")
    )
    return labelled_roads.join(
        materialize_lookup_table(component_stats), "component"
    ).drop("component")


def bridge_structures(street_map: StreetMap, frame: Frame = CITY_FRAME) -> DataFrame:
    """Merge connected major-road bridge ways into one row per structure."""
    bridges = materialize(
        get_valid_lines(street_map, is_major_bridge()).select(
            "way_id", "node_ids", _length_column(frame)
        )
    )
    return (
        _with_component(
            bridges, bridges.select("way_id", explode("node_ids").alias("node_id"))
        )
        .groupBy("component")
        .agg(
            F.min("way_id").alias("structure_id"),
            sort_array(collect_list("way_id")).alias("way_ids"),
            F.sum("length_m").alias("length_m"),
            F.max("length_m").alias("longest_piece_m"),
        )
        .drop("component")
    )


def _materialize_roads(street_map: StreetMap) -> DataFrame:
    return materialize(
        get_valid_lines(street_map, is_road())
        .withColumn("is_bridge", is_major_bridge())
        .drop("tags")
    )


def build_road_links(roads: DataFrame, frame: Frame) -> DataFrame:
    """Return one row per pair of consecutive nodes `a`, `b` of each resolved road, with its projected `segment`."""

    def build_link(a: Column, b: Column) -> Column:
        segment = Segment.between(a["place"], b["place"]).pack()
        return struct(
            a["node_ids"].alias("a"), b["node_ids"].alias("b"), segment.alias("segment")
        )

    projected_nodes = arrays_zip(
        "node_ids", frame.project_line(col("positions")).alias("place")
    )
    return roads.select(
        "way_id",
        inline(
            bind(projected_nodes, lambda nodes: map_adjacent_pairs(nodes, build_link))
        ),
    )


def build_road_network(links: DataFrame) -> Network:
    """Build a network for shortest-path searches from the output of `build_road_links`."""
    segment = Segment.unpack()
    link_attributes = {
        "length": segment.length(),
        "place": z_order(segment.ax, segment.ay, _POSITION_TILE_SIZE),
    }
    return Network(links.withColumns(link_attributes).drop("segment"))


def compute_distance_to_bridge(
    street_map: StreetMap, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Compute the network distance from each road node to the nearest major-road bridge; null if unreachable."""
    roads = _materialize_roads(street_map)
    bridge_nodes = (
        roads.filter("is_bridge").select(explode("node_ids").alias("node")).distinct()
    )
    return (
        build_road_network(build_road_links(roads, frame))
        .distances_from(bridge_nodes)
        .toDF("node_id", "distance_m")
    )


def compute_closure_detours(
    street_map: StreetMap, max_distance: float = 1500.0, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Compute the shortest detour between each major-road bridge's endpoints if it closes; null beyond `max_distance`."""
    roads = _materialize_roads(street_map)
    closures = roads.filter("is_bridge AND head != tail").select(
        col("way_id").alias("closed_way"),
        col("head").alias("node"),
        col("tail").alias("goal"),
        _length_column(frame),
    )
    network = build_road_network(build_road_links(roads, frame))
    detours = closures.join(
        network.detours(closures, max_distance), ["closed_way", "goal"], "left"
    )
    return detours.select(
        col("closed_way").alias("bridge_id"),
        "length_m",
        col("distance").alias("detour_m"),
    )


def find_bridge_crossings(
    street_map: StreetMap, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Find the waterways, railways and roads that each major-road bridge intersects without sharing a node.

    `along_m` is the distance along the bridge to the first intersection.
    """
    kind = coalesce(*(when(tag(key).isNotNull(), key) for key in _OBSTACLE_KEYS)).alias(
        "obstacle_kind"
    )
    lines = materialize(
        get_valid_lines(street_map, kind.isNotNull()).select(
            "way_id", "tags", "node_ids", "coordinates"
        )
    )
    bridges = (
        lines.filter(is_major_bridge())
        .drop("tags")
        .toDF("bridge_id", "bridge_nodes", "coordinates")
    )
    obstacles = lines.withColumnRenamed("way_id", "obstacle_id")

    length = Segment.unpack().length()
    bridge_segment = Segment.unpack("other")
    offset = (
        F.sum(length).over(Window.partitionBy("bridge_id").orderBy("segment_no"))
        - length
    )
    bridge_segments = explode_segments(bridges, "bridge_id", frame=frame).select(
        "bridge_id", "segment", offset.alias("before")
    )
    distance_along = col(
        "before"
    ) + bridge_segment.length() * first_intersection_fraction(
        bridge_segment, Segment.unpack()
    )
    return (
        join_intersecting_segments(
            explode_segments(obstacles, "obstacle_id", frame=frame),
            bridge_segments,
            _POSITION_TILE_SIZE,
        )
        .groupBy("bridge_id", "obstacle_id")
        .agg(F.min(distance_along).alias("along_m"))
        .join(bridges, "bridge_id")
        .join(obstacles, "obstacle_id")
        .filter(~arrays_overlap("bridge_nodes", "node_ids"))
        .select(
            "bridge_id",
            "obstacle_id",
            kind,
            tag("name").alias("obstacle_name"),
            "along_m",
        )
    )


def compare_trips_to_shortest_routes(
    samples: DataFrame, street_map: StreetMap, frame: Frame = CITY_FRAME
) -> DataFrame:
    """Compare each trip's length to the shortest route between the road nodes nearest to its endpoints.

    Each search starts with a distance limit slightly above the driven length. If the endpoints are connected but no
    route is found, it is retried with a higher limit, so no route is missed and few searches cover much of the map.
    """
    roads = _materialize_roads(street_map)
    endpoints = {"origin": 1, "destination": -1}
    positions = {
        end: element_at("coordinates", index) for end, index in endpoints.items()
    }
    projected = {
        end: struct(*frame.project(position[0], position[1]))
        for end, position in positions.items()
    }
    projected = [
        point.cast("struct<x: double, y: double>").alias(f"{end}_spot")
        for end, point in projected.items()
    ]
    trips = materialize(
        build_trips(samples, frame=frame)
        .filter("point_count > 1")
        .select(*TRIP_KEYS, "length_m", *projected)
    )

    nodes = roads.select(
        inline(arrays_zip("node_ids", frame.project_line(col("positions")))).alias(
            "node", "at"
        )
    )
    node_segments = nodes.select(
        "node", Segment.between(col("at"), col("at")).pack().alias("segment")
    )
    points = trips.select(inline(array("origin_spot", "destination_spot"))).distinct()
    links = build_road_links(roads, frame)
    nearest_nodes = materialize(
        with_component(join_nearest_line(points, node_segments, "node"), "node", links)
    )
    for end in endpoints:
        snapped = nearest_nodes.select(struct("x", "y"), "node", "component").toDF(
            f"{end}_spot", end, f"{end}_component"
        )
        trips = trips.join(snapped.hint("merge"), f"{end}_spot", "left")

    network, routes = build_road_network(links), None
    pending = trips.filter("origin_component = destination_component").groupBy(
        *endpoints
    )
    pending = pending.agg((1.25 * F.max("length_m") + 1000).alias("limit"))
    while True:
        results = pending.join(
            network.routes(pending).drop("ways").hint("merge"), list(endpoints), "left"
        )
        results, metrics = materialize_measured(results, found=count("distance"))
        routes = (
            results.dropna() if routes is None else routes.unionByName(results.dropna())
        )
        if metrics["found"] == metrics["rows"]:
            break
        pending = results.filter(col("distance").isNull()).select(
            *endpoints, (8 * col("limit")).alias("limit")
        )
    return trips.join(routes.hint("merge"), list(endpoints), "left").select(
        *TRIP_KEYS,
        *(col(end).alias(f"{end}_node") for end in endpoints),
        col("length_m").alias("driven_m"),
        col("distance").alias("shortest_m"),
        (col("length_m") - col("distance")).alias("excess_m"),
    )
