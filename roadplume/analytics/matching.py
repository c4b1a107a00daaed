"""Map-match vehicle tracks to connected paths in the road network.

Snapping each point to its nearest road puts a car on a bridge whenever it passes underneath. Instead, each trip
is matched to its most likely overall sequence of roads, following the hidden Markov model of Newson and Krumm
(2009): points should be close to their road, transitions should occur only between roads that share a node, and
the route distance across a gap in the track should be close to the straight-line distance.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    greatest,
    hypot,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadplume.analytics.bridges import BRIDGE_RADIUS
from roadplume.analytics.roads import build_road_links, build_road_network
from roadplume.analytics.samples import project_sample_points
from roadplume.analytics.tracks import (
    TRIP_KEYS,
    TRIP_GAP,
    sessionize_trips,
    get_track_points,
    filter_trackable_samples,
)
from roadplume.analytics.ways import is_major_bridge, is_road, get_valid_lines, tag
from roadplume.functions.arrays import bind, map_adjacent_pairs
from roadplume.functions.frame import CITY_FRAME, Frame
from roadplume.functions.segments import Segment, axis_position
from roadplume.operators.proximity import join_near_lines, join_near_segments
from roadplume.operators.tiles import explode_segments
from roadplume.operators.viterbi import find_min_cost_paths, enumerate_transitions
from roadplume.runtime import materialize
from roadplume.sources.tables import StreetMap

# Costs are negative log-likelihoods. They model position noise (in metres), turning onto another road, and
# jumping to a road with no plausible route, which only missing map data or an outlier position can explain.
_POSITION_NOISE = 8.0
_TURN_COST = 0.5
_BREAK_COST = 25.0
# Extra detour tolerance in metres for each second without a sample, and the maximum vehicle speed in m/s.
_DETOUR_PER_SECOND = 1.0
_TOP_SPEED = 60.0
# The Viterbi search uses about 200 bytes per transition between candidate roads of consecutive points.
_MOVES_AT_ONCE = 2**18

_SIDES = ("leaving", "arriving")

_STRETCHES = pa.schema(
    {
        "vehicle_id": pa.int64(),
        "trip_no": pa.int32(),
        "stretch_no": pa.int64(),
        "way_id": pa.int64(),
        "enter_time": pa.float32(),
        "leave_time": pa.float32(),
        "point_count": pa.int64(),
        "mean_offset_m": pa.float64(),
        "is_connected": pa.bool_(),
        "via": pa.list_(pa.int64()),
        "last_seen": pa.float32(),
    }
)

# Emit each stretch, preceded by a zero-point stretch for every inferred way on the route leading to it.
_WITH_UNSEEN = """inline(array_append(
    transform(coalesce(via, array()), (way, place) -> struct(
        stretch_no - size(via) + place AS stretch_no, way AS way_id,
        float(last_seen + (enter_time - last_seen) * (place + 1) / (size(via) + 2)) AS enter_time,
        float(last_seen + (enter_time - last_seen) * (place + 2) / (size(via) + 2)) AS leave_time,
        0L AS point_count, double(NULL) AS mean_offset_m, true AS is_connected)),
    struct(stretch_no, way_id, enter_time, leave_time, point_count, mean_offset_m, is_connected)))"""


def match_tracks(
    samples: DataFrame,
    street_map: StreetMap,
    radius: float = 40.0,
    frame: Frame = CITY_FRAME,
) -> DataFrame:
    """Return one row per stretch of a trip on a single road, with its times, point count and mean offset.

    Stretches are numbered from 1. A road traversed during a sampling gap gets a stretch with no points and
    interpolated times. `is_connected` indicates whether the road shares a node with the previous stretch's road, and
    is null for the first stretch. Points with no road within `radius` belong to a stretch with a null `way_id`.
    """
    links = materialize(build_road_links(get_valid_lines(street_map, is_road()), frame))
    points = _with_candidate_links(
        project_sample_points(
            get_track_points(samples), frame, "vehicle_id", "timestep_time"
        ),
        links,
        radius,
    )
    # Coordinates are only needed at gap endpoints.
    points_without_xy = transform(
        "points", lambda point: point.dropFields("x", "y")
    ).alias("points")
    trips = materialize(
        sessionize_trips(points, "x", "y", "links").select(
            *TRIP_KEYS, points_without_xy, _find_gaps(radius).alias("gaps")
        )
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _match_trip_batch(chunk)
            for batch in batches
            for chunk in _split_trip_batch(batch)
        )

    # Only trips with gaps are shuffled for the join with their routes.
    has_gaps = size("gaps") > 0
    routed_trips = trips.where(has_gaps).join(
        _find_gap_routes(trips, links, radius).hint("merge"), TRIP_KEYS, "left"
    )
    routed_trips = routed_trips.unionByName(
        trips.where(~has_gaps), allowMissingColumns=True
    ).drop("gaps")
    stretches = routed_trips.mapInArrow(
        match_batches, from_arrow_schema(_STRETCHES)
    ).selectExpr(*TRIP_KEYS, _WITH_UNSEEN)
    on_bridge = coalesce(tag("bridge") != "no", lit(False)).alias("on_bridge")
    roads = street_map.ways.where(is_road()).select(
        "way_id", tag("highway").alias("highway"), on_bridge
    )
    return stretches.join(roads, "way_id", "left").select(
        *stretches.columns, "highway", "on_bridge"
    )


def count_bridge_vehicles(
    samples: DataFrame,
    street_map: StreetMap,
    radius: float = BRIDGE_RADIUS,
    frame: Frame = CITY_FRAME,
) -> DataFrame:
    """Count the vehicles that drove on each major-road bridge and those that only passed under or beside it."""
    bridges = materialize(
        get_valid_lines(street_map, is_major_bridge()).select("way_id", "coordinates")
    )
    points = project_sample_points(
        filter_trackable_samples(samples), frame, "vehicle_id"
    )
    nearby_points = join_near_lines(
        points, explode_segments(bridges, "way_id", frame=frame), "way_id", radius
    )
    bridge_stretches = match_tracks(samples, street_map, frame=frame).where("on_bridge")
    vehicle_counts = (
        nearby_points.selectExpr("way_id", "vehicle_id", "false AS on_bridge")
        .unionByName(bridge_stretches.select("way_id", "vehicle_id", "on_bridge"))
        .groupBy("way_id", "vehicle_id")
        .agg(F.max("on_bridge").alias("crossed"))
        .groupBy("way_id")
        .agg(
            count_if("crossed").alias("crossing_vehicles"),
            count_if(~col("crossed")).alias("passing_vehicles"),
        )
    )
    return (
        bridges.select("way_id")
        .join(vehicle_counts, "way_id", "left")
        .fillna(0)
        .withColumnRenamed("way_id", "bridge_id")
    )


def _with_candidate_links(
    points: DataFrame, links: DataFrame, radius: float
) -> DataFrame:
    """Add an array of the `links` within `radius`, sorted by their `way_id`, `distance` and nodes `a` and `b`.

    Rows are repartitioned once by vehicle, and all downstream trip sessionization steps reuse that partitioning.
    """
    link_segments = links.select(struct("way_id", "a", "b").alias("link"), "segment")
    link = struct("link.way_id", "distance", "link.a", "link.b")
    point_keys = ["vehicle_id", "timestep_time"]
    return (
        join_near_segments(points, link_segments, "link", radius, tile_size=2 * radius)
        .select(*point_keys, link.alias("link"))
        .unionByName(points, allowMissingColumns=True)
        .repartition("vehicle_id")
        .groupBy(*point_keys)
        .agg(
            F.max("x").alias("x"),
            F.max("y").alias("y"),
            sort_array(collect_list("link")).alias("links"),
        )
    )


def _find_gaps(radius: float) -> Column:
    """Find gaps between a trip's consecutive matchable points that are long enough to have skipped a road."""

    def get_nearest_link_per_way(point: Column) -> Column:
        def is_first_of_way(link: Column, index: Column) -> Column:
            return ~get(point["links"], index - 1)["way_id"].eqNullSafe(link["way_id"])

        return F.filter(point["links"], is_first_of_way)

    def build_gap(start: Column, end: Column) -> Column:
        fields = {
            "timestep_time": end["timestep_time"],
            "straight": hypot(end["x"] - start["x"], end["y"] - start["y"]),
            "seconds": end["timestep_time"].cast("double") - start["timestep_time"],
        }
        for side, point in zip(_SIDES, (start, end)):
            fields |= {
                f"{side}_x": point["x"],
                f"{side}_y": point["y"],
                f"{side}_links": get_nearest_link_per_way(point),
            }
        is_gap = (fields["straight"] > radius) & (fields["seconds"] <= TRIP_GAP)
        return when(
            is_gap, struct(*(field.alias(name) for name, field in fields.items()))
        )

    matchable_points = F.filter("points", lambda point: size(point["links"]) > 0)
    return array_compact(
        bind(matchable_points, lambda points: map_adjacent_pairs(points, build_gap))
    )


def _expand_gaps_to_nodes(gaps: DataFrame, side: str, links: DataFrame) -> DataFrame:
    """Explode the point on one side of each gap into its links' nodes, with the distance in metres along the link."""
    axes = links.select("way_id", "a", "b", Segment.unpack().axis().alias("axis"))
    x_col, y_col, links_col = (f"{side}_{name}" for name in ("x", "y", "links"))
    link_position = axis_position(col("axis"), col(x_col), col(y_col))
    node_distances = {"a": link_position, "b": 2 * col("axis.half") - link_position}
    endpoints = (
        struct(
            col(node).alias(f"{side}_node"),
            node_distances[node].alias(f"{side}_metres"),
        )
        for node in "ab"
    )
    return (
        gaps.select("*", inline(links_col))
        .join(axes.hint("merge"), ["way_id", "a", "b"])
        .select(
            *gaps.drop(x_col, y_col, links_col).columns,
            col("way_id").alias(f"{side}_way"),
            inline(array(*endpoints)),
        )
    )


def _find_gap_routes(trips: DataFrame, links: DataFrame, radius: float) -> DataFrame:
    """Find the plausible `routes` across each trip's gaps.

    Each route holds its arrival time, the two ways it connects, its cost and its intermediate ways (`via`).
    """
    gaps = trips.select(*TRIP_KEYS, inline("gaps"))
    for side in _SIDES:
        gaps = _expand_gaps_to_nodes(gaps, side, links)

    tolerance = _POSITION_NOISE + _DETOUR_PER_SECOND * col("seconds")
    max_distance = least(
        col("straight") + _BREAK_COST * tolerance,
        _TOP_SPEED * col("seconds") + 2 * radius,
    )
    distance_to_nodes = col("leaving_metres") + col("arriving_metres")
    request_columns = {
        "origin": col("leaving_node"),
        "destination": col("arriving_node"),
        "limit": max_distance - distance_to_nodes,
    }
    needs_routing = (col("leaving_way") != col("arriving_way")) & (
        max_distance >= greatest("straight", distance_to_nodes)
    )
    requests = materialize(gaps.where(needs_routing).withColumns(request_columns))
    routes = build_road_network(links).routes(requests, with_ways=True)
    candidate_routes = requests.join(routes.hint("merge"), ["origin", "destination"])
    cost = (
        _TURN_COST
        + F.abs(col("distance") + distance_to_nodes - col("straight")) / tolerance
    )
    via = expr(
        """filter(ways, (way, i) ->
        (i > 0 OR way != leaving_way) AND (i < size(ways) - 1 OR way != arriving_way))"""
    )
    transition_keys = ["timestep_time", "leaving_way", "arriving_way"]
    return (
        candidate_routes.where(col("distance") <= col("limit"))
        .groupBy(*TRIP_KEYS, *transition_keys)
        .agg(F.min(struct(cost.alias("cost"), via.alias("via"))).alias("best"))
        .groupBy(*TRIP_KEYS)
        .agg(
            collect_list(struct(*transition_keys, "best.cost", "best.via")).alias(
                "routes"
            )
        )
    )


def _flatten_struct_lists(lists: pa.Array, parent_index_col: str) -> pa.RecordBatch:
    """Flatten a list-of-structs column into one row per struct, with the index of its parent list."""
    return pa.RecordBatch.from_struct_array(lists.flatten()).append_column(
        parent_index_col, pc.list_parent_indices(lists)
    )


def _split_trip_batch(trips: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at trip boundaries so the search's memory usage is independent of the input batch size."""
    points = _flatten_struct_lists(trips["points"], "trip")
    max_transitions = (
        points["links"].value_lengths().to_numpy().astype(np.int64) ** 2 + 1
    )
    transitions_per_trip = np.bincount(
        points["trip"].to_numpy(), max_transitions, minlength=len(trips)
    )
    chunk_starts = np.unique(
        (np.cumsum(transitions_per_trip) - transitions_per_trip) // _MOVES_AT_ONCE,
        return_index=True,
    )[1]
    return (
        trips.slice(start, stop - start)
        for start, stop in pairwise([*chunk_starts, len(trips)])
    )


def _build_candidates(points: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.Table]:
    """Return each point's candidates (its nearest link on each nearby way) and a table of their nodes.

    The table maps each candidate index (`option`) to every `node` of that way's nearby links.
    """
    links = _flatten_struct_lists(points["links"], "point")
    is_nearest = np.diff(
        np.stack([links["point"].to_numpy(), links["way_id"].to_numpy()]), prepend=-1
    ).any(axis=0)
    nodes = {
        "option": np.tile(np.cumsum(is_nearest) - 1, 2),
        "node": pa.concat_arrays([links["a"], links["b"]]),
    }
    return links.filter(is_nearest), pa.table(nodes)


def _compute_transition_costs(
    transitions: pa.Table, nodes: pa.Table, routes: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost and route index (-1 if none) of each transition from a `source` to a `target` candidate."""
    costs = np.full(len(transitions), _BREAK_COST)
    route_indices = np.full(len(transitions), -1)
    is_same_way = pc.equal(
        transitions["leaving_way"], transitions["arriving_way"]
    ).to_numpy()
    turns = transitions.append_column(
        "move", pa.array(np.arange(len(transitions)))
    ).filter(~is_same_way)
    join_options = {"join_type": "inner", "use_threads": False}
    turns_with_source_nodes = turns.join(nodes, "source", "option", **join_options)
    junction_turns = turns_with_source_nodes.join(
        nodes, ["target", "node"], ["option", "node"], **join_options
    )
    costs[junction_turns["move"].to_numpy()] = _TURN_COST
    indexed_routes = pa.table(routes.drop_columns("via")).append_column(
        "route", pa.array(np.arange(len(routes)))
    )
    routed_turns = turns.join(
        indexed_routes,
        ["trip", "timestep_time", "leaving_way", "arriving_way"],
        **join_options,
    )
    (
        costs[routed_turns["move"].to_numpy()],
        route_indices[routed_turns["move"].to_numpy()],
    ) = (routed_turns["cost"], routed_turns["route"])
    costs[is_same_way] = 0
    return costs, route_indices


def _match_trip_batch(trips: pa.RecordBatch) -> pa.RecordBatch:
    """Run Viterbi matching on a batch of trips and merge consecutive points on the same way into stretches."""
    points = _flatten_struct_lists(trips["points"], "trip")
    routes = _flatten_struct_lists(trips["routes"], "trip")
    candidates, nodes = _build_candidates(points)
    trip_indices = points["trip"].to_numpy()
    times = points["timestep_time"].to_numpy()
    candidate_points, candidate_ways, distances = (
        candidates[name].to_numpy() for name in ("point", "way_id", "distance")
    )
    matched_points, candidate_counts = np.unique(candidate_points, return_counts=True)
    is_trip_start = np.diff(trip_indices[matched_points], prepend=-1) != 0

    sources, targets = enumerate_transitions(candidate_counts, is_trip_start)
    transition_columns = {"source": sources, "target": targets}
    transition_columns |= {
        "leaving_way": candidate_ways[sources],
        "arriving_way": candidate_ways[targets],
    }
    arrival_columns = {
        "trip": trip_indices[candidate_points[targets]],
        "timestep_time": times[candidate_points[targets]],
    }
    costs, route_indices = _compute_transition_costs(
        pa.table(transition_columns | arrival_columns), nodes, routes
    )
    best_candidates, best_transitions = find_min_cost_paths(
        candidate_counts, is_trip_start, (distances / _POSITION_NOISE) ** 2 / 2, costs
    )

    def scatter_to_points(
        values: np.ndarray, indices: np.ndarray, fill_value
    ) -> np.ndarray:
        result = np.full(len(points), fill_value, values.dtype)
        result[indices] = values
        return result

    target_points = matched_points[~is_trip_start]
    best_transitions = best_transitions[~is_trip_start]
    is_matched = scatter_to_points(
        np.ones(len(matched_points), bool), matched_points, False
    )
    way_ids = scatter_to_points(candidate_ways[best_candidates], matched_points, 0)
    connected = scatter_to_points(
        (
            (costs[best_transitions] < _BREAK_COST)
            | (route_indices[best_transitions] >= 0)
        ).astype(np.int8),
        target_points,
        -1,
    )
    starts = np.flatnonzero(
        np.diff(np.stack([trip_indices, is_matched, way_ids]), prepend=-1).any(axis=0)
    )
    point_counts = np.diff(starts, append=len(points))
    stretch_routes = scatter_to_points(
        route_indices[best_transitions], target_points, -1
    )[starts]
    via = routes["via"].take(pa.array(stretch_routes, mask=stretch_routes < 0))
    stretch_numbers = np.cumsum(via.value_lengths().fill_null(0).to_numpy() + 1)
    mean_offsets = (
        np.add.reduceat(
            scatter_to_points(distances[best_candidates], matched_points, 0), starts
        )
        / point_counts
    )
    columns = {
        **{name: trips[name].take(trip_indices[starts]) for name in TRIP_KEYS},
        "stretch_no": stretch_numbers
        - stretch_numbers[np.searchsorted(trip_indices[starts], trip_indices[starts])]
        + 1,
        "way_id": pa.array(way_ids[starts], mask=~is_matched[starts]),
        "enter_time": times[starts],
        "leave_time": times[starts + point_counts - 1],
        "point_count": point_counts,
        "mean_offset_m": pa.array(mean_offsets, mask=~is_matched[starts]),
        "is_connected": pa.array(connected[starts] > 0, mask=connected[starts] < 0),
        "via": via,
        "last_seen": times[starts - 1],
    }
    return pa.RecordBatch.from_pydict(columns, _STRETCHES)
