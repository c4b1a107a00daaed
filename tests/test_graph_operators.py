"""Compare graph algorithms with reference implementations, using both large and small block sizes."""

import math
import random
import re
from functools import reduce
from itertools import pairwise

import numpy as np
import pytest

from roadplume.operators.blocks import BLOCK_SIZE_SETTING
from roadplume.operators.components import with_component
from roadplume.operators.density import with_density_cluster
from roadplume.operators.pagerank import page_rank
from roadplume.operators.paths import Network
from roadplume.runtime import materialize_measured
from tests.builders import table
from tests.compare import assert_rows


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("block_links", [100_000, 150])
def test_connected_components_on_chain_star_and_random_edges(
    spark, configure, block_links
):
    configure({BLOCK_SIZE_SETTING: block_links})
    rng = random.Random(9)
    nodes = rng.sample(range(-(2**61), 2**61), 2200)
    edges = [
        *pairwise(nodes[:1000]),
        *((nodes[1000], leaf) for leaf in nodes[1000:1700]),
    ]
    edges += [tuple(rng.choices(nodes[1700:], k=2)) for _ in range(250)] * 2
    nodes_df = table(spark, zip(nodes), "id long")
    edges_df = table(spark, edges, "a long, b long")
    labels = dict(with_component(nodes_df, "id", edges_df).collect())
    expected = reference_connected_components(nodes, edges)
    assert reference_connected_components(nodes, labels.items()) == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def make_street_grid() -> list[tuple]:
    """Return grid edges (a, b, length, way, place) with gaps, a zero-length edge, a self-loop and an isolated edge."""
    rng = random.Random(10)
    pairs = [
        (node, node + step)
        for node in range(64)
        for step in (1, 8)
        if node + step < 64 and rng.random() < 0.8
    ]
    edges = [(a, b, rng.uniform(10, 100)) for a, b in pairs] + [
        (0, 1, 0.0),
        (5, 5, 3.0),
        (70, 71, 9.0),
    ]
    return [(a, b, length, way, a) for way, (a, b, length) in enumerate(edges)]


def reference_shortest_distances(edges, sources) -> dict:
    distances = dict.fromkeys(sources, 0.0)
    for _ in range(30):
        for a, b, length, *_ in edges:
            for start, end in ((a, b), (b, a)):
                if distances.get(start, math.inf) + length < distances.get(
                    end, math.inf
                ):
                    distances[end] = distances[start] + length
    return distances


@pytest.mark.parametrize("block_links", [1000, 30])
def test_shortest_paths_and_detours(spark, configure, block_links):
    configure({BLOCK_SIZE_SETTING: block_links})
    edges = make_street_grid()
    network = Network(
        table(spark, edges, "a long, b long, length double, way_id long, place long")
    )
    distances = reference_shortest_distances(edges, [0, 3])
    expected = [
        (node, distances.get(node))
        for node in {end for edge in edges for end in edge[:2]}
    ]
    assert_rows(
        network.distances_from(table(spark, zip([0, 3]), "node long")), expected
    )

    closures = [(way, b, a) for a, b, _, way, _ in edges]
    expected_detours = [
        (
            way,
            b,
            reference_shortest_distances(edges[:way] + edges[way + 1 :], [a]).get(
                b, math.inf
            ),
        )
        for way, b, a in closures
    ]
    detours_df = network.detours(
        table(spark, closures, "closed_way long, goal long, node long"), 200.0
    )
    assert_rows(detours_df, [detour for detour in expected_detours if detour[2] <= 200])

    dists_by_origin = {
        origin: reference_shortest_distances(edges, [origin]) for origin in (0, 3, 70)
    }
    requests = [
        (origin, node, 1e9) for origin in dists_by_origin for node, _ in expected
    ]
    routes = network.routes(
        table(spark, requests, "origin long, destination long, limit double"), True
    ).collect()
    assert_rows(
        [route[:3] for route in routes],
        [(a, *b) for a, dists in dists_by_origin.items() for b in dists.items()],
    )
    for origin, destination, distance, ways in routes:
        assert sum(edges[way][2] for way in ways) == pytest.approx(distance)
        assert (
            reduce(lambda node, way: sum(edges[way][:2]) - node, ways, origin)
            == destination
        )


@pytest.mark.parametrize("block_nodes", [1000, 20])
def test_page_rank_matches_stationary_distribution(spark, configure, block_nodes):
    configure({BLOCK_SIZE_SETTING: block_nodes})
    rng, size = np.random.default_rng(11), 60
    community = np.arange(size) // 20
    weights = rng.integers(1, 9, (size, size)) * (
        rng.random((size, size)) < np.where(community[:, None] == community, 0.3, 0.004)
    )
    weights[::7] = 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = (
        0.85 * np.where(out_weights, weights / np.maximum(out_weights, 1), 1 / size)
        + 0.15 / size
    )
    expected = np.linalg.matrix_power(transition_matrix, 512)[0]

    nodes = [
        (f"n{node}", int(total), node) for node, total in enumerate(out_weights.ravel())
    ]
    edges = [(f"n{a}", f"n{b}", int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    scores_df = page_rank(
        table(spark, nodes, "node string, out_weight long, place long"),
        table(spark, edges, "node string, target string, weight long"),
    )
    assert_rows(
        scores_df, [(f"n{node}", float(score)) for node, score in enumerate(expected)]
    )


def test_page_rank_converges_on_cross_block_cycle(spark):
    nodes_df = table(
        spark,
        [("a", 1, 1), ("b", 1, 3), ("feeder", 2, 2)],
        "node string, out_weight long, place long",
    )
    edges_df = table(
        spark,
        [("a", "b", 1), ("b", "a", 1), ("feeder", "a", 2)],
        "node string, target string, weight long",
    )
    score_a = (0.05 + 0.85 * 0.1) / (1 - 0.85**2)
    assert_rows(
        page_rank(nodes_df, edges_df),
        [("a", score_a), ("b", 0.95 - score_a), ("feeder", 0.05)],
    )


def test_density_clusters(spark):
    rng = random.Random(12)
    weights = {
        tuple(rng.choices(range(-250, 250), k=2)): rng.choice([1, 1, 1, 2, 5])
        for _ in range(450)
    }
    weights |= {(1000, 0): 3, (1012, 16): 1, (1032, 16): 1, (1032, 37): 1}
    weights |= {(2000 + x, y): 1 for x in range(20) for y in range(20)}
    neighbours = {
        point: [other for other in weights if math.dist(point, other) <= 20]
        for point in weights
    }
    core_points = {
        point for point in weights if sum(map(weights.get, neighbours[point])) >= 4
    }
    labels = reference_connected_components(
        core_points,
        [
            (point, other)
            for point in core_points
            for other in neighbours[point]
            if other in core_points
        ],
    )
    expected = [
        (
            *point,
            weight,
            point in core_points,
            min(
                (labels[other] for other in neighbours[point] if other in core_points),
                default=None,
            ),
        )
        for point, weight in weights.items()
    ]
    assert_rows(
        with_density_cluster(
            table(spark, expected, "x long, y long, weight long"), 20.0, 4
        ),
        expected,
    )


def test_connected_components_are_independent_of_range_partition_count(
    spark, monkeypatch
):
    nodes_df = spark.range(40)
    repartition_by_range = type(nodes_df).repartitionByRange
    monkeypatch.setattr(
        type(nodes_df),
        "repartitionByRange",
        lambda df, _, *keys: repartition_by_range(df, 16, *keys),
    )
    labelled_df = with_component(
        nodes_df, "id", spark.range(38).selectExpr("id AS a", "id + 2 AS b")
    )
    members = labelled_df.groupBy("component").agg({"id": "collect_list"}).collect()
    assert sorted(sorted(ids) for _, ids in members) == [
        list(range(0, 40, 2)),
        list(range(1, 40, 2)),
    ]


def test_page_rank_does_not_broadcast_in_any_iteration(spark, monkeypatch):
    plans = []

    def materialize_spy(df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize_measured(df, **metrics)

    monkeypatch.setattr(
        "roadplume.operators.pagerank.materialize_measured", materialize_spy
    )
    nodes_df = table(
        spark, [("a", 1, 1), ("b", 0, 2)], "node string, out_weight long, place long"
    )
    scores_df = page_rank(
        nodes_df,
        table(spark, [("a", "b", 1)], "node string, target string, weight long"),
    )
    assert_rows(scores_df, [("a", 1 / 2.85), ("b", 1.85 / 2.85)])
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)


def test_bulk_routing_caps_partition_count_and_avoids_broadcast(spark, monkeypatch):
    plans = []
    parallelism = spark.sparkContext.defaultParallelism

    def materialize_spy(df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize_measured(df, **metrics)

    monkeypatch.setattr(
        "roadplume.operators.paths.materialize_measured", materialize_spy
    )
    monkeypatch.setattr("roadplume.operators.paths._SEEDS_PER_TASK", 1)
    monkeypatch.setattr("roadplume.operators.paths._MOST_SEEDS_BROADCAST", 0)
    chain_df = spark.range(10 * parallelism)
    network = Network(
        chain_df.selectExpr(
            "id AS a", "id + 1 AS b", "1D AS length", "id AS way_id", "id AS place"
        )
    )
    routes_df = network.routes(
        chain_df.selectExpr("id + 1 AS origin", "0L AS destination", "1e9 AS limit")
    )
    assert_rows(
        routes_df.select("origin", "distance"),
        [(node + 1, node + 1.0) for node in range(10 * parallelism)],
    )
    assert not any("BroadcastExchange" in plan for plan in plans)
    partition_counts = re.findall(
        r"part#\w+, (\d+)\), REPARTITION_BY_NUM", "".join(plans)
    )
    assert max(map(int, partition_counts)) <= 2 * parallelism
