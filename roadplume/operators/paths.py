"""Exact shortest paths on a road network of any size.

The network is partitioned into compact blocks, each stored once as flat arrays. Within a block all searches run to
completion together; between blocks, Spark propagates the improved distances of boundary nodes (nodes shared by
several blocks) until convergence. An iteration reads only the active blocks and writes only the labels that improved.
The number of iterations is the number of blocks that a path visits, not its number of links. Labels use shuffle
joins, since a broadcast would send them through the driver on every iteration.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadplume.operators.blocks import with_block
from roadplume.runtime import (
    broadcast_if_small,
    materialize,
    materialize_measured,
    scratch_path,
)

# A search is defined by its id, the way it must avoid, its goal node and its distance limit.
# All but the limit are nullable.
_SEARCH_COLUMNS = ["search", "closed_way", "goal", "limit"]
_LABEL_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("search", "closed_way", "goal"), pa.int64()),
        "limit": pa.float64(),
        "node": pa.int64(),
        "distance": pa.float64(),
        "ways": pa.list_(pa.int64()),
        "found_in": pa.int32(),
    }
)
_SENTINEL_ID = -1
# Target task size while there are idle cores. Beyond that tasks grow, as each needs its own block copy and output.
_SEEDS_PER_TASK = 2000
_MAX_SEEDS_PER_TASK = 50_000
# Broadcast up to this many seeds to avoid shuffling the blocks.
_MOST_SEEDS_BROADCAST = 10_000
_MAX_DISTANCES_PER_BATCH = 2**22


class Network:
    """An undirected graph of links with columns `a`, `b` (node ids), `length`, `way_id` and a sortable `place`."""

    def __init__(self, links: DataFrame):
        spark = links.sparkSession
        links = with_block(links, ["place", "way_id", "a"])
        self._homes = materialize(
            links.select(explode(array("a", "b")).alias("node"), "block").distinct()
        )
        node_blocks = self._homes.groupBy("node").agg(
            collect_list("block").alias("blocks")
        )
        boundary_nodes = node_blocks.where(size("blocks") > 1).select(
            "node", explode("blocks").alias("block")
        )
        self._shared = materialize(boundary_nodes)
        block_links = links.select(
            "block", struct("a", "b", "length", "way_id").alias("link")
        )
        blocks = (
            block_links.unionByName(self._shared, allowMissingColumns=True)
            .groupBy("block")
            .agg(
                sort_array(collect_list("link")).alias("links"),
                collect_list("node").alias("shared"),
            )
        )
        path = scratch_path(spark, "network")
        blocks.write.partitionBy("block").parquet(path)
        self._blocks = spark.read.schema(blocks.schema).parquet(path)

    def distances_from(self, sources: DataFrame) -> DataFrame:
        """Return every `node` with its `distance` to the nearest `node` in `sources`, or null if none is reachable."""
        reached = self._solve(
            sources.select("node"), self._homes.select("node").distinct()
        )
        all_nodes = reached.unionByName(
            self._homes.select("node"), allowMissingColumns=True
        )
        return all_nodes.groupBy("node").agg(F.min("distance").alias("distance"))

    def detours(self, closures: DataFrame, limit: float) -> DataFrame:
        """Return the `distance` from `node` to `goal` avoiding `closed_way`, where it is at most `limit`."""
        sources = closures.select(
            col("closed_way").alias("search"), "closed_way", "goal", "node"
        )
        sources = sources.withColumn("limit", lit(float(limit)))
        reached = self._solve(sources, sources.withColumn("node", col("goal")))
        return reached.groupBy("closed_way", "goal").agg(
            F.min("distance").alias("distance")
        )

    def routes(self, requests: DataFrame, with_ways: bool = False) -> DataFrame:
        """Return the `distance` from `origin` to `destination` and, if `with_ways` is set, the route's ordered `ways`.

        A route is found if it is no longer than the largest `limit` among the requests from its origin.
        """
        requests = materialize(
            requests.groupBy("origin", "destination").agg(F.max("limit").alias("limit"))
        )
        single_goal = when(count("*") == 1, F.min("destination")).alias("goal")
        searches = requests.groupBy("origin").agg(
            F.max("limit").alias("limit"), single_goal
        )
        searches = searches.withColumns(
            {"search": col("origin"), "node": col("origin")}
        )
        targets = (
            requests.drop("limit")
            .join(searches.hint("merge"), "origin")
            .withColumn("node", col("destination"))
        )
        reached = self._solve(searches, targets, with_ways)
        shortest = reached.groupBy("search", "node").agg(
            F.min(struct("distance", "ways")).alias("best")
        )
        return shortest.select(
            col("search").alias("origin"), col("node").alias("destination"), "best.*"
        )

    def _solve(
        self, sources: DataFrame, targets: DataFrame, with_ways: bool = False
    ) -> DataFrame:
        """Iterate the boundary node labels to convergence, then use them to compute the labels of `targets`."""
        frontier = self._seeds(sources, 0.0)
        labels = None
        totals = {"rows": 0, "blocks": set()}
        while True:
            # The block that produced a label has already propagated it.
            is_pending = col("block") != col("found_in")
            frontier, metrics = materialize_measured(
                frontier, blocks=collect_set(when(is_pending, col("block")))
            )
            labels = frontier if labels is None else labels.unionByName(frontier)
            totals = {
                "rows": totals["rows"] + metrics["rows"],
                "blocks": totals["blocks"].union(metrics["blocks"]),
            }
            if not metrics["blocks"]:
                return self._search(
                    labels.unionByName(self._seeds(targets, math.inf)),
                    totals,
                    with_ways,
                    is_last=True,
                )
            candidates = self._search(
                frontier.where(is_pending), metrics, with_ways, is_last=False
            ).alias("new")
            is_dominated = expr(
                "new.search <=> old.search AND new.node = old.node AND new.distance >= old.distance"
            )
            active_labels = labels.where(col("block").isin(metrics["blocks"])).alias(
                "old"
            )
            improved = candidates.join(
                active_labels.hint("merge"), is_dominated, "left_anti"
            )
            shortest = improved.groupBy(*_SEARCH_COLUMNS, "node").agg(
                F.min(struct("distance", "ways", "found_in")).alias("best")
            )
            frontier = shortest.select(*_SEARCH_COLUMNS, "node", "best.*").join(
                self._shared.hint("merge"), "node"
            )

    def _seeds(self, df: DataFrame, distance: float) -> DataFrame:
        """Create a seed label in each block that contains the row's node. An infinite distance marks a target node."""
        input_cols = {
            name: col(name) for name in (*_SEARCH_COLUMNS, "node") if name in df.columns
        }
        values = {
            "limit": math.inf,
            "distance": distance,
            "ways": array(),
            "found_in": _SENTINEL_ID,
        } | input_cols
        label_cols = (
            lit(values.get(f.name)).cast(f.dataType).alias(f.name)
            for f in from_arrow_schema(_LABEL_SCHEMA)
        )
        return df.select(*label_cols).join(self._homes.hint("merge"), "node")

    def _search(
        self, seeds: DataFrame, metrics: dict, with_ways: bool, is_last: bool
    ) -> DataFrame:
        """Continue all searches from their seeds. A block with many searches is replicated across several tasks."""

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, links, boundary_nodes, block_seeds in zip(
                    *(batch[name] for name in ("block", "links", "shared", "seeds"))
                ):
                    block = _Block(
                        number, links.values, boundary_nodes.values.to_numpy()
                    )
                    yield from block.search(
                        pa.RecordBatch.from_struct_array(block_seeds.values),
                        with_ways,
                        is_last,
                    )

        active_blocks = sorted(metrics["blocks"])
        num_salts = _tasks_per_block(
            metrics["rows"],
            max(len(active_blocks), 1),
            seeds.sparkSession.sparkContext.defaultParallelism,
        )
        seed_groups = seeds.groupBy(
            "block", pmod(xxhash64("search"), lit(num_salts)).alias("part")
        )
        seed_groups = seed_groups.agg(
            collect_list(struct(*_LABEL_SCHEMA.names)).alias("seeds")
        )
        blocks = self._blocks.where(col("block").isin(active_blocks))
        if num_salts == 1 and metrics["rows"] <= _MOST_SEEDS_BROADCAST and not is_last:
            seeded_blocks = blocks.join(
                broadcast_if_small(seed_groups, metrics["rows"]), "block"
            )
            return seeded_blocks.mapInArrow(
                search_blocks, from_arrow_schema(_LABEL_SCHEMA)
            )
        # Tasks are small in bytes but expensive to run, so set the partition count explicitly instead of relying on AQE.
        replicated = blocks.withColumn(
            "part", explode(sequence(lit(0).cast("long"), lit(num_salts - 1)))
        )
        replicated, seed_groups = (
            df.repartition(max(len(active_blocks), 1) * num_salts, "block", "part")
            for df in (replicated, seed_groups)
        )
        return replicated.join(seed_groups.hint("merge"), ["block", "part"]).mapInArrow(
            search_blocks, from_arrow_schema(_LABEL_SCHEMA)
        )


def _tasks_per_block(num_seeds: int, num_blocks: int, num_cores: int) -> int:
    """Return the task count per block, aiming for up to two tasks per core, or more if the seeds would not fit."""
    num_tasks = max(
        min(num_seeds / _SEEDS_PER_TASK, 2 * num_cores), num_seeds / _MAX_SEEDS_PER_TASK
    )
    return max(1, math.ceil(num_tasks / num_blocks))


class _Block:
    """One block's links in both directions, stored as adjacency arrays grouped by source node."""

    def __init__(
        self, number: pa.Scalar, links: pa.StructArray, boundary_nodes: np.ndarray
    ):
        a, b, lengths, ways = (column.to_numpy() for column in links.flatten())
        self.number = number
        self.nodes, endpoints = np.unique(np.append(a, b), return_inverse=True)
        order = np.argsort(endpoints, kind="stable")
        self.sources = endpoints[order]
        self.targets = np.roll(endpoints, len(a))[order]
        self.lengths = lengths[order % len(a)]
        self.ways = ways[order % len(a)]
        self.exits = np.bincount(endpoints)
        self.first_exit = np.cumsum(self.exits) - self.exits
        self.shared = np.searchsorted(self.nodes, boundary_nodes)

    def search(
        self, seeds: pa.RecordBatch, with_ways: bool, is_last: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the labels of the boundary nodes or, in the last iteration, of the target nodes."""
        seeds = seeds.sort_by([("search", "ascending"), ("distance", "descending")])
        searches = (
            seeds["search"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )
        num_nodes = len(self.nodes)
        batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(self.nodes))
        for offset in range(0, searches[-1] + 1, batch_size):
            start, stop = np.searchsorted(searches, [offset, offset + batch_size])
            batch = seeds.slice(start, stop - start)
            rows = searches[start:stop] - offset
            settings = batch.take(np.unique(rows, return_index=True)[1])
            # A cell is an index into the flattened (search, node) matrix.
            cells = rows * num_nodes + np.searchsorted(
                self.nodes, batch["node"].to_numpy()
            )
            distances, predecessors = self._settle(
                cells, batch["distance"].to_numpy(), settings
            )
            target_cells = cells[np.isinf(batch["distance"].to_numpy())]
            cells = (
                target_cells
                if is_last
                else np.add.outer(
                    np.arange(len(settings)) * num_nodes, self.shared
                ).ravel()
            )
            cells = cells[np.isfinite(distances[cells])]
            ways = (
                self._trace(cells, predecessors, batch["ways"])
                if with_ways
                else pa.nulls(len(cells))
            )
            labels = [
                self.nodes[cells % num_nodes],
                distances[cells],
                ways,
                pa.repeat(self.number, len(cells)),
            ]
            yield pa.record_batch(
                [
                    *settings.select(_SEARCH_COLUMNS).take(cells // num_nodes).columns,
                    *labels,
                ],
                schema=_LABEL_SCHEMA,
            )

    def _settle(
        self, cells: np.ndarray, new_distances: np.ndarray, settings: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Relax the outgoing links of all improved cells at once until no distance improves.

        Returns each cell's distance, and its predecessor link or the bitwise complement of its seed's index.
        """
        num_nodes = len(self.nodes)
        limits = settings["limit"].to_numpy().copy()
        closed_ways, goals = (
            settings[name].fill_null(np.iinfo(np.int64).min).to_numpy()
            for name in ("closed_way", "goal")
        )
        local_goal_rows = np.flatnonzero(np.isin(goals, self.nodes))
        goal_cells = local_goal_rows * num_nodes + np.searchsorted(
            self.nodes, goals[local_goal_rows]
        )
        distances = np.full(len(settings) * num_nodes, np.inf)
        predecessors = np.empty(len(settings) * num_nodes, np.int32)
        links = ~np.arange(len(cells))
        while len(cells):
            np.minimum.at(distances, cells, new_distances)
            is_shortest = (new_distances == distances[cells]) & np.isfinite(
                new_distances
            )
            predecessors[cells[is_shortest]] = links[is_shortest]
            cells = cells[is_shortest & (predecessors[cells] == links)]
            limits[local_goal_rows] = np.minimum(
                limits[local_goal_rows], distances[goal_cells]
            )

            searches, nodes = np.divmod(cells, num_nodes)
            degrees = self.exits[nodes]
            links = np.repeat(
                self.first_exit[nodes] - np.cumsum(degrees) + degrees, degrees
            ) + np.arange(degrees.sum())
            searches = np.repeat(searches, degrees)
            new_distances = np.repeat(distances[cells], degrees) + self.lengths[links]
            cells = searches * num_nodes + self.targets[links]
            is_improved = (
                (new_distances < distances[cells])
                & (new_distances <= limits[searches])
                & (self.ways[links] != closed_ways[searches])
            )
            cells = cells[is_improved]
            new_distances = new_distances[is_improved]
            links = links[is_improved]
        return distances, predecessors

    def _trace(
        self, cells: np.ndarray, predecessors: np.ndarray, seed_ways: pa.Array
    ) -> pa.Array:
        """Reconstruct the path to each cell: the ways leading to its seed, followed by the ways in this block."""
        num_paths, num_nodes = len(cells), len(self.nodes)
        active_paths = np.arange(num_paths)
        seeds = np.zeros(num_paths, np.int64)
        path_ids = []
        ways = []
        while len(cells):
            links = predecessors[cells]
            seeds[active_paths[links < 0]] = ~links[links < 0]
            active_paths = active_paths[links >= 0]
            cells = cells[links >= 0]
            links = links[links >= 0]
            path_ids.append(active_paths)
            ways.append(self.ways[links])
            cells = cells - cells % num_nodes + self.sources[links]
        prefixes = seed_ways.take(seeds)
        path_ids = np.concatenate(
            [pc.list_parent_indices(prefixes).to_numpy(), *reversed(path_ids)]
        )
        order = np.argsort(path_ids, kind="stable")
        path_ids = path_ids[order]
        ways = np.concatenate([prefixes.flatten().to_numpy(), *reversed(ways)])[order]
        is_new_way = (np.diff(path_ids, prepend=-1) != 0) | (
            np.diff(ways, prepend=0) != 0
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(path_ids[is_new_way], np.arange(num_paths + 1)),
            ways[is_new_way],
        )
