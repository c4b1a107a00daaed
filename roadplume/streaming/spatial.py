"""Streaming tables of bridge traffic and zone visits."""

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    size,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from roadplume.analytics.bridges import BRIDGE_RADIUS, get_buffer_cells
from roadplume.analytics.cells import in_cells
from roadplume.analytics.samples import project_sample_points
from roadplume.analytics.shapes import edges, parse_zones
from roadplume.analytics.tracks import filter_trackable_samples
from roadplume.functions.frame import DEGREES
from roadplume.functions.hexgrid import CITY_GRID, HexGrid
from roadplume.functions.readings import period_index, all_not_null
from roadplume.operators.containment import AreaIndex
from roadplume.operators.lookup import Lookup
from roadplume.operators.sequences import BLOCK_SECONDS, merge_spans, spans_of
from roadplume.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start,
    deduplicate_locally,
)
from roadplume.streaming.sinks import UpsertTable

_WINDOW_KEY = ["bridge_id", "window_start"]
_ZONE_VEHICLE_KEY = ["shape_id", "vehicle_id"]
_ZONE_VEHICLE_BLOCK_KEY = [*_ZONE_VEHICLE_KEY, "block"]


class BridgeTraffic:
    """Sample count, exact distinct vehicle count and mean speed near each bridge, over sliding windows."""

    def __init__(
        self,
        bridges: DataFrame,
        output_dir: str,
        slide_seconds: int = 300,
        slides_per_window: int = 3,
        radius: float = BRIDGE_RADIUS,
        grid: HexGrid = CITY_GRID,
    ):
        schema = """bridge_id bigint, window_start bigint,
            sample_count bigint, vehicle_count bigint, avg_vehicle_speed double"""
        self._table = UpsertTable(
            bridges.sparkSession, f"{output_dir}/table", schema, _WINDOW_KEY
        )
        self._cells = Lookup(get_buffer_cells(bridges, radius, grid), ["q", "r"])
        self._folder, self._grid = output_dir, grid
        self._slide = slide_seconds
        self._slides = slides_per_window

    def start(
        self, samples: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        latest_start = period_index(self._slide) * self._slide
        window_starts = array(
            *(latest_start - offset * self._slide for offset in range(self._slides))
        )
        cell_samples = in_cells(
            samples.filter(all_not_null("timestep_time")), self._grid
        )
        join_input = cell_samples.select(
            "q", "r", "timestep_time", "vehicle_id", "vehicle_speed"
        )
        matches = self._cells.join(join_input).withColumn(
            "window_start", explode(window_starts)
        )
        vehicles = deduplicate_locally(
            matches.select(*_WINDOW_KEY, "vehicle_id").filter(
                all_not_null("vehicle_id")
            )
        )
        # Deduplicate vehicles per window before counting, so no state row has to hold a set of vehicles.
        totals = (
            matches.select(*_WINDOW_KEY, "vehicle_speed")
            .unionByName(vehicles.dropDuplicates(), allowMissingColumns=True)
            .groupBy(*_WINDOW_KEY)
            .agg(
                count_if(~all_not_null("vehicle_id")).alias("sample_count"),
                count("vehicle_id").alias("vehicle_count"),
                avg("vehicle_speed").alias("avg_vehicle_speed"),
            )
        )
        return start(totals, "update", self._table.upsert, self._folder, trigger)

    def read(self) -> DataFrame:
        return self._table.read()


class ZoneVisits:
    """Sessionized visits per zone and vehicle; a gap of more than `max_gap` seconds starts a new visit.

    A vehicle's timestamps in a zone are stored in one row per time block. They are too numerous for the state store,
    since every zone containing a sample has its own copy. Each batch merges its new timestamps with the stored visits
    for the same zone and vehicle and upserts the result, so a late sample can extend a visit or merge two.
    """

    def __init__(self, shapes: DataFrame, output_dir: str, max_gap: float = 10.0):
        visit_schema = "shape_id bigint, vehicle_id bigint, start_time float, end_time float, seconds_seen bigint"
        seen_schema = "shape_id bigint, vehicle_id bigint, block bigint, earlier array<float>, added array<float>"
        self._table = UpsertTable(
            shapes.sparkSession, f"{output_dir}/table", visit_schema, _ZONE_VEHICLE_KEY
        )
        self._seen = UpsertTable(
            shapes.sparkSession,
            f"{output_dir}/seen",
            seen_schema,
            _ZONE_VEHICLE_BLOCK_KEY,
        )
        self._zones = AreaIndex(edges(parse_zones(shapes)), ["shape_id"])
        self._folder, self._max_gap = output_dir, max_gap

    def start(
        self, samples: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        # Adding 0 normalizes -0.0 to 0.0, so they count as the same timestamp.
        normalized_time = (
            (col("timestep_time") + 0).cast("float").alias("timestep_time")
        )
        points = project_sample_points(
            filter_trackable_samples(samples), DEGREES, "vehicle_id", normalized_time
        )
        return start(points, "append", self._store, self._folder, trigger)

    def read(self) -> DataFrame:
        return self._table.read().withColumnsRenamed(
            {"start_time": "enter_time", "end_time": "leave_time"}
        )

    def _store(self, points: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            if not self._zones.is_broadcast:
                # The points are counted per tile before the join, so persist them to avoid rereading the source files.
                stack.callback(points.persist(StorageLevel.DISK_ONLY).unpersist)
            block = floor(col("timestep_time") / BLOCK_SECONDS).alias("block")
            interior_points = self._zones.join(points, share_crowded=True).filter(
                "NOT on_border"
            )
            batch_blocks = interior_points.groupBy(*_ZONE_VEHICLE_KEY, block).agg(
                collect_set("timestep_time").alias("times")
            )
            stack.callback(batch_blocks.persist().unpersist)
            self._record_times(batch_blocks, batch_id)
            self._merge_visits(batch_blocks, batch_id)

    def _record_times(self, batch_blocks: DataFrame, batch_id: int) -> None:
        """Upsert the blocks that gained timestamps, with the new ones in `added` and the existing ones in `earlier`."""
        seen_times = coalesce(concat("earlier", "added"), array())
        time_columns = {
            "earlier": seen_times,
            "added": sort_array(array_except("times", seen_times)),
        }
        existing_blocks = self._seen.lookup(batch_blocks, batch_id - 1).hint("merge")
        merged_blocks = batch_blocks.join(
            existing_blocks, _ZONE_VEHICLE_BLOCK_KEY, "left"
        ).withColumns(time_columns)
        self._seen.upsert(merged_blocks.filter(size("added") > 0), batch_id)

    def _merge_visits(self, batch_blocks: DataFrame, batch_id: int) -> None:
        """Rewrite the visits for each zone and vehicle in the batch. Visits with no new timestamps are unchanged."""
        updated_blocks = self._seen.stored_by(batch_id)
        spans = updated_blocks.select(
            *_ZONE_VEHICLE_KEY,
            inline(spans_of(col("added"), self._max_gap, "seconds_seen")),
        )
        spans = spans.unionByName(self._table.lookup(batch_blocks, batch_id - 1))
        aggregations = {"seconds_seen": (F.sum, lit(1))}
        self._table.upsert(
            merge_spans(spans, _ZONE_VEHICLE_KEY, self._max_gap, aggregations), batch_id
        )
