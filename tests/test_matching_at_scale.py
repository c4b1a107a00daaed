"""Tests for map matching shuffles and memory usage as the number of trips grows."""

import tracemalloc

import numpy as np
import pyarrow as pa

from roadplume.analytics import matching
from roadplume.runtime import materialize
from tests.builders import STREET_TAGS, sample, samples, street_map
from tests.compare import assert_rows


def test_candidate_roads_are_grouped_into_trips_with_one_shuffle(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        if "points" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(matching, "materialize", materialize_spy)
    road_map = street_map(
        spark, {1: (0, 0), 2: (50, 0), 3: (100, 0)}, {10: ([1, 2, 3], STREET_TAGS)}
    )
    matched_df = matching.match_tracks(
        samples(spark, [sample(time=time, x=10 * time) for time in range(10)]), road_map
    )
    assert plans[0].split("Join")[0].count("Exchange hashpartitioning") == 1
    assert_rows(matched_df.select("way_id", "point_count"), [(10, 10)])


def match_with_peak_memory(trip_count: int) -> tuple[list[tuple], int]:
    """Match one batch of trips against five parallel roads and return the stretches and peak memory in bytes."""
    candidates = [
        {"way_id": way, "distance": 1.0 + way, "a": 2 * way, "b": 2 * way + 1}
        for way in range(5)
    ]
    points = pa.array(
        [
            [
                {"timestep_time": np.float32(time), "links": candidates}
                for time in range(100)
            ]
        ]
    )
    transition_fields = {
        "timestep_time": pa.float32(),
        "leaving_way": pa.int64(),
        "arriving_way": pa.int64(),
    }
    route_type = pa.struct(
        transition_fields | {"cost": pa.float64(), "via": pa.list_(pa.int64())}
    )
    trips = pa.record_batch(
        {
            "vehicle_id": np.arange(trip_count),
            "trip_no": np.ones(trip_count, np.int32),
            "points": points.take(np.zeros(trip_count, int)),
            "routes": pa.nulls(trip_count, pa.list_(route_type)),
        }
    )
    tracemalloc.start()
    try:
        stretches = pa.Table.from_batches(
            map(matching._match_trip_batch, matching._split_trip_batch(trips))
        ).to_pydict()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    return (
        list(
            zip(
                *(
                    stretches[name]
                    for name in ("vehicle_id", "stretch_no", "way_id", "point_count")
                )
            )
        ),
        peak_bytes,
    )


def test_peak_memory_does_not_scale_with_batch_size():
    (_, small_batch_peak), (stretches, large_batch_peak) = match_with_peak_memory(
        150
    ), match_with_peak_memory(900)
    assert stretches == [(vehicle, 1, 0, 100) for vehicle in range(900)]
    assert large_batch_peak < 1.5 * small_batch_peak
