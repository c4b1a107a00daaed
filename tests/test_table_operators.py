"""Tests for ranking, time series, interval join and duplicate-row operators against plain Python results."""

import random
from collections import Counter
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql.functions import array_min, col, desc

from roadplume.operators.copies import (
    replicate_rows,
    measure_deduplicated,
    sample_per_group,
)
from roadplume.operators.intervals import join_intervals
from roadplume.operators.ranking import group_medians, with_rank
from tests.builders import table
from tests.compare import assert_rows


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_ranks_are_global_across_partitions(spark, many_partitions):
    rng = random.Random(13)
    rows = [(key, rng.choice([5, 5, rng.randrange(100)])) for key in range(3000)]
    ranked_df = with_rank(
        table(spark, rows, "id long, score long"), [desc("score"), "id"], "rank"
    )
    assert_rows(
        ranked_df,
        [
            (*row, rank)
            for rank, row in enumerate(sorted(rows, key=lambda row: -row[1]), 1)
        ],
    )


def test_group_medians_with_skewed_group_sizes(spark, many_partitions):
    rng = random.Random(14)
    groups = {
        "hot": [rng.random() for _ in range(2000)],
        "one": [3.0],
        "two": [1.0, 2.0],
        None: [4.0, 4.0, 9.0],
    }
    df = table(
        spark,
        [(key, v) for key in groups for v in [*groups[key], None]],
        "key string, value double",
    )
    assert_rows(
        group_medians(df, "key", col("value"), "middle"),
        [(key, median(v)) for key, v in groups.items()],
    )


def make_timeline_rows() -> list[tuple]:
    """Return sorted (key, time, state) rows with time gaps at, below and above 5, and long and short state runs."""
    rng, rows = random.Random(15), []
    for key, keep_state_prob in enumerate((0.3, 0.9, 1.0)):
        time, state = -100.0, "a"
        for _ in range(300):
            time += rng.choices([0.5, 1, 5, 5.5, 40], [5, 30, 5, 1, 1])[0]
            state = (
                state
                if rng.random() < keep_state_prob
                else rng.choice(["a", "b", None])
            )
            rows.append((key, time, state))
    return rows


def split(rows, split_on_state: bool) -> list[list[tuple]]:
    sessions = [[rows[0]]]
    for prev_row, row in pairwise(rows):
        if (
            prev_row[0] != row[0]
            or row[1] - prev_row[1] > 5
            or (split_on_state and prev_row[2] != row[2])
        ):
            sessions.append([])
        sessions[-1].append(row)
    return sessions


@pytest.fixture
def events(spark):
    return table(
        spark, make_timeline_rows()[::-1], "key long, time float, state string"
    )


def test_interval_join_with_overlapping_empty_and_long_intervals(spark, events):
    spans = [
        (0, -20.0, 30.0),
        (0, -20.0, 30.0),
        (0, 29.0, 31.0),
        (1, 5.0, 5.0),
        (1, 9.0, 2.0),
        (2, -1e3, 200.0),
    ]
    intervals_df = table(
        spark,
        [*spans, (None, 0.0, 9.0), (1, None, 9.0)],
        "key long, begin float, end float",
    )
    expected = [
        (*row, begin, end)
        for row in make_timeline_rows()
        for key, begin, end in spans
        if row[0] == key and begin <= row[1] < end
    ]
    assert_rows(
        join_intervals(events, intervals_df, "key", "time", "begin", "end"), expected
    )


def test_replicate_rows_produces_exact_counts(spark):
    counts = {"none": 0, "one": 1, "full share": 10, None: 35}
    result = replicate_rows(
        table(spark, counts.items(), "name string, copies long"),
        "copies",
        copies_per_task=10,
    )
    assert Counter(row.name for row in result.collect()) == +Counter(counts)


@pytest.mark.parametrize("copies, measured", [(2, 101), (50, 101)])
def test_duplicates_are_measured_once_and_share_the_result(spark, copies, measured):
    rows = list(
        enumerate([[float(value)] for value in range(100)] + [[-1.0, -2.0]] * copies)
    )

    def get_min_below_limit(df):
        assert df.count() == measured
        return df.select("id", array_min("values").alias("least")).filter("least < 90")

    result = measure_deduplicated(
        table(spark, rows, "id long, values array<double>"),
        "id",
        "values",
        get_min_below_limit,
    )
    assert_rows(
        result,
        [(key, min(values) if min(values) < 90 else None) for key, values in rows],
    )


def test_sampling_is_deterministic_and_weights_duplicates_like_other_rows(spark):
    values = [-1] * 30 + list(range(70))
    df = table(
        spark,
        [(key, v) for key in range(400) for v in values] + [(400, None)] * 3,
        "key long, value long",
    )
    sampled_rows = sample_per_group(df, ["key"], 10, seed=1).collect()
    assert Counter(row.key for row in sampled_rows) == dict.fromkeys(range(400), 10) | {
        400: 3
    }
    assert sum(row.value == -1 for row in sampled_rows) == pytest.approx(1200, abs=110)
    assert (
        max(
            Counter(row for row in sampled_rows if row.value not in (-1, None)).values()
        )
        == 1
    )
    assert_rows(sample_per_group(df.repartition(5), ["key"], 10, seed=1), sampled_rows)
    assert Counter(sample_per_group(df, ["key"], 10, seed=2).collect()) != Counter(
        sampled_rows
    )
