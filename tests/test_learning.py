"""Evaluate models on held-out data or against a NumPy reference solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadplume.learning import (
    emission_forecast,
    lane_profiles,
    lane_speeds,
    vehicle_types,
)
from roadplume.schemas import LANE_STATS
from roadplume.sources.tables import Tables
from tests.builders import sample, samples, table
from tests.compare import assert_rows


@pytest.mark.parametrize(
    "trained, predicted",
    [([sample(1, type="van"), sample(1, type="bus")], "bus"), ([], None)],
)
def test_vehicle_types_with_one_or_no_training_vehicle(spark, trained, predicted):
    other_rows = [
        sample(5, type="truck"),
        sample(6, emits=None),
        sample(0, type="tram"),
    ]
    expected = [
        (5, "truck", "test"),
        (6, None, "unlabelled"),
        *([(1, "bus", "train")] if trained else []),
    ]
    assert_rows(
        vehicle_types.classify_vehicles(samples(spark, trained + other_rows)),
        [(*row, predicted) for row in expected],
    )


def test_classifier_separates_two_vehicle_types(spark):
    classes = [("bus", 80), ("van", 60)]
    rows = [
        sample(vehicle, type=classes[vehicle % 2][0], noise=classes[vehicle % 2][1])
        for vehicle in range(1, 41)
    ]
    assert_rows(
        vehicle_types.accuracy(vehicle_types.classify_vehicles(samples(spark, rows))),
        [(8, 1.0, 0.5)],
    )


def test_identical_lanes_share_a_profile(spark):
    row = {"lane_entered": 3, "lane_speedrelative": 0.5, "lane_lanedensity": 1.0}
    rows = [row | {"lane_id": lane} for lane in ("a", "b", None)] + [
        row | {"lane_id": "c", "lane_entered": -1}
    ]
    profiles_df = lane_profiles.cluster_lanes(table(spark, rows, LANE_STATS))
    assert_rows(profiles_df.select("lane_id", "profile"), [("a", 0), ("b", 0)])


def test_held_out_speeds_do_not_leak_into_predictions(spark):
    def predict_speeds(rows):
        columns = ("lane_id", "interval_begin", "lane_entered", "lane_speedrelative")
        predictions_df = lane_speeds.predict_latest_interval(
            table(spark, (dict(zip(columns, row)) for row in rows), LANE_STATS)
        )
        return predictions_df.select("lane_id", "predicted_speed")

    for held_out_speed in (0.125, 9.0):
        rows = [
            ("a", 0, 10, 0.75),
            ("a", 1, 5000, held_out_speed),
            ("new", 1, -4, held_out_speed),
        ]
        assert_rows(predict_speeds(rows), [("a", 0.75), ("new", 0.75)])
    assert_rows(predict_speeds([("a", 0, 10, 0.75)]), [("a", None)])


def test_forecast_is_robust_to_outlier_timestamp(spark, folders):
    df = Tables(spark, folders["sf0.01"]).samples()
    with_outlier_df = emission_forecast.forecast_emissions(
        df.unionByName(samples(spark, [sample(time=400_000)]))
    )
    agg_exprs = [F.max("forecast_start"), F.sum("forecast_emission")]
    assert_rows(
        with_outlier_df.agg(*agg_exprs),
        emission_forecast.forecast_emissions(df).agg(*agg_exprs).collect(),
        tolerance=0.05,
    )


def test_forecast_is_exact_for_constant_emissions(spark):
    levels = {0: 4, 132: 1, 5000: 2}
    rows = [
        sample(time=3600 * hour, x=x, emits=level)
        for hour in range(9)
        for x, level in levels.items()
    ]
    forecast_df = emission_forecast.forecast_emissions(
        samples(spark, [*rows, sample(time=None), sample(x=None)])
    )
    expected = [(0, 32400.0, 20.0), (1, 32400.0, 5.0), (38, 32400.0, 10.0)]
    assert_rows(
        forecast_df.select("q", "forecast_start", "forecast_emission"),
        expected,
        tolerance=1e-6,
    )


def test_forecast_captures_daily_seasonality(spark):
    rows = [sample(time=3600 * hour, emits=1 + hour % 24 % 5) for hour in range(43)]
    assert_rows(
        emission_forecast.forecast_emissions(samples(spark, rows)).select(
            "forecast_emission"
        ),
        [(25.0,)],
        tolerance=1e-6,
    )
