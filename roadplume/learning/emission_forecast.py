"""Forecast emissions per grid cell for the next clock hour.

The forecast is a non-negative linear combination of the emissions of the cell and its neighbours: the previous hour,
the same hour on earlier days, and the historical mean. A cell's hourly total is noisy but its share of the map-wide
total is stable, so that share of the recent and daily totals is also used. Weights are fitted across cells and hours.

An hour with very few samples, such as one caused by an outlier timestamp, does not imply that the roads were empty.
It is treated as unobserved, and the forecast is for the hour after the last observed one.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from roadplume.analytics.cells import in_cells
from roadplume.functions.hexgrid import (
    CITY_GRID,
    NEIGHBOUR_OFFSETS,
    HexGrid,
    neighbour_cells,
)
from roadplume.functions.readings import (
    SECONDS_PER_HOUR,
    emission,
    hour_no,
    all_not_null,
)
from roadplume.runtime import broadcast_if_small, materialize, materialize_measured

_BASE_FEATURES = (
    "own_recent",
    "own_mean",
    "around_recent",
    "around_mean",
    "share_of_recent",
)
# Daily features are unavailable on the first day, so separately weighted copies of the base features replace them.
FEATURES = (
    *_BASE_FEATURES,
    "own_daily",
    "around_daily",
    "share_of_daily",
    *(f"early_{name}" for name in _BASE_FEATURES),
)

# An hour counts as observed if it has at least this fraction of the mean hourly sample count.
_MIN_OBSERVED_FRACTION = 0.02
# The last hour may be incomplete. It is extrapolated to a full hour, with the scale factor capped at this value.
_MAX_EXTRAPOLATION = 4.0
_MAX_ITERATIONS = 2000


@dataclass(frozen=True)
class _Model:
    """A fitted model: `features` per cell and hour, hourly Gram matrices of the features and target (`products`),
    and hourly `weights` fitted on all preceding hours. The last entry in `hours` is the forecast hour.
    """

    features: DataFrame
    hours: list[int]
    cells: int
    products: np.ndarray
    weights: np.ndarray


def forecast_emissions(samples: DataFrame, grid: HexGrid = CITY_GRID) -> DataFrame:
    """Return each occupied cell's last hourly emission and its forecast for the hour starting at `forecast_start`."""
    model = _fit_model(samples, grid)
    prediction = sum(
        col(name) * weight for name, weight in zip(FEATURES, model.weights[-1].tolist())
    )
    return model.features.filter(col("hour_no") == model.hours[-1]).select(
        "q",
        "r",
        (col("hour_no") * float(SECONDS_PER_HOUR)).alias("forecast_start"),
        col("own_recent").alias("last_hour_emission"),
        prediction.alias("forecast_emission"),
    )


def backtest(samples: DataFrame, grid: HexGrid = CITY_GRID) -> DataFrame:
    """Return one row with the walk-forward RMSE of the model and a previous-hour baseline, skipping the first hour."""
    model = _fit_model(samples, grid)
    gram_matrices = model.products[1:-1]

    def compute_rmse(weights: np.ndarray) -> Column:
        residual_coeffs = np.column_stack([weights, -np.ones(len(weights))])
        sum_squared_errors = max(
            np.einsum("hi,hij,hj", residual_coeffs, gram_matrices, residual_coeffs), 0
        )
        return sqrt(
            try_divide(
                lit(float(sum_squared_errors)), lit(model.cells * len(gram_matrices))
            )
        )

    return samples.sparkSession.range(1, numPartitions=1).select(
        lit(model.cells).cast("bigint").alias("cell_count"),
        lit(len(gram_matrices)).alias("hour_count"),
        compute_rmse(model.weights[1:-1]).alias("forecast_rmse"),
        compute_rmse(_naive_forecast_weights(len(gram_matrices))).alias(
            "baseline_rmse"
        ),
    )


def _fit_model(samples: DataFrame, grid: HexGrid) -> _Model:
    features = materialize(_build_features(samples, grid))
    variables = (*FEATURES, "own")
    product_sums = expr(
        "array({})".format(
            ", ".join(f"sum({a} * {b})" for a in variables for b in variables)
        )
    )
    hourly_stats = sorted(
        features.groupBy("hour_no").agg(count("*"), product_sums).collect()
    )
    hours, cell_counts, gram_matrices = zip(
        *hourly_stats or [(0, 0, [0.0] * len(variables) ** 2)]
    )
    gram_matrices = np.reshape(
        gram_matrices, (len(hours), len(variables), len(variables))
    )
    return _Model(
        features,
        list(hours),
        cell_counts[-1],
        gram_matrices,
        _fit_weights(np.cumsum(gram_matrices, axis=0) - gram_matrices),
    )


def _build_features(samples: DataFrame, grid: HexGrid) -> DataFrame:
    """Build the target emission (`own`) and features per occupied cell and hour. Features use only earlier hours."""
    by_cell_hour = in_cells(
        samples.filter(all_not_null("timestep_time")), grid
    ).groupBy("q", "r", hour_no())
    history = materialize(
        by_cell_hour.agg(
            greatest(F.sum(emission()), lit(0.0)).alias("emission"),
            count("*").alias("samples"),
            F.max("timestep_time").alias("last_time"),
        )
    )
    hourly_totals = _build_hourly_totals(history)
    neighbourhood = posexplode(
        neighbour_cells(col("q"), col("r"), ((0, 0), *NEIGHBOUR_OFFSETS))
    ).alias("step", "cell")
    contributions = history.select("hour_no", "emission", neighbourhood).select(
        "cell.*", "hour_no", "emission", "step"
    )
    all_hours = hourly_totals.agg(collect_list("hour_no")).scalar()
    cell_hours = history.select("q", "r").distinct().withColumn("hour_no", all_hours)
    cell_hours = cell_hours.withColumn("hour_no", explode("hour_no"))
    series = (
        contributions.unionByName(cell_hours, allowMissingColumns=True)
        .groupBy("q", "r", "hour_no")
        .agg(
            F.sum(when(col("step") == 0, col("emission")).otherwise(0.0)).alias("own"),
            F.sum(
                when(
                    col("step") > 0, col("emission") / len(NEIGHBOUR_OFFSETS)
                ).otherwise(0.0)
            ).alias("around"),
            bool_or(~all_not_null("step")).alias("is_wanted"),
        )
        .filter("is_wanted")
        .join(hourly_totals, "hour_no")
        .withColumns(
            {name: col(name) * col("scale") for name in ("own", "around", "map")}
        )
    )

    def historical_mean(name: str, *partition_cols: Column) -> Column:
        history_window = (
            Window.partitionBy("q", "r", *partition_cols)
            .orderBy("hour_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return avg(name).over(history_window)

    emission_cols = ("own", "around", "map")
    cell_window = Window.partitionBy("q", "r").orderBy("hour_no")
    series = series.withColumns(
        {
            f"{name}_recent": lag(name, default=0.0).over(cell_window)
            for name in emission_cols
        }
    )
    series = series.withColumns(
        {
            f"{name}_mean": coalesce(historical_mean(name), lit(0.0))
            for name in emission_cols
        }
    )
    series = series.withColumns(
        {
            f"{name}_daily": historical_mean(name, pmod("hour_no", lit(24)))
            for name in emission_cols
        }
    )
    share = coalesce(try_divide("own_mean", "map_mean"), lit(0.0))
    series = series.withColumns(
        {
            f"share_of_{period}": share * col(f"map_{period}")
            for period in ("recent", "daily")
        }
    )
    series = series.withColumns(
        {
            f"early_{name}": when(~all_not_null("own_daily"), col(name))
            for name in _BASE_FEATURES
        }
    )
    return series.select("q", "r", "hour_no", "own", *FEATURES).fillna(0.0)


def _build_hourly_totals(history: DataFrame) -> DataFrame:
    """Return the total emission (`map`) and extrapolation factor (`scale`) for the observed and forecast hours."""
    totals = history.groupBy("hour_no").agg(
        F.sum("emission").alias("map"),
        F.sum("samples").alias("samples"),
        F.max("last_time").alias("last_time"),
    )
    totals, metrics = materialize_measured(totals, usual=avg("samples"))
    observed = totals.filter(
        col("samples") >= _MIN_OBSERVED_FRACTION * (metrics["usual"] or 0)
    )
    hour = col("hour_no")
    last_hour = observed.agg(F.max("hour_no")).first()[0] or 0
    elapsed = col("last_time") + 1.0 - hour * float(SECONDS_PER_HOUR)
    # Treat an hour as complete once it reaches the mean hourly sample count.
    scale_factor = least(
        SECONDS_PER_HOUR / elapsed,
        lit(metrics["usual"]) / col("samples"),
        lit(_MAX_EXTRAPOLATION),
    )
    scaled = observed.select(
        "hour_no",
        "map",
        greatest(when(hour == last_hour, scale_factor), lit(1.0)).alias("scale"),
    )
    forecast_hour = history.sparkSession.range(
        last_hour + 1, last_hour + 2, numPartitions=1
    ).select("id", lit(0.0), lit(0.0))
    return broadcast_if_small(scaled.unionAll(forecast_hour), metrics["rows"] + 1)


def _naive_forecast_weights(num_hours: int) -> np.ndarray:
    return np.tile([float(name == "own_recent") for name in FEATURES], (num_hours, 1))


def _fit_weights(gram_matrices: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by coordinate descent for a batch of (features, target) Gram matrices."""
    weights = _naive_forecast_weights(len(gram_matrices))
    for _ in range(_MAX_ITERATIONS):
        for index in range(len(FEATURES)):
            row = gram_matrices[:, index]
            diagonal = gram_matrices[:, index, index]
            negative_gradient = row[:, -1] - (row[:, :-1] * weights).sum(axis=1)
            step = np.divide(
                negative_gradient, diagonal, np.zeros_like(diagonal), where=diagonal > 0
            )
            weights[:, index] = np.maximum(weights[:, index] + step, 0)
    return weights
