"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrame operations.

Concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) run from two deterministic initial estimates. Each step
is one pass over the vectors: moments are pre-aggregated into narrow distance bins before the shuffle, and each group's
nearest bins give its next estimate. A task therefore handles only a few hundred rows per group, whatever its size.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    lit,
    log1p,
    posexplode,
    row_number,
    transform,
    zip_with,
)

from roadplume.functions.arrays import bind, array_sum
from roadplume.llm.corpus import materialize_with_metrics
from roadplume.runtime import broadcast_if_small

_BINS_PER_LOG_UNIT = 32
_MAX_ITERATIONS = 20
_LOG_DETERMINANT_TOLERANCE = 0.02
_NORMAL_INTERQUARTILE_RANGE = 1.349
_REWEIGHTING_LEVEL = 0.975

# In-place Gauss-Jordan elimination. The matrix is positive definite, so the diagonal entries can be used as pivots.
_INVERT_MATRIX_SQL = """
    aggregate(sequence(0, size(scatter) - 1), named_struct('precision', scatter, 'log_determinant', 0d),
        (m, k) -> named_struct(
            'precision', transform(m.precision, (cells, i) -> transform(cells, (cell, j) -> CASE
                WHEN i = k AND j = k THEN 1 / cell
                WHEN i = k THEN cell / m.precision[k][k]
                WHEN j = k THEN -cell / m.precision[k][k]
                ELSE cell - cells[k] * m.precision[k][j] / m.precision[k][k] END)),
            'log_determinant', m.log_determinant + ln(m.precision[k][k])))"""


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 500.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance() -> Column:
    """Compute the squared Mahalanobis distance of `vector` from the `centre` and `precision` columns."""

    def dot(left: Column, right: Column) -> Column:
        return array_sum(zip_with(left, right, lambda a, b: a * b))

    deviation = zip_with("vector", "centre", lambda value, centre: value - centre)
    return bind(
        deviation,
        lambda delta: dot(delta, transform("precision", lambda row: dot(row, delta))),
    )


def fit_robust_covariance(
    vectors: DataFrame, resolutions: Sequence[float], support_fraction: float = 0.6
) -> DataFrame:
    """Estimate the reweighted MCD `centre` and `precision` of `vector` for each `group`.

    The raw fit uses the most concentrated `support_fraction` of each group; vectors tied at the support boundary get
    equal fractional weights. The squared `resolutions` are added to the variances, so the matrix stays invertible even
    if a feature is constant in most of a group.
    """
    n_features = len(resolutions)
    moments = _build_moment_terms(n_features)
    moment_sums = [expr(f"sum({term}) AS {name}") for name, term in moments.items()]
    moment_estimate = _estimate_from_moments(resolutions)

    def materialize_models(estimates: DataFrame) -> tuple[DataFrame, float]:
        inverted = estimates.withColumn("inverted", expr(_INVERT_MATRIX_SQL))
        models = inverted.select("group", "start", "centre", "previous", "inverted.*")
        models, metrics = materialize_with_metrics(
            models, gain=F.max(col("previous") - col("log_determinant"))
        )
        return (
            broadcast_if_small(models, metrics["rows"] * n_features),
            metrics["gain"] or 0.0,
        )

    quartiles = [
        expr(f"percentile_approx(vector[{i}], array(0.25, 0.5, 0.75), 200)")
        for i in range(n_features)
    ]
    group_stats = vectors.groupBy("group").agg(
        array(*quartiles).alias("quartiles"), *moment_sums
    )
    initial_estimates = posexplode(
        array(moment_estimate, _estimate_from_quartiles(resolutions))
    ).alias("start", "estimate")
    initial_log_det = lit(math.inf).alias("previous")
    models, improvement = materialize_models(
        group_stats.select("group", initial_estimates).select(
            "group", "start", initial_log_det, "estimate.*"
        )
    )

    # Consistency correction: trimming shrinks the covariance of a normal sample by this known factor.
    shrinkage = (
        chi_square_cdf(
            chi_square_quantile(support_fraction, n_features), n_features + 2
        )
        / support_fraction
    )
    model_keys = ["group", "start", "log_determinant"]
    model_window = Window.partitionBy(*model_keys)
    cumulative_window = Window.partitionBy(*model_keys).orderBy("shell")
    remaining_support = support_fraction * F.sum("n").over(model_window) - (
        F.sum("n").over(cumulative_window) - col("n")
    )
    distance_bin = floor(
        log1p(squared_mahalanobis_distance()) * _BINS_PER_LOG_UNIT
    ).alias("shell")
    weighted_sums = [
        expr(f"sum({name} * least(room / n, 1d)) AS {name}") for name in moments
    ]
    corrected_estimate = _estimate_from_moments(resolutions, 1 / shrinkage).alias(
        "estimate"
    )
    for _ in range(_MAX_ITERATIONS):
        if improvement < _LOG_DETERMINANT_TOLERANCE:
            break
        bin_moments = (
            vectors.join(models, "group")
            .groupBy(*model_keys, distance_bin)
            .agg(*moment_sums)
        )
        support_moments = (
            bin_moments.withColumn("room", remaining_support)
            .filter(col("room") > 0)
            .groupBy(*model_keys)
            .agg(*weighted_sums)
        )
        estimates = support_moments.select(
            "group",
            "start",
            col("log_determinant").alias("previous"),
            corrected_estimate,
        )
        models, improvement = materialize_models(estimates.select("*", "estimate.*"))

    rank = row_number().over(
        Window.partitionBy("group").orderBy("log_determinant", "start")
    )
    best_models = models.withColumn("place", rank).filter(col("place") == 1)
    inliers = vectors.join(best_models, "group").filter(
        squared_mahalanobis_distance()
        <= chi_square_quantile(_REWEIGHTING_LEVEL, n_features)
    )
    reweighted = (
        inliers.groupBy("group", "start")
        .agg(*moment_sums)
        .withColumn("estimate", moment_estimate)
    )
    models, _ = materialize_models(
        reweighted.select("group", "start", initial_log_det, "estimate.*")
    )
    return models.select("group", "centre", "precision")


def _build_moment_terms(n_features: int) -> dict[str, str]:
    """Return the SQL expressions to sum for a mean and covariance, keyed by column name."""
    pairs = combinations_with_replacement(range(n_features), 2)
    first_moments = {f"sum_{i}": f"vector[{i}]" for i in range(n_features)}
    return {
        "n": "1d",
        **first_moments,
        **{f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in pairs},
    }


def _estimate_from_moments(resolutions: Sequence[float], scale: float = 1.0) -> Column:
    def covariance_sql(i: int, j: int) -> str:
        return f"{scale!r}d * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"

    return _centre_and_scatter(resolutions, "sum_{} / n".format, covariance_sql)


def _estimate_from_quartiles(resolutions: Sequence[float]) -> Column:
    def covariance_sql(i: int, j: int) -> str:
        return (
            f"pow((quartiles[{i}][2] - quartiles[{i}][0]) / {_NORMAL_INTERQUARTILE_RANGE}d, 2)"
            if i == j
            else "0d"
        )

    return _centre_and_scatter(resolutions, "quartiles[{}][1]".format, covariance_sql)


def _centre_and_scatter(
    resolutions: Sequence[float], centre_sql, covariance_sql
) -> Column:
    axes = range(len(resolutions))
    matrix = [
        [
            covariance_sql(i, j) + (f" + {resolutions[i] ** 2!r}d" if i == j else "")
            for j in axes
        ]
        for i in axes
    ]
    scatter = ", ".join(f"array({', '.join(row)})" for row in matrix)
    return expr(
        f"named_struct('centre', array({', '.join(map(centre_sql, axes))}), 'scatter', array({scatter}))"
    )
