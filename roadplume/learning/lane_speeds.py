"""Predict each lane's relative speed in the latest interval from its vehicle count and its history."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, floor, greatest, lit, log1p

from roadplume.functions.readings import all_not_null
from roadplume.runtime import materialize_measured

# Bin width for log-transformed traffic volume. Binning limits the regression input to a few hundred rows.
_VOLUME_STEP = 0.05
# Pseudo-count of zero-residual intervals used to shrink each lane's offset towards zero.
_PRIOR_INTERVALS = 0.5


def _split_latest_interval(lane_stats: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
    intervals, metrics = materialize_measured(
        lane_stats.filter(
            all_not_null(
                "lane_id", "interval_begin", "lane_entered", "lane_speedrelative"
            )
        )
        .groupBy("lane_id", "interval_begin")
        .agg(
            avg("lane_entered").alias("entered"),
            avg("lane_speedrelative").alias("actual_speed"),
        ),
        oldest=F.min("interval_begin"),
        newest=F.max("interval_begin"),
    )
    is_latest = col("interval_begin") == lit(metrics["newest"]).cast("float")
    return (
        intervals.filter(~is_latest),
        intervals.filter(is_latest),
        metrics["oldest"] != metrics["newest"],
    )


def _predict(history: DataFrame, latest: DataFrame, has_history: bool) -> DataFrame:
    if not has_history:
        return latest.withColumn("predicted_speed", lit(None).cast("double"))

    log_volume = log1p(greatest("entered", lit(0.0)))
    bins = history.groupBy(floor(log_volume / _VOLUME_STEP)).agg(
        avg(log_volume).alias("volume"),
        avg("actual_speed").alias("label"),
        count("*").alias("weight"),
    )
    regressor = IsotonicRegression(
        featuresCol="volume",
        weightCol="weight",
        predictionCol="typical",
        isotonic=False,
    )
    model = regressor.fit(bins)
    scored_history, scored_latest = (
        model.transform(df.withColumn("volume", log_volume)) for df in (history, latest)
    )
    offset = F.sum(col("actual_speed") - col("typical")) / (
        count("*") + _PRIOR_INTERVALS
    )
    offsets = scored_history.groupBy("lane_id").agg(offset.alias("offset"))
    predicted = (col("typical") + coalesce("offset", lit(0.0))).alias("predicted_speed")
    return scored_latest.join(offsets, "lane_id", "left").select(
        *latest.columns, predicted
    )


def predict_latest_interval(lane_stats: DataFrame) -> DataFrame:
    """Return actual and predicted speed per lane in the latest interval. Predictions are null if it is the only one.

    The model is a single non-increasing speed-volume curve shared by all lanes, plus a per-lane offset. Only the
    lane ID and volume from the latest interval are used for prediction.
    """
    return _predict(*_split_latest_interval(lane_stats))


def evaluate_holdout_error(lane_stats: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of `predict_latest_interval` and of a historical-mean baseline."""
    history, latest, has_history = _split_latest_interval(lane_stats)
    baseline_speed = lit(history.agg(avg("actual_speed")).first()[0]).cast("double")
    return _predict(history, latest, has_history).agg(
        count("*").alias("lane_count"),
        avg(F.abs(col("actual_speed") - col("predicted_speed"))).alias("mean_error"),
        avg(F.abs(col("actual_speed") - baseline_speed)).alias("baseline_error"),
    )
