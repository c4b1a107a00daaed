"""Cluster lanes into traffic profiles by flow, relative speed and density."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    least,
    lit,
    log1p,
    stddev_pop,
)

from roadplume.functions.readings import all_not_null
from roadplume.runtime import run_concurrently, materialize_measured

_MEAN_FEATURE_COLUMNS = {
    "mean_entered": "lane_entered",
    "mean_speedrelative": "lane_speedrelative",
    "mean_density": "lane_lanedensity",
}


def cluster_lanes(
    lane_stats: DataFrame, num_clusters: int = 5, num_runs: int = 4, seed: int = 0
) -> DataFrame:
    """Return each lane's feature means and cluster (`profile`) from the lowest-cost of `num_runs` k-means runs.

    Flow and density span orders of magnitude, so they are log-transformed. All three features are standardised.
    """
    valid_stats = lane_stats.filter(
        all_not_null("lane_id", *_MEAN_FEATURE_COLUMNS.values())
        & (least(*_MEAN_FEATURE_COLUMNS.values()) >= 0)
    )
    features = [log1p("mean_entered"), col("mean_speedrelative"), log1p("mean_density")]
    lanes, metrics = materialize_measured(
        valid_stats.groupBy("lane_id").agg(
            *(avg(source).alias(name) for name, source in _MEAN_FEATURE_COLUMNS.items())
        ),
        centres=array(*map(avg, features)),
        deviations=array(*map(stddev_pop, features)),
    )
    if not any(metrics["deviations"]):
        return lanes.withColumn("profile", lit(0))

    feature_stats = zip(features, metrics["centres"], metrics["deviations"])
    standardised = (
        (feature - mean) * (1 / stddev if stddev else 0.0)
        for feature, mean, stddev in feature_stats
    )
    features_df = lanes.withColumn("features", array_to_vector(array(*standardised)))
    kmeans = KMeans(k=num_clusters, maxIter=100, tol=0.005, predictionCol="profile")
    models = run_concurrently(
        *(
            partial(kmeans.fit, features_df, {kmeans.seed: seed + run})
            for run in range(num_runs)
        )
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def centres(clustered_lanes: DataFrame) -> DataFrame:
    """Return each profile's lane count and centroid, converted back to the original units."""
    return clustered_lanes.groupBy("profile").agg(
        count("*").alias("lane_count"),
        expm1(avg(log1p("mean_entered"))).alias("centre_entered"),
        avg("mean_speedrelative").alias("centre_speedrelative"),
        expm1(avg(log1p("mean_density"))).alias("centre_density"),
    )
