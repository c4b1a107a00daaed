"""Classify vehicles by type using their driving behaviour, noise and emissions."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log10,
    min_by,
    struct,
    try_divide,
    when,
)

from roadplume.functions.readings import POLLUTANT_COLUMNS, is_vehicle, all_not_null
from roadplume.runtime import materialize_measured

# Vehicles whose ID is divisible by this value are held out for testing.
TEST_SPLIT_MODULUS = 5
# Sentinel for features that cannot be computed; tree splits can separate it from real values.
_MISSING_VALUE = -1e6


def _build_features() -> Column:
    """Build the array of per-vehicle aggregate features. Negative readings, except electricity, are invalid."""

    def valid_reading(name: str) -> Column:
        return when(col(name) >= 0, col(name))

    speed = valid_reading("vehicle_speed")
    fuel = valid_reading("vehicle_fuel")
    noise = valid_reading("vehicle_noise")
    features = [
        *(
            avg(reading)
            for reading in (
                speed,
                fuel,
                noise,
                valid_reading("vehicle_waiting"),
                F.abs("vehicle_electricity"),
            )
        ),
        *(
            try_divide(avg(valid_reading(name)), avg(fuel))
            for name in POLLUTANT_COLUMNS
        ),
        try_divide(avg(fuel), avg(speed)),
        # Rolling noise grows with the logarithm of speed; subtract it to isolate vehicle-specific noise.
        avg(noise - log10(speed + 1) * 10),
        F.max(speed),
        F.min(when(fuel > 0, fuel)),
    ]
    return array(
        *(coalesce(feature.cast("double"), lit(_MISSING_VALUE)) for feature in features)
    )


def classify_vehicles(
    samples: DataFrame, num_trees: int = 24, max_depth: int = 7, seed: int = 0
) -> DataFrame:
    """Fit a random forest on the 'train' split and return each vehicle's `known_type`, `split` and `predicted_type`."""
    split = when(~all_not_null("known_type"), "unlabelled").when(
        col("vehicle_id") % TEST_SPLIT_MODULUS == 0, "test"
    )
    is_train = col("split") == "train"
    train_label = when(is_train, col("known_type"))
    vehicles, metrics = materialize_measured(
        samples.filter(is_vehicle())
        .groupBy("vehicle_id")
        .agg(
            F.min("vehicle_type").alias("known_type"), _build_features().alias("values")
        )
        .withColumn("split", split.otherwise("train")),
        first_type=F.min(train_label),
        last_type=F.max(train_label),
    )
    output_cols = ("vehicle_id", "known_type", "split")
    if metrics["first_type"] == metrics["last_type"]:
        return vehicles.select(
            *output_cols,
            lit(metrics["first_type"]).cast("string").alias("predicted_type")
        )

    vehicles = vehicles.withColumn("features", array_to_vector("values"))
    train_df = vehicles.filter(is_train)
    # "keep" adds an extra class. A binary forest retains its SparkSession and cannot be serialized to executors.
    label_indexer = StringIndexer(
        inputCol="known_type", outputCol="label", handleInvalid="keep"
    ).fit(train_df)
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(label_indexer.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=label_indexer.labels
    )
    return label_decoder.transform(model.transform(vehicles)).select(
        *output_cols, "predicted_type"
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of always predicting the majority training class."""
    is_test = col("split") == "test"
    counts_by_type = (
        predictions.filter(all_not_null("known_type"))
        .groupBy("known_type")
        .agg(
            count_if(~is_test).alias("trained"),
            count_if(is_test).alias("tested"),
            count_if(is_test & (col("predicted_type") == col("known_type"))).alias(
                "correct"
            ),
        )
    )
    baseline_correct = min_by("tested", struct(-col("trained"), "known_type"))
    return counts_by_type.agg(
        coalesce(F.sum("tested"), lit(0)).alias("test_vehicles"),
        try_divide(F.sum("correct"), F.sum("tested")).alias("accuracy"),
        try_divide(baseline_correct, F.sum("tested")).alias("baseline_accuracy"),
    )
