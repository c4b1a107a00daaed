"""Emission factors by vehicle class and outlier detection within each class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, grouping, least, try_divide, when

from roadplume.functions.readings import is_vehicle, all_not_null
from roadplume.operators.ranking import group_medians
from roadplume.runtime import materialize_lookup_table, materialize

_FACTORS = ("co2", "nox", "fuel")


def compute_emission_factors(samples: DataFrame, band_width: int = 5) -> DataFrame:
    """Compute CO2, NOx and fuel in grams per kilometre by class and speed band, by class, and for the whole fleet."""
    reading_cols = ["vehicle_speed", *(f"vehicle_{name}" for name in _FACTORS)]
    distance_m = F.sum("vehicle_speed")
    agg_level = when(grouping("speed_band") == 0, "band").when(
        grouping("vehicle_eclass") == 0, "class"
    )
    totals = (
        samples.filter(all_not_null(*reading_cols) & (least(*reading_cols) >= 0))
        .withColumn(
            "speed_band",
            floor(col("vehicle_speed").cast("double") / band_width) * band_width,
        )
        .rollup("vehicle_eclass", "speed_band")
        .agg(
            count("*").alias("sample_count"),
            (distance_m / 1000).alias("distance_km"),
            *(
                try_divide(F.sum(f"vehicle_{name}"), distance_m).alias(f"{name}_g_km")
                for name in _FACTORS
            ),
            agg_level.otherwise("fleet").alias("detail"),
        )
    )
    return totals.select("detail", *totals.columns[:-1])


def flag_high_emitters(
    samples: DataFrame, min_samples: int = 10, mad_threshold: float = 5.0
) -> DataFrame:
    """Flag vehicles whose NOx-to-fuel ratio is over `mad_threshold` median absolute deviations above the class median."""
    is_valid = (
        is_vehicle()
        & all_not_null("vehicle_eclass")
        & (col("vehicle_fuel") > 0)
        & (col("vehicle_nox") >= 0)
    )
    ratio = col("nox_per_fuel")
    median = col("class_median")
    mad = col("class_spread")
    vehicles = materialize(
        samples.filter(is_valid)
        .groupBy("vehicle_id", "vehicle_eclass")
        .agg(
            (F.sum("vehicle_nox") / F.sum("vehicle_fuel")).alias("nox_per_fuel"),
            count("*").alias("samples"),
        )
        .filter(col("samples") >= min_samples)
    )
    class_medians = materialize_lookup_table(
        group_medians(vehicles, "vehicle_eclass", ratio, "class_median")
    )
    with_medians = vehicles.join(class_medians, "vehicle_eclass")
    class_mads = materialize_lookup_table(
        group_medians(
            with_medians, "vehicle_eclass", F.abs(ratio - median), "class_spread"
        )
    )
    is_high_emitter = ((mad > 0) & (ratio > median + mad * mad_threshold)).alias(
        "is_high_emitter"
    )
    with_class_stats = with_medians.join(class_mads, "vehicle_eclass")
    return with_class_stats.select(
        "vehicle_id", "vehicle_eclass", ratio, median, mad, is_high_emitter
    )
