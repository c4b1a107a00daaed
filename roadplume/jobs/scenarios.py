"""Compare a simulation scenario, such as a road closure, with the base run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, try_divide, var_samp, when

from roadplume.functions.readings import emission, is_vehicle, all_not_null
from roadplume.schemas import SAMPLES
from roadplume.sources.delimited import load_csv_files
from roadplume.sources.lines import LoadResult, Paths

_RUNS = ("base", "scenario")


def compare_runs(base: DataFrame, scenario: DataFrame) -> DataFrame:
    """Compare vehicle counts and mean emission per vehicle by lane, with the mean difference and its standard error.

    Vehicles are unpaired across runs, so this uses Welch's standard error, which needs at least two vehicles per run.
    """
    base, scenario = (
        samples.filter(is_vehicle() & all_not_null("lane_id"))
        .groupBy(lit(run).alias("run"), "lane_id", "vehicle_id")
        .agg(F.sum(emission()).alias("load"))
        for run, samples in zip(_RUNS, (base, scenario))
    )

    def emission_for(run: str) -> Column:
        return when(col("run") == run, col("load"))

    return (
        base.unionByName(scenario)
        .groupBy("lane_id")
        .agg(
            *(count(emission_for(run)).alias(f"{run}_vehicles") for run in _RUNS),
            *(avg(emission_for(run)).alias(f"{run}_mean") for run in _RUNS),
            (avg(emission_for("scenario")) - avg(emission_for("base"))).alias(
                "mean_change"
            ),
            sqrt(
                sum(
                    try_divide(var_samp(emission_for(run)), count(emission_for(run)))
                    for run in _RUNS
                )
            ).alias("standard_error"),
        )
    )


def compare_with_files(
    base: DataFrame, scenario_files: Paths, output_dir: str
) -> LoadResult:
    """Load the scenario's CSV files into `output_dir`, and return the comparison and the rejected malformed lines."""
    scenario = load_csv_files(base.sparkSession, scenario_files, SAMPLES, output_dir)
    return LoadResult(
        compare_runs(base, scenario.rows.filter(~col("damaged"))), scenario.rejects
    )
