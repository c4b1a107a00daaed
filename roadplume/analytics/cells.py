"""Maps of traffic, emissions and noise on the hexagonal grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    least,
    lit,
    log10,
    min_by,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from roadplume.analytics.samples import IDENTITY_COLUMNS
from roadplume.functions import readings
from roadplume.functions.frame import CITY_FRAME, Frame
from roadplume.functions.hexgrid import (
    CITY_GRID,
    NEIGHBOUR_OFFSETS,
    HexGrid,
    cell_id,
    neighbour_cells,
)
from roadplume.functions.readings import has_position, position, all_not_null
from roadplume.operators.components import with_component
from roadplume.operators.copies import sample_per_group
from roadplume.runtime import materialize_measured

# Critical z-value for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def with_cell(samples: DataFrame, grid: HexGrid = CITY_GRID) -> DataFrame:
    """Add each sample's cell coordinates `q` and `r`; both are null if the position is missing."""
    return samples.select("*", *grid.cell(*position()))


def in_cells(samples: DataFrame, grid: HexGrid = CITY_GRID) -> DataFrame:
    """Filter to samples with a position and add their cell coordinates."""
    return with_cell(samples.filter(has_position()), grid)


def assign_grid_cells(
    samples: DataFrame, edge_lengths: Sequence[int], frame: Frame = CITY_FRAME
) -> DataFrame:
    """Explode each sample with a position into one row per cell size, adding `edge_m` and its cell on that grid."""
    cells = (
        struct(lit(edge_m).alias("edge_m"), *HexGrid(edge_m, frame).cell(*position()))
        for edge_m in edge_lengths
    )
    return samples.filter(has_position()).select("*", inline(array(*cells)))


def with_cell_attributes(cells: DataFrame, grid: HexGrid = CITY_GRID) -> DataFrame:
    """Add the cell ID `ix` and ground area `grid_area` (square kilometres) for each cell `q`, `r`."""
    return cells.withColumns(
        {"ix": cell_id(col("q"), col("r")), "grid_area": grid.ground_area_km2(col("r"))}
    )


def build_emission_heatmap(
    samples: DataFrame,
    edge_lengths: Sequence[int] = (76, 201, 532),
    frame: Frame = CITY_FRAME,
) -> DataFrame:
    """Aggregate sample counts, vehicle counts and pollutant totals per cell, for several cell sizes in one pass."""
    grouped = assign_grid_cells(samples, edge_lengths, frame).groupBy(
        "edge_m", "q", "r"
    )
    return grouped.agg(
        *readings.traffic_count_aggregates(), *readings.pollutant_aggregates()
    )


def build_noise_map(samples: DataFrame, grid: HexGrid = CITY_GRID) -> DataFrame:
    """Compute the maximum noise level and equivalent continuous sound level (Leq) per cell and hour."""
    energy = F.sum(F.pow(10.0, col("vehicle_noise").cast("double") / 10))
    return (
        in_cells(samples.filter(all_not_null("timestep_time", "vehicle_noise")), grid)
        .groupBy("q", "r", readings.hour_no())
        .agg(
            F.count("*").alias("sample_count"),
            F.max("vehicle_noise").alias("max_db"),
            (log10(energy / readings.SECONDS_PER_HOUR) * 10).alias("level_db"),
        )
    )


def _aggregate_cell_emissions(
    samples: DataFrame, grid: HexGrid
) -> tuple[DataFrame, dict]:
    """Return `total_emission` per occupied cell, plus the count, mean and standard deviation of those totals."""
    totals = (
        in_cells(samples, grid)
        .groupBy("q", "r")
        .agg(F.sum(readings.emission()).alias("total_emission"))
    )
    return materialize_measured(
        totals, mean=avg("total_emission"), deviation=stddev_pop("total_emission")
    )


def compute_getis_ord_scores(
    samples: DataFrame, grid: HexGrid = CITY_GRID
) -> DataFrame:
    """Compute the Getis-Ord Gi* score of each occupied cell's neighbourhood relative to all occupied cells."""
    totals, global_stats = _aggregate_cell_emissions(samples, grid)
    count, mean, stddev = (
        lit(global_stats[name]).cast("double") for name in ("rows", "mean", "deviation")
    )
    weight = col("neighbourhood_cells")
    standard_error = stddev * sqrt(try_divide(weight * (count - weight), count - 1))
    neighbourhood = neighbour_cells(col("q"), col("r"), ((0, 0), *NEIGHBOUR_OFFSETS))
    return (
        totals.select("total_emission", posexplode(neighbourhood).alias("step", "cell"))
        .groupBy("cell.q", "cell.r")
        .agg(
            F.max(when(col("step") == 0, col("total_emission"))).alias(
                "total_emission"
            ),
            F.count("*").cast("int").alias("neighbourhood_cells"),
            F.sum("total_emission").alias("around"),
        )
        .filter(all_not_null("total_emission"))
        .withColumn(
            "z_score", try_divide(col("around") - mean * weight, standard_error)
        )
        .withColumn("is_hot", coalesce(col("z_score") > SIGNIFICANT_Z, lit(False)))
        .drop("around")
    )


def find_polluted_regions(samples: DataFrame, grid: HexGrid = CITY_GRID) -> DataFrame:
    """Find connected components of cells with above-average emissions, each labelled by its lowest-ID cell."""
    totals, global_stats = _aggregate_cell_emissions(samples, grid)
    cell_id_expr = cell_id(col("q"), col("r"))
    polluted_cells = totals.filter(
        col("total_emission") > lit(global_stats["mean"])
    ).withColumn("a", cell_id_expr)
    neighbours = polluted_cells.select(
        "a", inline(neighbour_cells(col("q"), col("r"), NEIGHBOUR_OFFSETS[:3]))
    )
    edges = neighbours.join(polluted_cells, ["q", "r"], "left_semi").withColumn(
        "b", cell_id_expr
    )
    return (
        with_component(polluted_cells, "a", edges)
        .groupBy("component")
        .agg(
            min_by("q", "a").alias("region_q"),
            min_by("r", "a").alias("region_r"),
            F.count("*").alias("cell_count"),
            F.sum("total_emission").alias("total_emission"),
            F.max("total_emission").alias("peak_emission"),
        )
        .drop("component")
    )


def downsample_by_cell(
    samples: DataFrame, max_per_cell: int = 20, seed: int = 0, grid: HexGrid = CITY_GRID
) -> DataFrame:
    """Return a reproducible stratified random sample of up to `max_per_cell` rows per cell, with sampling weights."""
    cell_samples = in_cells(samples.select(*IDENTITY_COLUMNS), grid)
    sample_counts = cell_samples.groupBy("q", "r").agg(F.count("*").alias("cell_rows"))
    weight = (col("cell_rows") / least("cell_rows", lit(max_per_cell))).alias("weight")
    downsampled = sample_per_group(cell_samples, ["q", "r"], max_per_cell, seed)
    return downsampled.join(sample_counts, ["q", "r"]).select(
        "q", "r", "cell_rows", weight, *IDENTITY_COLUMNS
    )
