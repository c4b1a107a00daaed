"""Queries on the hexagonal grid."""

from pyspark.sql import DataFrame, SparkSession

from roadplume.analytics import cell_sketches, cells
from roadplume.analytics.samples import IDENTITY_COLUMNS
from roadplume.runtime import scratch_path
from roadplume.sources.tables import Tables


def sample_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample with its grid cell."""
    return cells.with_cell_attributes(
        cells.with_cell(Tables(spark, data_dir).samples().select(*IDENTITY_COLUMNS))
    )


def occupied_cell_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and ground area of each cell that contains at least one sample."""
    return cells.with_cell_attributes(
        cells.in_cells(Tables(spark, data_dir).samples()).select("q", "r").distinct()
    )


def emission_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and pollutant totals per cell at three grid resolutions."""
    return cells.build_emission_heatmap(Tables(spark, data_dir).samples())


def noise_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly noise level of each cell."""
    return cells.build_noise_map(Tables(spark, data_dir).samples())


def significant_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's Getis-Ord Gi* z-score and flag significant emission hotspots."""
    return cells.compute_getis_ord_scores(Tables(spark, data_dir).samples())


def polluted_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of cells with above-average emissions."""
    return cells.find_polluted_regions(Tables(spark, data_dir).samples())


def thin_samples_for_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to at most 20 samples per cell for plotting, using weighted random sampling."""
    return cells.downsample_by_cell(Tables(spark, data_dir).samples())


def approx_cell_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per cell, per hour and overall from persisted sketches."""
    sketch_path = scratch_path(spark, "sketches")
    cell_sketches.write_sketches(Tables(spark, data_dir).samples(), sketch_path)
    return cell_sketches.estimate_vehicles(
        cell_sketches.read_sketches(spark, sketch_path)
    )
