"""Place and hotspot jobs over the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import areas, geo, incidents, sketches
from roadrisk.sources.tables import accidents, read_table


def zip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.zip_table(read_table(spark, data_dir, "zip_lines"))


def geocode_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geocode_zip(accidents(spark, data_dir), zip_table(spark, data_dir))


def nearby_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.nearby_accidents(read_table(spark, data_dir, "risk_requests"), accidents(spark, data_dir))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.grid_cells(accidents(spark, data_dir))


def top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.top_hotspots(read_table(spark, data_dir, "risk_requests"), accidents(spark, data_dir))


def densest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.densest_rows(read_table(spark, data_dir, "risk_requests"), accidents(spark, data_dir))


def cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.cell_density(accidents(spark, data_dir))


def sample_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.sample_per_cell(accidents(spark, data_dir))


def cell_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.cell_representatives(accidents(spark, data_dir))


def rank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.rank_cells(accidents(spark, data_dir))


def approx_distinct_sites_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_sites_by_state(accidents(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_measure_quantiles(accidents(spark, data_dir))


def merge_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident that each accident id belongs to, with ids of one place and time taken as one incident."""
    return incidents.merge_duplicate_reports(accidents(spark, data_dir))


def adaptive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells of at most 100 accidents, small in cities and large in the country."""
    return areas.adaptive_cells(accidents(spark, data_dir))


def significant_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells in whose surroundings accidents cluster more than chance explains."""
    return areas.significant_hotspots(accidents(spark, data_dir))
