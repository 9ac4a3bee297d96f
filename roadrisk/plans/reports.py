"""Report jobs over the ``accident_raw`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import reports as R
from roadrisk.operators import disruption, surges
from roadrisk.sources.tables import accidents, read_table


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_year(accidents(spark, data_dir))


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_month(accidents(spark, data_dir))


def count_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_year_month(accidents(spark, data_dir))


def count_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_weekday(accidents(spark, data_dir))


def count_by_year_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_year_weekday(accidents(spark, data_dir))


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_hour(accidents(spark, data_dir))


def count_by_year_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_year_hour(accidents(spark, data_dir))


def time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.time_profile(accidents(spark, data_dir))


def count_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_severity(accidents(spark, data_dir))


def count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_state(accidents(spark, data_dir))


def count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_city(accidents(spark, data_dir))


def count_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_county(accidents(spark, data_dir))


def count_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_condition(accidents(spark, data_dir))


def count_by_daylight(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_by_daylight(accidents(spark, data_dir))


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_conditions(accidents(spark, data_dir))


def severity_in_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.severity_in_top_states(accidents(spark, data_dir))


def severity_in_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.severity_in_top_cities(accidents(spark, data_dir))


def latitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latitude_histogram(accidents(spark, data_dir))


def longitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.longitude_histogram(accidents(spark, data_dir))


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.temperature_histogram(accidents(spark, data_dir))


def wind_chill_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.wind_chill_histogram(accidents(spark, data_dir))


def humidity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.humidity_histogram(accidents(spark, data_dir))


def pressure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pressure_histogram(accidents(spark, data_dir))


def visibility_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.visibility_histogram(accidents(spark, data_dir))


def wind_speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.wind_speed_histogram(accidents(spark, data_dir))


def precipitation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.precipitation_histogram(accidents(spark, data_dir))


def road_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.road_feature_counts(accidents(spark, data_dir))


def road_feature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.road_feature_totals(accidents(spark, data_dir))


def year_comparison(spark: SparkSession, data_dir: str, part: str = "month") -> DataFrame:
    return R.year_comparison(accidents(spark, data_dir), part)


def report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_series(accidents(spark, data_dir))


def state_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.state_markers(read_table(spark, data_dir, "state_centroids"),
                           read_table(spark, data_dir, "state_codes"),
                           accidents(spark, data_dir))


def accident_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three accidents or more at one weather station, each at most half an hour after another."""
    return surges.accident_waves(accidents(spark, data_dir))


def unusual_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a county had far more accidents than in the year before."""
    return surges.unusual_weeks(accidents(spark, data_dir))


def traffic_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long accidents disturb traffic in each county, and how many do so at once."""
    return disruption.traffic_disruption(accidents(spark, data_dir))
