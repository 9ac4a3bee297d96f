"""Labelled site-hours: accident hours as positives, quiet hours at the same site and day as negatives.

Joins follow the data's grain: accidents meet weather on (station, hour) for
positives and on (station, day) for negatives, after the sites have been
reduced to one row per site-day.  Random choices use a seeded hash of the
row's own values, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.geo import accident_number
from roadrisk.functions.time import first_datetime, hour_floor
from roadrisk.operators.weather import busy_hour_weather, quiet_hour_weather
from roadrisk.schema import FLAGS, WEATHER_COLUMNS

MEASURES = ["temperature", "dew_point", "humidity", "wind", "wind_speed", "wind_gust", "pressure",
            "precip_rate", "condition"]
ACCIDENT_PART = ["id", "source", "severity", "start_time", "end_time", "start_lat", "start_lng", "end_lat",
                 "end_lng", "distance_mi", "description", "street", "city", "county", "state", "zipcode",
                 "country", "timezone"]
COORDINATES = ["start_lat", "start_lng", "end_lat", "end_lng"]
# Column layout of a labelled site-hour.
EXAMPLE_COLUMNS = ["airport_code", "req_day", "time", *MEASURES, "start_hour2", *FLAGS, *ACCIDENT_PART,
                   "month_y", "label"]


def _nulls_last(*cols: str) -> Column:
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def first_observation_per_hour(weather: DataFrame) -> DataFrame:
    """One observation per station-hour: smallest time, then temperature, humidity, condition."""
    w = weather.withColumn("hour", hour_floor("obs_time")).where(F.col("hour").isNotNull())
    order = F.struct(F.col("obs_time"), _nulls_last("temperature", "humidity", "condition"))
    pick = F.min_by(F.struct("req_day", "obs_time", *MEASURES), order).alias("o")
    return (w.groupBy("airport_code", "hour").agg(pick)
            .select("airport_code", "hour", *[F.col(f"o.{c}").alias(c) for c in ["req_day", "obs_time", *MEASURES]]))


def dated_accidents(acc: DataFrame) -> DataFrame:
    """Accidents with a station, coordinates and a valid start, with the start hour."""
    return (acc.where(F.col("airport_code").isNotNull() & F.col("start_lat").isNotNull()
                      & F.col("start_lng").isNotNull())
            .withColumn("start_hour", hour_floor(first_datetime("start_time")))
            .where(F.col("start_hour").isNotNull()))


def positive_examples(acc: DataFrame, weather: DataFrame) -> DataFrame:
    """Each accident with its station's first observation in the accident's hour, label 1.

    Accidents without an observation that hour give no row; repeated rows and
    several accidents in one site-hour stay separate rows.
    """
    first = first_observation_per_hour(weather).withColumnRenamed("hour", "start_hour")
    return (dated_accidents(acc).join(first, ["airport_code", "start_hour"])
            .select("id", "airport_code", "start_lat", "start_lng", "start_hour", "req_day", "obs_time",
                    *MEASURES, *FLAGS, F.lit(1).alias("label")))


def sample_quiet_hours(quiet: DataFrame, n: int = 2, seed: int = 233) -> DataFrame:
    """Up to n seeded-random observations per station-day (both may share an hour).

    ``row_number`` with a limit runs as a partial top-n before the shuffle.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in WEATHER_COLUMNS])
    w = Window.partitionBy("airport_code", F.to_date("obs_time")).orderBy(key, *WEATHER_COLUMNS)
    return quiet.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def weather_pool(weather: DataFrame, acc: DataFrame, n: int = 2, seed: int = 233) -> DataFrame:
    """Observations of accident hours plus a sample of quiet hours, distinct."""
    return (busy_hour_weather(weather, acc)
            .unionByName(sample_quiet_hours(quiet_hour_weather(weather, acc), n, seed))
            .distinct())


def negative_examples(acc: DataFrame, pool: DataFrame, exclude_positive: bool = True) -> DataFrame:
    """Other pooled hours of the same station and day at each accident site, label 0.

    One row per site-hour, with the first pooled observation of that hour.
    Flags and coordinates come from the site's first accident of the day by
    id number; the other accident columns are NULL.  With
    ``exclude_positive`` (default) hours that had an accident at the site are
    not emitted as negatives.
    """
    dated = dated_accidents(acc).withColumn("date", F.to_date("start_hour"))
    donor = F.min_by(F.struct(*FLAGS, "end_lat", "end_lng"),
                     F.struct(accident_number("id"), F.col("id"))).alias("d")
    site_days = (dated.groupBy("start_lat", "start_lng", "date", "airport_code").agg(donor)
                 .select("start_lat", "start_lng", "date", "airport_code", "d.*"))
    first = first_observation_per_hour(pool).withColumn("date", F.to_date("hour"))
    hours = site_days.join(first, ["airport_code", "date"])
    w = Window.partitionBy("start_lat", "start_lng", "hour").orderBy("obs_time", "airport_code")
    hours = hours.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    if exclude_positive:
        busy = dated.select("start_lat", "start_lng", F.col("start_hour").alias("hour")).distinct()
        hours = hours.join(busy, ["start_lat", "start_lng", "hour"], "left_anti")
    return hours


def _time_text(ts: str) -> Column:
    return F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss")


def labelled_examples(acc: DataFrame, weather: DataFrame, n_quiet: int = 2, seed: int = 233,
                      exclude_positive: bool = True) -> DataFrame:
    """Positives and negatives in one table with the labelled site-hour layout (``EXAMPLE_COLUMNS``)."""
    first = first_observation_per_hour(weather).withColumnRenamed("hour", "start_hour")
    pos = dated_accidents(acc).join(first, ["airport_code", "start_hour"]).select(
        "airport_code", "req_day", _time_text("obs_time").alias("time"), *MEASURES,
        _time_text("start_hour").alias("start_hour2"), *FLAGS, *ACCIDENT_PART,
        F.month("start_hour").alias("month_y"), F.lit(1).alias("label"))
    pool = weather_pool(weather, acc, n_quiet, seed)
    neg = negative_examples(acc, pool, exclude_positive)
    types = dict(acc.dtypes)
    neg = neg.select(
        "airport_code", "req_day", _time_text("obs_time").alias("time"), *MEASURES,
        _time_text("hour").alias("start_hour2"), *FLAGS,
        *[F.col(c) if c in COORDINATES else F.lit(None).cast(types[c]).alias(c) for c in ACCIDENT_PART],
        F.month("hour").alias("month_y"), F.lit(0).alias("label"))
    return pos.unionByName(neg).select(*EXAMPLE_COLUMNS)
