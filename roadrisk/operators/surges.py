"""Accidents in quick succession around a station, and weeks far above a county's usual number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.time import first_datetime, local_seconds


def accident_waves(acc: DataFrame, gap_minutes: int = 30, min_accidents: int = 3) -> DataFrame:
    """Chains of accidents at one station in which each start follows another within the gap, inclusive.

    Columns: airport_code, wave_start, wave_end, num_accidents (distinct ids),
    max_severity and condition (that of most distinct ids, ties to the first
    in binary order; null and blank ones don't count).  Chains may last any
    time.  They are found within station-days; one summary row per day carries
    the last start and the last chain's beginning over midnight, so a busy
    station is spread over its days.
    """
    rows = (acc.select("airport_code", first_datetime("start_time").alias("ts"), "id", "severity", "weather_condition")
            .where("ts is not null and airport_code is not null").withColumn("day", F.col("ts").cast("date")))
    moments = rows.select("airport_code", "day", "ts").distinct()
    days = moments.groupBy("airport_code", "day").agg(F.max("ts").alias("last"))
    by_day, in_day = Window.partitionBy("airport_code").orderBy("day"), Window.partitionBy("airport_code", "day").orderBy("ts")

    days = days.withColumn("last_before", F.lag("last").over(by_day)).drop("last")
    before = F.coalesce(F.lag("ts").over(in_day), F.col("last_before"))
    opens = before.isNull() | (local_seconds("ts") - local_seconds(before) > 60 * gap_minutes)
    marked = moments.join(days, ["airport_code", "day"]).withColumn("opened", F.when(opens, F.col("ts"))).drop("last_before")
    carried = (marked.groupBy("airport_code", "day").agg(F.max("opened").alias("opened")).select(
        "airport_code", "day", F.max("opened").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("carried")))
    start = F.coalesce(F.max("opened").over(in_day.rowsBetween(Window.unboundedPreceding, 0)), F.col("carried"))
    waves = marked.join(carried, ["airport_code", "day"]).select("airport_code", "day", "ts", start.alias("wave_start"))

    members, wave = rows.join(waves, ["airport_code", "day", "ts"]), ["airport_code", "wave_start"]
    per_id = members.groupBy(*wave, "id").agg(F.max("ts").alias("ts"), F.max("severity").alias("severity"))
    sizes = per_id.groupBy(*wave).agg(F.max("ts").alias("wave_end"), F.count("*").alias("num_accidents"),
                                      F.max("severity").alias("max_severity")).where(F.col("num_accidents") >= min_accidents)
    named = (members.where(F.trim("weather_condition") != "").select(*wave, "id", "weather_condition").distinct()
             .groupBy(*wave, "weather_condition").agg(F.count("*").alias("n")))
    # The least pair has the most ids, then the first text.
    usual = named.groupBy(*wave).agg(F.min(F.struct(-F.col("n"), "weather_condition"))["weather_condition"].alias("condition"))
    return sizes.join(usual, wave, "left").select(*wave, "wave_end", "num_accidents", "max_severity", "condition")


def _median(numbers: Column, n: int) -> Column:
    """Median of an array of an even number of values."""
    ordered = F.array_sort(numbers)
    return (F.get(ordered, F.lit(n // 2 - 1)) + F.get(ordered, F.lit(n // 2))).cast("double") / 2


def unusual_weeks(acc: DataFrame, baseline: int = 52, factor: float = 5.0) -> DataFrame:
    """Weeks in which a county had far more accidents than in the weeks just before.

    Columns: state, county, week (its Monday), num_accidents (distinct ids),
    median and mad of the ``baseline`` weeks before, an even number, in which
    weeks without accidents count as 0.  A week is returned when it exceeds
    the median by ``factor`` times the median absolute deviation (at least 1).
    Weeks whose baseline reaches back before the county's first accident are
    not judged.
    """
    started = acc.select("state", "county", "id", first_datetime("start_time").alias("ts")).where("ts is not null and county is not null")
    weekly = (started.select("state", "county", "id", F.trunc("ts", "week").alias("week")).distinct()
              .groupBy("state", "county", "week").agg(F.count("*").alias("num_accidents"))
              .withColumn("number", F.expr("datediff(week, date'1970-01-05') div 7")))
    county = Window.partitionBy("state", "county")
    # A county has one row per week, so its rows fit a task at any number of accidents.
    earlier = F.collect_list("num_accidents").over(county.orderBy("number").rangeBetween(-baseline, -1))
    judged = (weekly.withColumns({"earlier": earlier, "first": F.min("number").over(county)})
              .where(F.col("number") - baseline >= F.col("first"))
              .withColumn("earlier", F.concat("earlier", F.array_repeat(F.lit(0).cast("bigint"), F.lit(baseline) - F.size("earlier"))))
              .withColumn("median", _median(F.col("earlier"), baseline)))
    apart = F.transform("earlier", lambda n: F.abs(n - F.col("median")))
    return (judged.withColumn("mad", _median(apart, baseline))
            .where(F.col("num_accidents") - F.col("median") >= factor * F.greatest("mad", F.lit(1.0)))
            .select("state", "county", "week", "num_accidents", "median", "mad"))
