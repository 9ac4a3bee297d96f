"""How long accidents disturb traffic, and how many of them do so at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.time import first_datetime, local_seconds


def traffic_disruption(acc: DataFrame) -> DataFrame:
    """Durations and the greatest number of open accidents per state and county.

    An accident is open from its start up to, but without, its end.  Rows
    without a county, or whose end is unreadable or not after the start, are
    left out; rows that agree in place, id, start and end count once.
    Columns: state, county, num_accidents, median_minutes and p90_minutes
    (durations that occur), max_open and max_open_from, the earliest moment
    with that many.

    The number of open accidents is a running sum over starts and ends.  It is
    taken within days, on top of one opening balance per day, so a busy county
    is spread over its days.
    """
    place = ["state", "county"]
    spells = (acc.select(*place, "id", first_datetime("start_time").alias("start"), first_datetime("end_time").alias("end"))
              .where("county is not null and end > start").distinct())
    minutes = (local_seconds("end") - local_seconds("start")) / 60
    lengths = spells.withColumn("minutes", minutes).groupBy(*place).agg(
        F.count("*").alias("num_accidents"),
        F.expr("percentile_disc(0.5) within group (order by minutes)").alias("median_minutes"),
        F.expr("percentile_disc(0.9) within group (order by minutes)").alias("p90_minutes"))

    changes = (spells.select(*place, F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                      F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
               .groupBy(*place, F.col("at").cast("date").alias("day"), "at").agg(F.sum("change").alias("change")))
    before = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    balance = changes.groupBy(*place, "day").agg(F.sum("change").alias("change")).select(
        *place, "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("balance"))
    so_far = Window.partitionBy(*place, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    moments = changes.withColumn("open", F.sum("change").over(so_far)).join(balance, [*place, "day"])
    # The least pair has the most open accidents, then the earliest moment.
    fullest = moments.groupBy(*place).agg(F.min(F.struct((-F.col("open") - F.col("balance")).alias("fewer"), "at")).alias("top"))
    return lengths.join(fullest, place).select(*place, "num_accidents", "median_minutes", "p90_minutes",
                                               (-F.col("top.fewer")).alias("max_open"), F.col("top.at").alias("max_open_from"))
