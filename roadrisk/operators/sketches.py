"""Approximate aggregates whose cost and memory stay flat as the data grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["temperature_f", "humidity_pct", "pressure_in", "visibility_mi", "wind_speed_mph",
            "precipitation_in"]
PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_distinct_sites_by_state(acc: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (start_lat, start_lng) sites per state (HyperLogLog++).

    Each state keeps a fixed-size sketch, merged across tasks, so the shuffle
    holds one sketch per state and task whatever the row count.
    """
    rows = acc.where(F.col("state").isNotNull() & F.col("start_lat").isNotNull()
                     & F.col("start_lng").isNotNull())
    return (rows.groupBy("state")
            .agg(F.approx_count_distinct(F.struct("start_lat", "start_lng"), rsd).alias("approx_sites"))
            .orderBy("state"))


def approx_measure_quantiles(acc: DataFrame, measures: list[str] = MEASURES,
                             probabilities: list[float] = PROBABILITIES,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each measure (Greenwald-Khanna sketches, rank error 1/accuracy).

    One global aggregate over all measures: each task builds one sketch per
    measure and only the sketches are merged.
    """
    def clean(c):
        return F.when(~F.isnan(F.col(c)), F.col(c))

    aggs = [F.percentile_approx(clean(m), probabilities, accuracy).alias(m) for m in measures]
    wide = acc.agg(*aggs)
    entries = [F.struct(F.lit(m).alias("measure"), F.lit(float(q)).alias("q"),
                        F.col(m)[i].alias("value"))
               for m in measures for i, q in enumerate(probabilities)]
    return wide.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
