"""Accident count reports by time, place, weather and road feature.

Each report is one hash aggregate over the raw accident records (partial
counts per task, then a shuffle of at most one row per key and task), so skew
on a busy station or state is absorbed before the shuffle.  Reports that need
several keys from one scan use grouping sets (:func:`grouped_counts`).
Orderings are applied last, on the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.time import first_datetime, month_name, weekday_name
from roadrisk.schema import CHARTED_FLAGS, FLAGS

COUNT = "num_accidents"
# Marks a measure that is present but outside the fixed range of its bins.
OUT_OF_RANGE = -(1 << 62)


def _n() -> Column:
    return F.count(F.lit(1)).alias(COUNT)


def _present(col: str) -> Column:
    """Not NULL and not NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


# ---------------------------------------------------------------------------
# Time reports


def with_start(acc: DataFrame) -> DataFrame:
    """Rows with a valid start time, with the parts the time reports group on."""
    ts = first_datetime("start_time")
    return (acc.select(ts.alias("ts")).where(F.col("ts").isNotNull())
            .select(F.year("ts").alias("year"), F.month("ts").alias("month_no"),
                    F.dayofweek("ts").alias("day_no"), F.hour("ts").alias("hour")))


def count_by_year(acc: DataFrame) -> DataFrame:
    """Accidents per calendar year of their start time."""
    return with_start(acc).groupBy("year").agg(_n()).orderBy("year")


def count_by_month(acc: DataFrame) -> DataFrame:
    """Accidents per calendar month over all years, named, January first."""
    return (with_start(acc).groupBy("month_no").agg(_n()).orderBy("month_no")
            .select(month_name("month_no").alias("month"), COUNT))


def count_by_year_month(acc: DataFrame) -> DataFrame:
    """Accidents per (year, month), months named, in calendar order within each year."""
    return (with_start(acc).groupBy("year", "month_no").agg(_n()).orderBy("year", "month_no")
            .select("year", month_name("month_no").alias("month"), COUNT))


def count_by_weekday(acc: DataFrame, shifted_names: bool = False) -> DataFrame:
    """Accidents per day of the week, Sunday first.

    ``shifted_names=True`` names every day one day late (Sunday's count
    labelled Monday), as the original charts were published.
    """
    day = F.col("day_no") + 1 if shifted_names else F.col("day_no")
    return (with_start(acc).groupBy("day_no").agg(_n()).orderBy("day_no")
            .select(weekday_name(day).alias("weekday"), COUNT))


def count_by_year_weekday(acc: DataFrame, shifted_names: bool = False) -> DataFrame:
    """Accidents per (year, weekday), Sunday first within each year."""
    day = F.col("day_no") + 1 if shifted_names else F.col("day_no")
    return (with_start(acc).groupBy("year", "day_no").agg(_n()).orderBy("year", "day_no")
            .select("year", weekday_name(day).alias("weekday"), COUNT))


def count_by_hour(acc: DataFrame) -> DataFrame:
    """Accidents per hour of the day (0-23), wall-clock time as written."""
    return with_start(acc).groupBy("hour").agg(_n()).orderBy("hour")


def count_by_year_hour(acc: DataFrame) -> DataFrame:
    """Accidents per (year, hour)."""
    return with_start(acc).groupBy("year", "hour").agg(_n()).orderBy("year", "hour")


# ---------------------------------------------------------------------------
# Generic counts by a stored key


def count_by_key(acc: DataFrame, key: str, largest_first: bool = True,
                 extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows per non-null value of ``key`` (plus optional extra keys), compared as stored.

    Ordered by count descending with ties by key ascending, or by key alone.
    ``extra_keys`` separates same-named values, e.g. cities of different states.
    """
    keys = [key, *extra_keys]
    out = acc.where(F.col(key).isNotNull()).groupBy(*keys).agg(_n())
    if largest_first:
        return out.orderBy(F.desc(COUNT), *[F.asc(k) for k in keys])
    return out.orderBy(*keys)


def count_by_severity(acc: DataFrame) -> DataFrame:
    """Accidents per severity level."""
    return count_by_key(acc, "severity", largest_first=False)


def count_by_state(acc: DataFrame) -> DataFrame:
    """Accidents per state code, largest first."""
    return count_by_key(acc, "state")


def count_by_city(acc: DataFrame, by_state: bool = False) -> DataFrame:
    """Accidents per city name, largest first; ``by_state`` keeps same-named cities apart."""
    return count_by_key(acc, "city", extra_keys=("state",) if by_state else ())


def count_by_county(acc: DataFrame, by_state: bool = False) -> DataFrame:
    """Accidents per county name, largest first; ``by_state`` keeps same-named counties apart."""
    return count_by_key(acc, "county", extra_keys=("state",) if by_state else ())


def count_by_condition(acc: DataFrame) -> DataFrame:
    """Accidents per raw weather-condition phrase, largest first."""
    return count_by_key(acc, "weather_condition")


def count_by_daylight(acc: DataFrame) -> DataFrame:
    """Accidents by day or night (``sunrise_sunset``)."""
    return count_by_key(acc, "sunrise_sunset", largest_first=False)


def top_conditions(acc: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent weather phrases, ties by phrase ascending."""
    return count_by_condition(acc).limit(k)


def severity_in_top(acc: DataFrame, key: str, k: int) -> DataFrame:
    """Severity mix of the k values of ``key`` with most rows of known severity.

    The ranking ignores rows of unknown severity; the counts then include
    them as their own group.  Both come from one (key, severity) aggregate,
    so the raw table is scanned once and only k keys are broadcast back.
    """
    pairs = acc.groupBy(key, "severity").agg(_n())
    # Tested inside the sum: a filter would reach the scan, and the two uses of the aggregate could not share it.
    known = F.when(F.col(key).isNotNull() & F.col("severity").isNotNull(), F.col(COUNT))
    top = (pairs.groupBy(key).agg(F.sum(known).alias("known")).where("known is not null")
           .orderBy(F.desc("known"), F.asc(key)).limit(k).select(key))
    return (pairs.join(F.broadcast(top), key, "left_semi")
            .select("severity", key, COUNT)
            .orderBy(F.desc_nulls_last("severity"), F.desc(COUNT), F.asc(key)))


def severity_in_top_states(acc: DataFrame, k: int = 10) -> DataFrame:
    """Severity mix of the k states with most accidents of known severity."""
    return severity_in_top(acc, "state", k)


def severity_in_top_cities(acc: DataFrame, k: int = 20) -> DataFrame:
    """Severity mix of the k city names with most accidents of known severity."""
    return severity_in_top(acc, "city", k)


# ---------------------------------------------------------------------------
# Histograms


def floor_bin(col: str, width: float, offset: float = 0.0) -> Column:
    """Lower edge of the bin of ``width`` holding the value: width * floor((x - offset) / width) + offset."""
    x = F.col(col)
    edge = F.floor((x - offset) / width) * int(width)
    return (edge + int(offset)) if offset else edge


def ranged_bin(col: str, width: float, low: float, high: float) -> Column:
    """Lower edge of the half-open bin of ``width`` in [low, high); outside gives NULL."""
    x = F.col(col)
    return F.when((x >= low) & (x < high), floor_bin(col, width))


def histogram(acc: DataFrame, col: str, bin_expr: Column, name: str,
              nulls_first: bool = False) -> DataFrame:
    """Rows per bin of a measure; NULL and NaN values are left out."""
    out = (acc.where(_present(col)).select(bin_expr.cast("bigint").alias(name))
           .groupBy(name).agg(_n()))
    return out.orderBy(F.asc_nulls_first(name) if nulls_first else F.asc(name))


def latitude_histogram(acc: DataFrame) -> DataFrame:
    """Accidents per one-degree band of start latitude."""
    return histogram(acc, "start_lat", F.floor("start_lat"), "lat_band")


def longitude_histogram(acc: DataFrame) -> DataFrame:
    """Accidents per one-degree band of start longitude (floor, so -73.5 is -74)."""
    return histogram(acc, "start_lng", F.floor("start_lng"), "lng_band")


def temperature_histogram(acc: DataFrame) -> DataFrame:
    """Ten-degree bins over [-90, 210); out-of-range values form one NULL bin."""
    return histogram(acc, "temperature_f", ranged_bin("temperature_f", 10, -90, 210),
                     "temperature_bin", nulls_first=True)


def wind_chill_histogram(acc: DataFrame) -> DataFrame:
    """Ten-degree bins of wind chill over [-90, 210); out-of-range values form one NULL bin."""
    return histogram(acc, "wind_chill_f", ranged_bin("wind_chill_f", 10, -90, 210),
                     "wind_chill_bin", nulls_first=True)


def humidity_histogram(acc: DataFrame) -> DataFrame:
    """Ten-point humidity bins starting at 1, 11, ... 91 (100 falls in 91, 0 in -9)."""
    return histogram(acc, "humidity_pct", floor_bin("humidity_pct", 10, 1), "humidity_bin")


def pressure_histogram(acc: DataFrame) -> DataFrame:
    """Bins of width 10 of air pressure."""
    return histogram(acc, "pressure_in", floor_bin("pressure_in", 10), "pressure_bin")


def wind_speed_histogram(acc: DataFrame) -> DataFrame:
    """Bins of width 100 of wind speed."""
    return histogram(acc, "wind_speed_mph", floor_bin("wind_speed_mph", 100), "wind_speed_bin")


def precipitation_histogram(acc: DataFrame) -> DataFrame:
    """Bins of width 5 of precipitation."""
    return histogram(acc, "precipitation_in", floor_bin("precipitation_in", 5),
                     "precipitation_bin")


def visibility_value(col: str = "visibility_mi") -> Column:
    """Numeric visibility bin: 0 below 5, 50 for 50 and above, else the 5-mile lower edge."""
    x = F.col(col)
    return F.when(x < 5, F.lit(0)).when(x >= 50, F.lit(50)).otherwise(floor_bin(col, 5))


def visibility_label(value: Column) -> Column:
    """Text label of a numeric visibility bin ('0' ... '45', '50+')."""
    return F.when(value >= 50, F.lit("50+")).otherwise(value.cast("bigint").cast("string"))


def visibility_histogram(acc: DataFrame) -> DataFrame:
    """Five-mile visibility bins labelled '0' ... '45', '50+', in numeric order."""
    return (acc.where(_present("visibility_mi"))
            .select(visibility_value().cast("bigint").alias("v"))
            .groupBy("v").agg(_n()).orderBy("v")
            .select(visibility_label(F.col("v")).alias("visibility_bin"), COUNT))


# ---------------------------------------------------------------------------
# Road features


def road_feature_counts(acc: DataFrame, flags: list[str] = FLAGS) -> DataFrame:
    """False and true counts of each flag; a value that never occurs has no row.

    One global aggregate of 2 x 13 conditional counts (no shuffle of rows),
    then the single result row is unpivoted.
    """
    aggs = []
    for f in flags:
        aggs.append(F.count_if(F.col(f) == F.lit(False)).alias(f"{f}__false"))
        aggs.append(F.count_if(F.col(f)).alias(f"{f}__true"))
    wide = acc.agg(*aggs)
    entries = [F.struct(F.lit(f).alias("feature"), F.lit(v).alias("value"),
                        F.col(f"{f}__{str(v).lower()}").alias(COUNT))
               for f in flags for v in (False, True)]
    return (wide.select(F.inline(F.array(*entries)))
            .where(F.col(COUNT) > 0))


def road_feature_totals(acc: DataFrame, flags: list[str] = CHARTED_FLAGS) -> DataFrame:
    """Rows with each charted flag true, one row per flag (0 when none)."""
    wide = acc.agg(*[F.count_if(F.col(f)).alias(f) for f in flags])
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("num_true")) for f in flags]
    return wide.select(F.inline(F.array(*entries)))


# ---------------------------------------------------------------------------
# Several reports from one scan


def grouped_counts(df: DataFrame, sets: dict[str, list[str]], name: str = "grouping") -> DataFrame:
    """Row counts for several groupings of ``df`` in one aggregate (grouping sets).

    Returns the union of the key columns, the grouping's name in ``name`` and
    ``num_accidents``.  Columns outside a grouping are NULL in its rows; a
    NULL inside a grouping is a real NULL key.
    """
    cols: list[str] = []
    for keys in sets.values():
        for c in keys:
            if c not in cols:
                cols.append(c)
    gid_of = {}
    for label, keys in sets.items():
        gid_of[label] = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)
    agg = (df.groupingSets([[F.col(c) for c in keys] for keys in sets.values()], *cols)
           .agg(_n(), F.grouping_id().alias("_gid")))
    label_expr = None
    for label, gid in gid_of.items():
        label_expr = (F.when(F.col("_gid") == gid, F.lit(label)) if label_expr is None
                      else label_expr.when(F.col("_gid") == gid, F.lit(label)))
    return agg.select(label_expr.alias(name), *cols, COUNT)


TIME_GROUPINGS = {
    "year": ["year"],
    "month": ["month_no"],
    "weekday": ["day_no"],
    "hour": ["hour"],
    "year_month": ["year", "month_no"],
    "year_weekday": ["year", "day_no"],
    "year_hour": ["year", "hour"],
}


def time_profile(acc: DataFrame) -> DataFrame:
    """All seven time reports from one pass: year, month, weekday, hour and each per year."""
    counts = grouped_counts(with_start(acc), TIME_GROUPINGS)
    order = F.array_position(F.array(*[F.lit(g) for g in TIME_GROUPINGS]), F.col("grouping"))
    return (counts.orderBy(order, "year", "month_no", "day_no", "hour")
            .select("grouping", "year", month_name("month_no").alias("month"),
                    weekday_name("day_no").alias("weekday"), "hour", COUNT))


YEARS_SHOWN = list(range(2016, 2023))
PARTS = {"month": 12, "weekday": 7, "hour": 24}


def year_comparison(acc: DataFrame, part: str = "month", years: list[int] = YEARS_SHOWN) -> DataFrame:
    """Months, weekdays or hours as rows and one count column per year, 0 when none.

    Counts are matched to rows by key.  One aggregate of conditional counts;
    the full list of positions comes from ``range`` and is joined on.
    """
    if part not in PARTS:
        raise ValueError(f"part must be one of {sorted(PARTS)}")
    starts = with_start(acc).where(F.col("year").isin(years))
    key = {"month": "month_no", "weekday": "day_no", "hour": "hour"}[part]
    counts = starts.groupBy(F.col(key).alias("position")).agg(
        *[F.count_if(F.col("year") == y).alias(f"y{y}") for y in years])
    spark = acc.sparkSession
    first = 0 if part == "hour" else 1
    positions = spark.range(first, first + PARTS[part]).select(F.col("id").cast("int").alias("position"))
    label = {"month": month_name(F.col("position")),
             "weekday": weekday_name(F.col("position")),
             "hour": F.col("position").cast("string")}[part]
    return (positions.join(F.broadcast(counts), "position", "left")
            .select("position", label.alias("label"),
                    *[F.coalesce(F.col(f"y{y}"), F.lit(0)).cast("bigint").alias(f"y{y}") for y in years])
            .orderBy("position"))


def report_series(acc: DataFrame) -> DataFrame:
    """Five served bar-chart series as aligned label and count arrays.

    The five reports come from one grouping-sets aggregate over the raw table.
    """
    t = F.col("temperature_f")
    wc = F.col("wind_chill_f")
    keyed = acc.select(
        F.year(first_datetime("start_time")).alias("year"),
        F.when(_present("temperature_f") & (t >= -90) & (t < 210), floor_bin("temperature_f", 10)).alias("temperature"),
        F.when(_present("wind_chill_f") & (wc >= -90) & (wc < 210), floor_bin("wind_chill_f", 10)).alias("wind_chill"),
        F.when(_present("humidity_pct"), floor_bin("humidity_pct", 10, 1)).alias("humidity"),
        F.when(_present("visibility_mi"), visibility_value()).alias("visibility"),
    )
    names = ["year", "temperature", "wind_chill", "humidity", "visibility"]
    counts = grouped_counts(keyed, {n: [n] for n in names}, name="report")
    value = F.coalesce(*[F.when(F.col("report") == n, F.col(n)) for n in names])
    series = (counts.select("report", value.alias("o"), COUNT).where(F.col("o").isNotNull())
              .select("report", F.col("o"),
                      F.when(F.col("report") == "visibility", visibility_label(F.col("o")))
                      .otherwise(F.col("o").cast("bigint").cast("string")).alias("l"),
                      F.col(COUNT).alias("c")))
    arrays = series.groupBy("report").agg(F.sort_array(F.collect_list(F.struct("o", "l", "c"))).alias("s"))
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("report"))
    return (arrays.select("report", F.transform("s", lambda e: e["l"]).alias("labels"),
                          F.transform("s", lambda e: e["c"]).alias("counts"), order.alias("_o"))
            .orderBy("_o").drop("_o"))


# ---------------------------------------------------------------------------
# Map markers


def state_markers(centroids: DataFrame, codes: DataFrame, acc: DataFrame) -> DataFrame:
    """Each state centroid with its code and accident count, for states with accidents.

    The two dimension tables have one row per state (about 50) and are
    broadcast; the accident side is reduced to one row per state first.
    """
    counts = count_by_key(acc, "state", largest_first=False).select(
        F.col("state").alias("code"), COUNT)
    cut = centroids.select(F.col("pos").alias("id"),
                           F.substring_index("name", ",", 1).alias("name"), "lat", "lng")
    named = cut.join(F.broadcast(codes.select(F.col("state").alias("name"),
                                              F.col("abbreviation").alias("state"))), "name")
    return (named.join(counts, named["state"] == counts["code"])
            .select("id", "name", "lat", "lng", "state", COUNT).orderBy("id"))
