"""Every accident report from one scan of the raw table, as one long table.

The raw rows are keyed once (time parts, place, measure bins, flags) and
counted under a handful of grouping sets.  Low-cardinality keys that several
reports need share one set: the time set groups by (year, month, weekday,
hour), at most 8 x 12 x 7 x 24 groups, and all seven time reports are sums
over it; the flag set groups by the 13 flags and day/night together.  This
keeps the row expansion before the partial aggregate at 14 copies instead of
one per report.  The aggregate is small whatever the input size; every report
is derived from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.time import first_datetime, month_name, weekday_name
from roadrisk.operators.reports import (COUNT, OUT_OF_RANGE, floor_bin, grouped_counts,
                                        visibility_label, visibility_value)
from roadrisk.schema import FLAGS

HISTOGRAMS = {
    # report name: (measure column, bin column)
    "temperature_histogram": ("temperature_f", "temperature_bin"),
    "wind_chill_histogram": ("wind_chill_f", "wind_chill_bin"),
    "humidity_histogram": ("humidity_pct", "humidity_bin"),
    "pressure_histogram": ("pressure_in", "pressure_bin"),
    "visibility_histogram": ("visibility_mi", "visibility_bin"),
    "wind_speed_histogram": ("wind_speed_mph", "wind_speed_bin"),
    "precipitation_histogram": ("precipitation_in", "precipitation_bin"),
}

SETS = {
    "time": ["year", "month_no", "day_no", "hour"],
    "state_severity": ["state", "severity"],
    "city_severity": ["city", "severity"],
    "county": ["county"],
    "bands": ["lat_band", "lng_band"],
    "condition": ["weather_condition"],
    "flags": [*FLAGS, "sunrise_sunset"],
    **{name: [bin_col] for name, (_, bin_col) in HISTOGRAMS.items()},
}

# Report names in the order they are published.
REPORTS = [
    "count_by_year", "count_by_month", "count_by_year_month", "count_by_weekday",
    "count_by_year_weekday", "count_by_hour", "count_by_year_hour", "count_by_severity",
    "count_by_state", "severity_in_top_states", "count_by_city", "severity_in_top_cities",
    "count_by_county", "latitude_histogram", "longitude_histogram", "count_by_condition",
    "top_conditions", *HISTOGRAMS, "road_feature_counts", "count_by_daylight",
]

# Columns of each report before its count, as published.
KEY_COLUMNS = {
    "count_by_year": ["year"], "count_by_month": ["month"], "count_by_year_month": ["year", "month"],
    "count_by_weekday": ["weekday"], "count_by_year_weekday": ["year", "weekday"], "count_by_hour": ["hour"],
    "count_by_year_hour": ["year", "hour"], "count_by_severity": ["severity"], "count_by_state": ["state"],
    "severity_in_top_states": ["severity", "state"], "count_by_city": ["city"],
    "severity_in_top_cities": ["severity", "city"], "count_by_county": ["county"], "latitude_histogram": ["lat_band"],
    "longitude_histogram": ["lng_band"], "count_by_condition": ["weather_condition"],
    "top_conditions": ["weather_condition"], **{name: [bin_col] for name, (_, bin_col) in HISTOGRAMS.items()},
    "road_feature_counts": ["feature", "value"], "count_by_daylight": ["sunrise_sunset"],
}


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _ranged(c: str) -> Column:
    x = F.col(c)
    return (F.when(~_present(c), F.lit(None))
            .when((x >= -90) & (x < 210), floor_bin(c, 10))
            .otherwise(F.lit(OUT_OF_RANGE)))


def report_keys(acc: DataFrame) -> DataFrame:
    """One narrow row per accident with every key any report groups on."""
    ts = first_datetime("start_time")
    return acc.select(
        F.year(ts).alias("year"), F.month(ts).alias("month_no"), F.dayofweek(ts).alias("day_no"),
        F.hour(ts).alias("hour"), "severity", "state", "city", "county",
        F.when(_present("start_lat"), F.floor("start_lat")).alias("lat_band"),
        F.when(_present("start_lng"), F.floor("start_lng")).alias("lng_band"),
        "weather_condition",
        _ranged("temperature_f").alias("temperature_bin"),
        _ranged("wind_chill_f").alias("wind_chill_bin"),
        F.when(_present("humidity_pct"), floor_bin("humidity_pct", 10, 1)).alias("humidity_bin"),
        F.when(_present("pressure_in"), floor_bin("pressure_in", 10)).alias("pressure_bin"),
        F.when(_present("visibility_mi"), visibility_value()).cast("bigint").alias("visibility_bin"),
        F.when(_present("wind_speed_mph"), floor_bin("wind_speed_mph", 100)).alias("wind_speed_bin"),
        F.when(_present("precipitation_in"), floor_bin("precipitation_in", 5)).alias("precipitation_bin"),
        *FLAGS, "sunrise_sunset")


def report_aggregate(acc: DataFrame) -> DataFrame:
    """The grouping-sets aggregate all reports are derived from (small at any scale)."""
    return grouped_counts(report_keys(acc), SETS, name="grouping")


def _text(c: Column) -> Column:
    return c.cast("string")


def _sum_by(agg: DataFrame, grouping: str, keys: list[str], where: Column | None = None) -> DataFrame:
    part = agg.where(F.col("grouping") == grouping)
    if where is not None:
        part = part.where(where)
    return part.groupBy(*keys).agg(F.sum(COUNT).alias(COUNT))


def _entry(df: DataFrame, report: str, key1: Column, key2: Column | None,
           order: list[Column]) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(F.lit(report).alias("report"), key1.alias("key1"),
                     (key2 if key2 is not None else F.lit(None).cast("string")).alias("key2"),
                     F.col(COUNT).cast("bigint").alias(COUNT),
                     F.row_number().over(w).alias("ord"))


def _top_mix(agg: DataFrame, grouping: str, key: str, k: int) -> DataFrame:
    pairs = agg.where((F.col("grouping") == grouping) & F.col(key).isNotNull()).select(key, "severity", COUNT)
    top = (pairs.where(F.col("severity").isNotNull()).groupBy(key).agg(F.sum(COUNT).alias("known"))
           .orderBy(F.desc("known"), F.asc(key)).limit(k).select(key))
    return pairs.join(F.broadcast(top), key, "left_semi")


def report_table(agg: DataFrame) -> DataFrame:
    """All reports as rows (report, key1, key2, num_accidents, ord) from the aggregate.

    ``ord`` is the row's position in its report's published order.
    """
    has_start = F.col("year").isNotNull()
    parts = []

    def add(df, report, key1, key2, order):
        parts.append(_entry(df, report, key1, key2, order))

    year = _sum_by(agg, "time", ["year"], has_start)
    add(year, "count_by_year", _text(F.col("year")), None, [F.col("year")])
    m = _sum_by(agg, "time", ["month_no"], has_start)
    add(m, "count_by_month", month_name("month_no"), None, [F.col("month_no")])
    ym = _sum_by(agg, "time", ["year", "month_no"], has_start)
    add(ym, "count_by_year_month", _text(F.col("year")), month_name("month_no"),
        [F.col("year"), F.col("month_no")])
    d = _sum_by(agg, "time", ["day_no"], has_start)
    add(d, "count_by_weekday", weekday_name("day_no"), None, [F.col("day_no")])
    yd = _sum_by(agg, "time", ["year", "day_no"], has_start)
    add(yd, "count_by_year_weekday", _text(F.col("year")), weekday_name("day_no"),
        [F.col("year"), F.col("day_no")])
    h = _sum_by(agg, "time", ["hour"], has_start)
    add(h, "count_by_hour", _text(F.col("hour")), None, [F.col("hour")])
    yh = _sum_by(agg, "time", ["year", "hour"], has_start)
    add(yh, "count_by_year_hour", _text(F.col("year")), _text(F.col("hour")),
        [F.col("year"), F.col("hour")])

    sev = _sum_by(agg, "state_severity", ["severity"], F.col("severity").isNotNull())
    add(sev, "count_by_severity", _text(F.col("severity")), None, [F.col("severity")])
    st = _sum_by(agg, "state_severity", ["state"], F.col("state").isNotNull())
    add(st, "count_by_state", F.col("state"), None, [F.desc(COUNT), F.asc("state")])
    mix_order = [F.desc_nulls_last("severity"), F.desc(COUNT)]
    add(_top_mix(agg, "state_severity", "state", 10), "severity_in_top_states",
        _text(F.col("severity")), F.col("state"), [*mix_order, F.asc("state")])
    city = _sum_by(agg, "city_severity", ["city"], F.col("city").isNotNull())
    add(city, "count_by_city", F.col("city"), None, [F.desc(COUNT), F.asc("city")])
    add(_top_mix(agg, "city_severity", "city", 20), "severity_in_top_cities",
        _text(F.col("severity")), F.col("city"), [*mix_order, F.asc("city")])
    county = _sum_by(agg, "county", ["county"], F.col("county").isNotNull())
    add(county, "count_by_county", F.col("county"), None, [F.desc(COUNT), F.asc("county")])

    lat = _sum_by(agg, "bands", ["lat_band"], F.col("lat_band").isNotNull())
    add(lat, "latitude_histogram", _text(F.col("lat_band")), None, [F.col("lat_band")])
    lng = _sum_by(agg, "bands", ["lng_band"], F.col("lng_band").isNotNull())
    add(lng, "longitude_histogram", _text(F.col("lng_band")), None, [F.col("lng_band")])

    cond = _sum_by(agg, "condition", ["weather_condition"], F.col("weather_condition").isNotNull())
    cond_order = [F.desc(COUNT), F.asc("weather_condition")]
    add(cond, "count_by_condition", F.col("weather_condition"), None, cond_order)
    add(cond.orderBy(*cond_order).limit(10), "top_conditions", F.col("weather_condition"), None,
        cond_order)

    for name, (_, b) in HISTOGRAMS.items():
        hist = _sum_by(agg, name, [b], F.col(b).isNotNull())
        real = F.when(F.col(b) != OUT_OF_RANGE, F.col(b))
        if name == "visibility_histogram":
            key = visibility_label(F.col(b))
        else:
            key = _text(real)
        add(hist, name, key, None, [F.asc_nulls_first(real)])

    flags = agg.where(F.col("grouping") == "flags")
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FLAGS])
    by_flag = (flags.select(F.explode(entries).alias("e"), COUNT)
               .where(F.col("e.value").isNotNull())
               .groupBy(F.col("e.feature").alias("feature"), F.col("e.value").alias("value"))
               .agg(F.sum(COUNT).alias(COUNT)))
    flag_pos = F.array_position(F.array(*[F.lit(f) for f in FLAGS]), F.col("feature"))
    add(by_flag, "road_feature_counts", F.col("feature"), _text(F.col("value")),
        [flag_pos, F.col("value")])
    day = _sum_by(agg, "flags", ["sunrise_sunset"], F.col("sunrise_sunset").isNotNull())
    add(day, "count_by_daylight", F.col("sunrise_sunset"), None, [F.col("sunrise_sunset")])

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reports as text


# One record of a file: line breaks inside quotes belong to it.  Possessive repeats keep long fields off the stack.
RECORD = r'(?:[^"\n]++|"(?:[^"]++|"")*+")*+\n'


def csv_field(text: Column) -> Column:
    """A value as it stands in a file: nothing for a null, in quotes if it is empty or holds a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike(r'[,"\n\r]'), quoted).otherwise(text)


def report_lines(table: DataFrame) -> DataFrame:
    """The lines (report, line_no, text) of every report's file, a header first, from :func:`report_table`."""
    headers = [(name, 1, ",".join([*keys, COUNT])) for name, keys in KEY_COLUMNS.items()]
    two_keys = F.col("report").isin([name for name, keys in KEY_COLUMNS.items() if len(keys) == 2])
    second = F.when(two_keys, F.concat(F.lit(","), csv_field(F.col("key2")))).otherwise("")
    text = F.concat(csv_field(F.col("key1")), second, F.lit(","), F.col(COUNT).cast("string"))
    rows = table.select("report", (F.col("ord") + 1).cast("bigint").alias("line_no"), text.alias("text"))
    return table.sparkSession.createDataFrame(headers, "report string, line_no bigint, text string").unionByName(rows)


def split_records(files: DataFrame) -> DataFrame:
    """The records (report, line_no, text) of whole files (report, value)."""
    records = F.posexplode(F.regexp_extract_all("value", F.lit(RECORD), F.lit(0))).alias("at", "record")
    return files.select("report", records).select(
        "report", (F.col("at") + 1).cast("bigint").alias("line_no"), F.expr("left(record, length(record) - 1)").alias("text"))
