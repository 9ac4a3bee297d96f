"""Station weather: the fetch work list, raw responses, stored history and hour pools.

Raw responses are parsed with ``from_json`` under a declared schema and
exploded with ``inline``; unusable ones are kept apart with a reason.
Observation times arrive as UTC epoch seconds and are turned into the
station's local wall-clock time with real daylight-saving rules.  Joins
between accidents and weather are equi-joins on (station, hour) or
(station, day), keys fine enough that a busy station does not make one hot
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.functions.geo import accident_number
from roadrisk.functions.time import first_datetime, hour_floor, parse_local_time
from roadrisk.operators.features import condition_token
from roadrisk.schema import WEATHER_COLUMNS, WEATHER_SCHEMA

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("valid_time_gmt", T.LongType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("dewPt", T.DoubleType()),
    T.StructField("rh", T.DoubleType()),
    T.StructField("wdir_cardinal", T.StringType()),
    T.StructField("wspd", T.DoubleType()),
    T.StructField("gust", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("precip_hrly", T.DoubleType()),
    T.StructField("wx_phrase", T.StringType()),
])
PAYLOAD_SCHEMA = T.StructType([T.StructField("observations", T.ArrayType(OBSERVATION_SCHEMA))])

# Fixed UTC offsets in hours that ignore daylight saving, per zone.
FIXED_OFFSETS = {"US/Pacific": -7, "US/Mountain": -6, "US/Central": -6, "US/Eastern": -4}
# The value that stands for a missing measure in the stored history.
MISSING = -1000.0

KMH_TO_MPH = 0.621371
HPA_TO_INHG = 0.02953
MM_PER_INCH = 25.4


# ---------------------------------------------------------------------------
# Work list and zones


def station_timezones(acc: DataFrame) -> DataFrame:
    """One zone per station: that of its last accident by id number (ties: smallest zone text)."""
    num = accident_number("id")
    order = F.struct(num.isNull(), -num, F.col("timezone"))
    return (acc.where(F.col("airport_code").isNotNull() & F.col("timezone").isNotNull())
            .groupBy("airport_code").agg(F.min_by("timezone", order).alias("timezone")))


def weather_requests(acc: DataFrame) -> DataFrame:
    """Distinct station-days the accidents need, the day taken from ``weather_timestamp``."""
    day = F.date_format(first_datetime("weather_timestamp"), "yyyyMMdd")
    return (acc.select("airport_code", day.alias("req_day"))
            .where(F.col("airport_code").isNotNull() & F.col("req_day").isNotNull())
            .distinct())


# ---------------------------------------------------------------------------
# Raw responses


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with their parsed ``observations`` array (NULL when unusable)."""
    return payloads.withColumn("observations",
                               F.from_json("body", PAYLOAD_SCHEMA)["observations"])


def usable_fetches(payloads: DataFrame) -> DataFrame:
    """Distinct station-days with a payload that is valid JSON holding an observations array."""
    return (parse_payloads(payloads).where(F.col("observations").isNotNull())
            .select("airport_code", "req_day").distinct())


def _convert(x: Column, factor: float | None = None, divisor: float | None = None,
             zero_is_missing: bool = False) -> Column:
    v = x * factor if factor is not None else x / divisor
    v = F.round(v, 2)
    if zero_is_missing:
        v = F.when(x.isNull() | (x == 0), F.lit(MISSING)).otherwise(v)
    return v


def _fahrenheit(c: Column, zero_is_missing: bool) -> Column:
    f = c * 9.0 / 5.0 + 32.0
    if zero_is_missing:
        f = F.when(c.isNull() | (c == 0), F.lit(MISSING)).otherwise(f)
    return f


def utc_seconds_to_ntz(seconds: Column) -> Column:
    """UTC epoch seconds as a zone-less UTC wall-clock timestamp (independent of the session zone)."""
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def local_time(seconds: Column, zone: Column, fixed_offsets: bool = False) -> Column:
    """Wall-clock time in ``zone`` of a UTC epoch second.

    Real zone rules by default; ``fixed_offsets`` applies one offset all year
    (see ``FIXED_OFFSETS``), as the original fetcher did.
    """
    utc = utc_seconds_to_ntz(seconds)
    if fixed_offsets:
        offset = F.create_map(*[x for k, v in FIXED_OFFSETS.items() for x in (F.lit(k), F.lit(v))])[zone]
        return F.timestamp_add("HOUR", offset, utc)
    return F.convert_timezone(F.lit("UTC"), zone, utc)


def normalize_weather(payloads: DataFrame, zones: DataFrame, fixed_offsets: bool = False,
                      zero_is_missing: bool = False, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Raw station-day responses to the 12-column observation table, plus the rejects.

    A payload is usable when its body is valid JSON with an observations
    array and its station has a zone.  Each usable payload gives one row per
    observation.  Temperatures become F (unrounded); wind and gust mph,
    pressure inHg and rain inches, each to two decimals.  A missing field is
    NULL, a missing gust 0.  ``zero_is_missing`` writes -1000 for zero or
    missing temperature, dew point, wind speed, pressure and rain.

    The zone table has one row per station code seen in the accidents; it
    is not hinted, so adaptive execution broadcasts it once its measured
    size is under the broadcast threshold and shuffles it otherwise.  Returns
    ``(observations, quarantine)``; the quarantine keeps the raw row with a
    ``reason``.  Payload columns named in ``keep`` are carried to each
    observation row.
    """
    parsed = parse_payloads(payloads).join(zones, "airport_code", "left")
    ok = F.col("observations").isNotNull() & F.col("timezone").isNotNull()
    reason = (F.when(F.try_parse_json("body").isNull(), F.lit("malformed_json"))
              .when(F.col("observations").isNull(), F.lit("no_observations"))
              .when(F.col("timezone").isNull(), F.lit("unknown_station_zone")))
    quarantine = (parsed.where(~ok)
                  .select("airport_code", "req_day", "fetched_at", "body", reason.alias("reason")))
    obs = (parsed.where(ok)
           .select(*keep, "airport_code", "req_day", "timezone", F.inline("observations")))
    out = obs.select(*keep,
        "airport_code", "req_day",
        local_time(F.col("valid_time_gmt"), F.col("timezone"), fixed_offsets).alias("obs_time"),
        _fahrenheit(F.col("temp"), zero_is_missing).alias("temperature"),
        _fahrenheit(F.col("dewPt"), zero_is_missing).alias("dew_point"),
        F.col("rh").alias("humidity"),
        F.col("wdir_cardinal").alias("wind"),
        _convert(F.col("wspd"), factor=KMH_TO_MPH, zero_is_missing=zero_is_missing).alias("wind_speed"),
        F.coalesce(_convert(F.col("gust"), factor=KMH_TO_MPH), F.lit(0.0)).alias("wind_gust"),
        _convert(F.col("pressure"), factor=HPA_TO_INHG, zero_is_missing=zero_is_missing).alias("pressure"),
        _convert(F.col("precip_hrly"), divisor=MM_PER_INCH, zero_is_missing=zero_is_missing).alias("precip_rate"),
        F.col("wx_phrase").alias("condition"),
    )
    return out, quarantine


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """The usable payload with the greatest ``fetched_at`` per station-day (ties: greater body).

    A single aggregate; the shuffle carries at most one payload per
    station-day and task.
    """
    usable = parse_payloads(payloads).where(F.col("observations").isNotNull())
    best = F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "body"))
    return (usable.groupBy("airport_code", "req_day").agg(best.alias("b"))
            .select("airport_code", "req_day", "b.fetched_at", "b.body"))


# ---------------------------------------------------------------------------
# Stored history


def stored_weather(weather_obs: DataFrame) -> DataFrame:
    """Stored observations with ``obs_time`` read as a zone-less timestamp, values as stored."""
    return weather_obs.select(*[parse_local_time("obs_time").alias("obs_time") if c == "obs_time"
                                else F.col(c) for c in WEATHER_COLUMNS])


def upsert_weather_history(stored: DataFrame, payloads: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored history with every station-day that has a usable payload replaced by its latest fetch.

    Stored rows of other station-days are kept once each (exact repeats
    dropped), sentinels unchanged.  Returns ``(history, quarantine)``.
    """
    latest = latest_payloads(payloads)
    fresh, quarantine = normalize_weather(latest, zones)
    kept = (stored_weather(stored).distinct()
            .join(replaced_days(latest, zones), ["airport_code", "req_day"], "left_anti"))
    return kept.unionByName(fresh), quarantine


def replaced_days(latest: DataFrame, zones: DataFrame) -> DataFrame:
    """Station-days whose latest usable payload replaces the stored rows (even with no observations)."""
    return latest.join(zones, "airport_code", "left_semi").select("airport_code", "req_day")


def pending_weather_requests(requests: DataFrame, weather_obs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Needed station-days with neither stored weather nor a usable fetched payload."""
    stored_days = weather_obs.select("airport_code", "req_day").distinct()
    keys = ["airport_code", "req_day"]
    return (requests.join(stored_days, keys, "left_anti")
            .join(usable_fetches(payloads), keys, "left_anti"))


# ---------------------------------------------------------------------------
# Hour pools and coverage


def accident_hours(acc: DataFrame) -> DataFrame:
    """Accidents with a station and a valid start, with the start cut to the hour."""
    return (acc.select("airport_code", hour_floor(first_datetime("start_time")).alias("hour"))
            .where(F.col("airport_code").isNotNull() & F.col("hour").isNotNull()))


def _with_hour(weather: DataFrame) -> DataFrame:
    return weather.withColumn("_hour", hour_floor("obs_time"))


def busy_hour_weather(weather: DataFrame, acc: DataFrame) -> DataFrame:
    """Observations in station-hours that had an accident; identical rows kept once."""
    hours = accident_hours(acc).select("airport_code", F.col("hour").alias("_hour")).distinct()
    return (_with_hour(weather).join(hours, ["airport_code", "_hour"], "left_semi")
            .select(*WEATHER_COLUMNS).distinct())


def quiet_hour_weather(weather: DataFrame, acc: DataFrame) -> DataFrame:
    """Observations in accident-free hours of stations with an accident that calendar month."""
    hours = accident_hours(acc)
    months = hours.select("airport_code", F.trunc(F.to_date("hour"), "month").alias("_month")).distinct()
    busy = hours.select("airport_code", F.col("hour").alias("_hour")).distinct()
    w = _with_hour(weather).withColumn("_month", F.trunc(F.to_date("obs_time"), "month"))
    return (w.join(months, ["airport_code", "_month"], "left_semi")
            .join(busy, ["airport_code", "_hour"], "left_anti")
            .select(*WEATHER_COLUMNS).distinct())


def weather_coverage(acc: DataFrame, weather_obs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per station: needed, stored and fetched station-days; accidents and those with weather that hour."""
    keys = ["airport_code", "req_day"]
    needed = weather_requests(acc)
    stored_days = weather_obs.select(*keys).distinct().withColumn("_stored", F.lit(True))
    fetched = usable_fetches(payloads).withColumn("_fetched", F.lit(True))
    days = (needed.join(stored_days, keys, "left").join(fetched, keys, "left")
            .groupBy("airport_code").agg(
                F.count(F.lit(1)).alias("days_needed"),
                F.count_if(F.col("_stored").isNotNull()).alias("days_stored"),
                F.count_if(F.col("_fetched").isNotNull()).alias("days_fetched")))
    obs_hours = (weather_obs.select("airport_code", hour_floor(parse_local_time("obs_time")).alias("hour"))
                 .where(F.col("hour").isNotNull()).distinct().withColumn("_w", F.lit(True)))
    # Accidents are counted per station-hour first, so the join meets
    # station-hours rather than accident rows.
    rows = (acc.where(F.col("airport_code").isNotNull())
            .groupBy("airport_code", hour_floor(first_datetime("start_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))
    per_station = (rows.join(obs_hours, ["airport_code", "hour"], "left")
                   .groupBy("airport_code").agg(
                       F.sum("n").alias("accidents"),
                       F.sum(F.when(F.col("_w").isNotNull(), F.col("n")).otherwise(0)).alias("accidents_with_weather")))
    out = per_station.join(days, "airport_code", "left")
    return out.select("airport_code",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("days_needed", "days_stored", "days_fetched")],
                      "accidents", "accidents_with_weather")


# ---------------------------------------------------------------------------
# Weather as a cause of accidents and as a source for their gaps


def condition_risk(weather: DataFrame, acc: DataFrame) -> DataFrame:
    """Per weather condition, the share of observed station-hours that had an accident.

    A station-hour counts once, under the last word of its earliest condition
    that is not blank.  ``relative_risk`` compares the share with that of all
    station-hours, and is NULL when none had an accident.
    """
    known = _with_hour(weather).where(F.col("airport_code").isNotNull() & F.col("_hour").isNotNull()
                                      & condition_token("condition").isNotNull())
    hours = known.groupBy("airport_code", "_hour").agg(F.min(F.struct("obs_time", "condition"))["condition"].alias("phrase"))
    busy = accident_hours(acc).select("airport_code", F.col("hour").alias("_hour")).distinct().withColumn("_busy", F.lit(1))
    counts = (hours.join(busy, ["airport_code", "_hour"], "left").groupBy(condition_token("phrase").alias("condition"))
              .agg(F.count(F.lit(1)).alias("num_hours"), F.count("_busy").alias("accident_hours")))
    # One row per condition is left, so the totals need no further shuffle of station-hours.
    everything = Window.partitionBy()
    overall = F.sum("accident_hours").over(everything) / F.sum("num_hours").over(everything)
    risk = F.col("accident_hours") / F.col("num_hours")
    return counts.select("condition", "num_hours", "accident_hours", risk.alias("risk"),
                         F.when(overall > 0, risk / overall).alias("relative_risk"))


def _present(col: str) -> Column:
    """A measure, or NULL where it is NaN or the mark of a missing value."""
    return F.when(~F.isnan(col) & (F.col(col) != MISSING), F.col(col))


def fill_accident_weather(acc: DataFrame, weather: DataFrame, minutes: int = 60) -> DataFrame:
    """Accidents with missing temperature, humidity or condition taken from their station's nearest report.

    Each missing field (NULL or NaN) takes the nearest value within
    ``minutes`` of the accident's start; ties go to the earlier report, then
    to the smaller value.  Fields without such a value stay as they are, and
    ``num_filled`` counts the filled ones.  Reports meet distinct station
    times, not accidents, so a busy station costs one row per minute.
    """
    sources = {"temperature_f": "temperature", "humidity_pct": "humidity", "weather_condition": "condition"}
    gap = {c: F.col(c).isNull() if c == "weather_condition" else F.col(c).isNull() | F.isnan(c) for c in sources}
    rows = acc.withColumn("_start", first_datetime("start_time"))
    reach = F.make_dt_interval(mins=F.lit(minutes))
    times = (rows.where((gap["temperature_f"] | gap["humidity_pct"] | gap["weather_condition"])
                        & F.col("airport_code").isNotNull() & F.col("_start").isNotNull())
             .select("airport_code", "_start").distinct()
             .withColumn("_hour", F.explode(F.sequence(hour_floor(F.col("_start") - reach), hour_floor(F.col("_start") + reach),
                                                       F.expr("interval 1 hour")))))
    reports = _with_hour(weather).select("airport_code", "_hour", "obs_time", _present("temperature").alias("temperature"),
                                         _present("humidity").alias("humidity"), "condition")
    apart = F.abs(F.timestamp_diff("SECOND", F.col("_start"), F.col("obs_time")))
    nearest = [F.min(F.when(F.col(s).isNotNull(), F.struct("_apart", "obs_time", F.col(s).alias("value"))))["value"].alias(f"_{c}")
               for c, s in sources.items()]
    found = (times.join(reports, ["airport_code", "_hour"]).withColumn("_apart", apart).where(F.col("_apart") <= minutes * 60)
             .groupBy("airport_code", "_start").agg(*nearest))
    filled = {c: gap[c] & F.col(f"_{c}").isNotNull() for c in sources}
    return rows.join(found, ["airport_code", "_start"], "left").select(
        *[F.when(filled[c], F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in sources else F.col(c) for c in acc.columns],
        sum((f.cast("int") for f in filled.values()), F.lit(0)).alias("num_filled"))
