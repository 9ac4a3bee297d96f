"""Column names, types and fixed vocabularies shared by every job.

Raw accident records carry 46 columns in a fixed order; readers bind them by
position and give them snake_case names.  Everything else in the library
refers to these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 46 raw accident columns in source order, with their Spark types.
ACCIDENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("source", T.StringType()),
    ("severity", T.IntegerType()),
    ("start_time", T.StringType()),
    ("end_time", T.StringType()),
    ("start_lat", T.DoubleType()),
    ("start_lng", T.DoubleType()),
    ("end_lat", T.DoubleType()),
    ("end_lng", T.DoubleType()),
    ("distance_mi", T.DoubleType()),
    ("description", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("county", T.StringType()),
    ("state", T.StringType()),
    ("zipcode", T.StringType()),
    ("country", T.StringType()),
    ("timezone", T.StringType()),
    ("airport_code", T.StringType()),
    ("weather_timestamp", T.StringType()),
    ("temperature_f", T.DoubleType()),
    ("wind_chill_f", T.DoubleType()),
    ("humidity_pct", T.DoubleType()),
    ("pressure_in", T.DoubleType()),
    ("visibility_mi", T.DoubleType()),
    ("wind_direction", T.StringType()),
    ("wind_speed_mph", T.DoubleType()),
    ("precipitation_in", T.DoubleType()),
    ("weather_condition", T.StringType()),
    ("amenity", T.BooleanType()),
    ("bump", T.BooleanType()),
    ("crossing", T.BooleanType()),
    ("give_way", T.BooleanType()),
    ("junction", T.BooleanType()),
    ("no_exit", T.BooleanType()),
    ("railway", T.BooleanType()),
    ("roundabout", T.BooleanType()),
    ("station", T.BooleanType()),
    ("stop", T.BooleanType()),
    ("traffic_calming", T.BooleanType()),
    ("traffic_signal", T.BooleanType()),
    ("turning_loop", T.BooleanType()),
    ("sunrise_sunset", T.StringType()),
    ("civil_twilight", T.StringType()),
    ("nautical_twilight", T.StringType()),
    ("astronomical_twilight", T.StringType()),
]

ACCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACCIDENT_FIELDS])
ACCIDENT_COLUMNS = [n for n, _ in ACCIDENT_FIELDS]

# The 13 road-feature flags, in source order.
FLAGS = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
]

# The nine flags drawn in the served road-feature bar chart.
CHARTED_FLAGS = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "stop", "traffic_signal",
]

# Columns the cleaning job removes before checking completeness.
CLEANING_DROPPED = [
    "id", "source", "end_time", "end_lat", "end_lng", "distance_mi", "description",
    "country", "timezone", "airport_code", "weather_timestamp", "civil_twilight",
    "nautical_twilight", "astronomical_twilight",
]
CLEANING_KEPT = [c for c in ACCIDENT_COLUMNS if c not in CLEANING_DROPPED]
DOUBLE_COLUMNS = {n for n, t in ACCIDENT_FIELDS if isinstance(t, T.DoubleType)}

# The 12 columns of a station weather observation (imperial units, local time).
WEATHER_FIELDS: list[tuple[str, T.DataType]] = [
    ("airport_code", T.StringType()),
    ("req_day", T.StringType()),
    ("obs_time", T.TimestampNTZType()),
    ("temperature", T.DoubleType()),
    ("dew_point", T.DoubleType()),
    ("humidity", T.DoubleType()),
    ("wind", T.StringType()),
    ("wind_speed", T.DoubleType()),
    ("wind_gust", T.DoubleType()),
    ("pressure", T.DoubleType()),
    ("precip_rate", T.DoubleType()),
    ("condition", T.StringType()),
]
WEATHER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WEATHER_FIELDS])
WEATHER_COLUMNS = [n for n, _ in WEATHER_FIELDS]
WEATHER_MEASURES = WEATHER_COLUMNS[3:11]

# A labelled site-hour: weather of the hour, the hour itself, road flags, the
# accident's own columns (NULL on label-0 rows), month and label.  Times stay
# text, as exported.
_ACCIDENT_TYPES = dict(ACCIDENT_FIELDS)
EXAMPLE_FIELDS: list[tuple[str, T.DataType]] = [
    *[("time", T.StringType()) if n == "obs_time" else (n, t) for n, t in WEATHER_FIELDS],
    ("start_hour2", T.StringType()),
    *[(n, t) for n, t in ACCIDENT_FIELDS if isinstance(t, T.BooleanType)],
    *[(n, _ACCIDENT_TYPES[n]) for n in (
        "id", "source", "severity", "start_time", "end_time", "start_lat", "start_lng", "end_lat", "end_lng",
        "distance_mi", "description", "street", "city", "county", "state", "zipcode", "country", "timezone")],
    ("month_y", T.IntegerType()),
    ("label", T.IntegerType()),
]
EXAMPLE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXAMPLE_FIELDS])

# The 25 weather-condition tokens the risk models know, in alphabetical order.
CONDITION_VOCABULARY = [
    "Cloud", "Cloudy", "Drizzle", "Dust", "Fair", "Fog", "Grains", "Hail", "Haze",
    "Mist", "Mix", "Nearby", "Precipitation", "Rain", "Shower", "Sleet", "Smoke",
    "Snow", "Squalls", "T-Storm", "Thunder", "Tornado", "Vicinity", "Whirlwinds",
    "Windy",
]


def condition_column(token: str) -> str:
    """Indicator column name of a condition token: 'T-Storm' -> 'condition_t_storm'."""
    return "condition_" + token.lower().replace("-", "_")


CONDITION_COLUMNS = [condition_column(t) for t in CONDITION_VOCABULARY]

# The 45 flat model features in sorted-name order.
TREE_FEATURES = sorted(
    ["temperature", "humidity", "start_lat", "start_lng", "month", "hour", "weekday"]
    + FLAGS
    + CONDITION_COLUMNS
)
