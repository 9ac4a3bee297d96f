"""Weather and labelling jobs against their DuckDB statements, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from roadrisk.operators import labelling
from roadrisk.operators import weather as W


def _close(actual, expected, tol=0.0100001):
    assert len(actual) == len(expected)

    def key(r):
        return tuple("" if v is None else (f"{v:.0f}" if isinstance(v, float) else str(v)) for v in r)

    for a, e in zip(sorted(actual, key=key), sorted(expected, key=key)):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol, (a, e)
            else:
                assert x == y, (a, e)


def _payload(spark, code, day, fetched, observations, raw=None):
    body = raw if raw is not None else json.dumps({"metadata": {}, "observations": observations})
    return (code, day, fetched, body)


def test_local_time_and_units(spark):
    # Made-up responses: 2016-07-15 12:00 UTC at a Central station; one observation lacks keys.
    t = int(dt.datetime(2016, 7, 15, 12, 0, tzinfo=dt.timezone.utc).timestamp())
    rows = [_payload(spark, "K1", "20160715", dt.datetime(2023, 1, 1),
                     [{"valid_time_gmt": t, "temp": 0, "dewPt": None, "rh": 50, "wdir_cardinal": "CALM",
                       "wspd": 0, "gust": None, "pressure": 1000, "precip_hrly": 0, "wx_phrase": "Fair"},
                      {"valid_time_gmt": t + 3600}]),
            _payload(spark, "K1", "20160716", dt.datetime(2023, 1, 1), None, raw='{"metadata":{}}'),
            _payload(spark, "K1", "20160717", dt.datetime(2023, 1, 1), None, raw='{"observations":[{"temp'),
            _payload(spark, "K9", "20160717", dt.datetime(2023, 1, 1), [{"valid_time_gmt": t}])]
    payloads = spark.createDataFrame(rows, "airport_code string, req_day string, fetched_at timestamp, body string")
    zones = spark.createDataFrame([("K1", "US/Central")], "airport_code string, timezone string")
    obs, quarantine = W.normalize_weather(payloads, zones)
    got = sorted(obs.collect(), key=lambda r: r["obs_time"])
    assert got[0]["obs_time"] == dt.datetime(2016, 7, 15, 7, 0)
    assert (got[0]["temperature"], got[0]["dew_point"], got[0]["wind_speed"], got[0]["wind_gust"]) == (32.0, None, 0.0, 0.0)
    assert got[0]["pressure"] == 29.53 and got[0]["precip_rate"] == 0.0
    assert got[1]["temperature"] is None and got[1]["wind_gust"] == 0.0
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["malformed_json", "no_observations", "unknown_station_zone"]
    fixed, _ = W.normalize_weather(payloads, zones, fixed_offsets=True, zero_is_missing=True)
    first = sorted(fixed.collect(), key=lambda r: r["obs_time"])[0]
    assert first["obs_time"] == dt.datetime(2016, 7, 15, 6, 0)
    assert (first["temperature"], first["dew_point"], first["wind_speed"], first["wind_gust"]) == (-1000.0, -1000.0, -1000.0, 0.0)
    assert all(r["pressure"] is not None and r["pressure"] != 0 for r in fixed.collect())


ACC = ("id string, airport_code string, start_time string, start_lat double, start_lng double, "
       "end_lat double, end_lng double, amenity boolean, bump boolean, crossing boolean, give_way boolean, "
       "junction boolean, no_exit boolean, railway boolean, roundabout boolean, station boolean, stop boolean, "
       "traffic_calming boolean, traffic_signal boolean, turning_loop boolean")


def _acc(spark, rows):
    full = [(i, code, t, lat, lng, lat, lng, *([False] * 13)) for i, code, t, lat, lng in rows]
    return spark.createDataFrame(full, ACC)


def _weather(spark, rows):
    data = [(code, t[:10].replace("-", ""), dt.datetime.fromisoformat(t), 50.0, 40.0, 60.0, "N", 5.0, 0.0, 30.0, 0.0, "Fair")
            for code, t in rows]
    return spark.createDataFrame(
        data, "airport_code string, req_day string, obs_time timestamp_ntz, temperature double, dew_point double, "
              "humidity double, wind string, wind_speed double, wind_gust double, pressure double, "
              "precip_rate double, condition string")


def test_one_site_two_accident_hours(spark):
    # Made-up site with accidents at 08:10 and 17:20 and weather at 08:53, 12:53 and 17:53.
    acc = _acc(spark, [("A-1", "K1", "2016-03-01 08:10:00", 1.0, 1.0), ("A-2", "K1", "2016-03-01 17:20:00", 1.0, 1.0)])
    weather = _weather(spark, [("K1", "2016-03-01 08:53:00"), ("K1", "2016-03-01 12:53:00"), ("K1", "2016-03-01 17:53:00")])
    pos = sorted(r["start_hour"].hour for r in labelling.positive_examples(acc, weather).collect())
    assert pos == [8, 17]
    pool = labelling.weather_pool(weather, acc)
    neg = sorted(r["hour"].hour for r in labelling.negative_examples(acc, pool).collect())
    assert neg == [12]
    kept = sorted(r["hour"].hour for r in labelling.negative_examples(acc, pool, exclude_positive=False).collect())
    assert kept == [8, 12, 17]


def test_sites_sharing_a_station(spark):
    # Made-up sites A and B of one station, accidents at 08:10 and 09:10, weather in both hours.
    acc = _acc(spark, [("A-1", "K1", "2016-03-01 08:10:00", 1.0, 1.0), ("A-2", "K1", "2016-03-01 09:10:00", 2.0, 2.0)])
    weather = _weather(spark, [("K1", "2016-03-01 08:53:00"), ("K1", "2016-03-01 09:53:00")])
    neg = labelling.negative_examples(acc, labelling.weather_pool(weather, acc))
    got = sorted((r["start_lat"], r["hour"].hour) for r in neg.collect())
    assert got == [(1.0, 9), (2.0, 8)]


def _reason(body, code, zoned):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if doc is None:
        return "malformed_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("observations"), list):
        return "no_observations"
    if code not in zoned:
        return "unknown_station_zone"
    return None


def _history(spark, data_dir):
    acc = spark.read.parquet(f"{data_dir}/accident_raw.parquet")
    weather = W.upsert_weather_history(spark.read.parquet(f"{data_dir}/weather_obs.parquet"),
                                       spark.read.parquet(f"{data_dir}/weather_payload.parquet"), W.station_timezones(acc))[0]
    return [r for r in weather.collect() if r.airport_code and r.obs_time], acc


def _start(row):
    for text in re.findall(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", row.start_time or ""):
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            pass
    return None


def _rounded(value):
    return round(value, 6) if isinstance(value, float) else value
