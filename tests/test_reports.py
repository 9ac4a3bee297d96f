"""Reports against their DuckDB statements, on the clean and the odd tables."""

from __future__ import annotations

import pytest
from roadrisk.operators import reports as R

ORDERED = [
    "count_by_year", "count_by_month", "count_by_year_month", "count_by_weekday",
    "count_by_year_weekday", "count_by_hour", "count_by_year_hour", "count_by_severity",
    "count_by_state", "count_by_city", "count_by_county", "count_by_condition",
    "count_by_daylight", "top_conditions", "severity_in_top_states", "severity_in_top_cities",
    "latitude_histogram", "longitude_histogram", "temperature_histogram",
    "wind_chill_histogram", "humidity_histogram", "pressure_histogram",
    "visibility_histogram", "wind_speed_histogram", "precipitation_histogram",
    "state_markers",
]
UNORDERED = ["time_profile", "road_feature_counts", "road_feature_totals"]


STARTS = ["2016-02-08 05:46:00", "2016-02-08 05:10:00.000000000", "2017-02-05 23:00:00", "2016-13-01 00:00:00 2022-12-31 00:30:00",
          "2023-01-01 00:00:00", "unknown", None]


def _accidents(spark, rows):
    return spark.createDataFrame(rows, "start_time string, temperature_f double, wind_chill_f double, "
                                       "humidity_pct double, visibility_mi double")


def test_year_comparison_matches_years_by_key(spark):
    acc = _accidents(spark, [(s, None, None, None, None) for s in STARTS])

    def shown(part):
        return {(r["position"], r["label"]): [r[f"y{y}"] for y in range(2016, 2023)]
                for r in R.year_comparison(acc, part).collect()}

    none = [0] * 7
    for part, size, expected in [
        ("month", 12, {(2, "February"): [2, 1, 0, 0, 0, 0, 0], (12, "December"): [0, 0, 0, 0, 0, 0, 1]}),
        ("weekday", 7, {(2, "Monday"): [2, 0, 0, 0, 0, 0, 0], (1, "Sunday"): [0, 1, 0, 0, 0, 0, 0],
                        (7, "Saturday"): [0, 0, 0, 0, 0, 0, 1]}),
        ("hour", 24, {(5, "5"): [2, 0, 0, 0, 0, 0, 0], (23, "23"): [0, 1, 0, 0, 0, 0, 0], (0, "0"): [0, 0, 0, 0, 0, 0, 1]}),
    ]:
        table = shown(part)
        assert len(table) == size
        assert {k: v for k, v in table.items() if v != none} == expected


def test_report_series_aligns_labels_and_counts(spark):
    acc = _accidents(spark, [("2017-01-01 00:00:00", 71.0, -5.0, 100.0, 0.5), ("2016-01-01 00:00:00", 79.9, 500.0, 10.0, 80.0),
                             ("2016-05-01 00:00:00", 101.0, None, 11.0, 10.0), ("none", None, None, None, None)])
    assert [(r["report"], r["labels"], r["counts"]) for r in R.report_series(acc).collect()] == [
        ("year", ["2016", "2017"], [2, 1]),
        ("temperature", ["70", "100"], [2, 1]),
        ("wind_chill", ["-10"], [1]),
        ("humidity", ["1", "11", "91"], [1, 1, 1]),
        ("visibility", ["0", "10", "50+"], [1, 1, 1]),
    ]
