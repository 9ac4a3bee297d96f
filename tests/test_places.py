"""Place and hotspot jobs against their DuckDB statements, plus sampling properties."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, duck_rows, rows_of
from roadrisk import sqlcheck
from roadrisk.plans import places as jobs

WITH_SQL = ["zip_table", "geocode_zip", "nearby_accidents", "grid_cells", "top_hotspots",
            "densest_rows", "cell_density", "rank_cells", "merge_duplicate_reports", "adaptive_cells",
            "significant_hotspots"]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_place_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    actual = rows_of(getattr(jobs, name)(spark, data_dir))
    expected = duck_rows(duck(data_dir), sqlcheck.load(name))
    assert actual
    assert_same_rows(actual, expected)


def test_sample_per_cell_sizes_and_seed(spark, odd):
    df = jobs.sample_per_cell(spark, odd).cache()
    per_cell = {(r["cell_lat"], r["cell_lng"]): (r["n"], r["size"]) for r in
                df.groupBy("cell_lat", "cell_lng").agg(F.count("*").alias("n"),
                                                       F.max("cell_count").alias("size")).collect()}
    truth = duck(odd).sql("""
        SELECT CAST(round(start_lat / 0.005::DOUBLE) AS BIGINT), CAST(round(start_lng / 0.005::DOUBLE) AS BIGINT),
               count(*) FROM accident_raw WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL GROUP BY 1, 2
    """).fetchall()
    assert len(per_cell) == len(truth)
    for la, ln, size in truth:
        assert per_cell[(la, ln)] == (min(10, size), size)
    again = jobs.sample_per_cell(spark, odd)
    assert sorted(rows_of(df)) == sorted(rows_of(again))


def test_approx_distinct_sites_within_bounds(spark, sf001):
    approx = dict(rows_of(jobs.approx_distinct_sites_by_state(spark, sf001)))
    exact = dict(duck(sf001).sql("""
        SELECT state, count(DISTINCT (start_lat, start_lng)) FROM accident_raw
        WHERE state IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL GROUP BY 1
    """).fetchall())
    assert approx.keys() == exact.keys()
    for s, n in exact.items():
        tol = 0.05 * n if n >= 1000 else max(0.10 * n, 5)
        assert abs(approx[s] - n) <= tol, s


def test_approx_quantiles_rank_error(spark, odd):
    out = rows_of(jobs.approx_measure_quantiles(spark, odd))
    con = duck(odd)
    assert {m for m, _, _ in out} == {"temperature_f", "humidity_pct", "pressure_in", "visibility_mi",
                                      "wind_speed_mph", "precipitation_in"}
    for measure, q, value in out:
        vals = sorted(v for (v,) in con.sql(
            f"SELECT {measure} FROM accident_raw WHERE {measure} IS NOT NULL AND NOT isnan({measure})").fetchall())
        n = len(vals)
        import math
        target = math.ceil(q * n)
        lo = sum(1 for v in vals if v < value) + 1
        hi = sum(1 for v in vals if v <= value)
        assert value in vals
        assert min(abs(r - target) for r in (lo, hi, max(lo, min(hi, target)))) <= 0.01 * n + 1
