"""Feature tables: statements where the result is fixed, properties where rows are chosen at random."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import  rows_of
from roadrisk.operators import features as FE
from roadrisk.operators.sampling import split_train_test
from roadrisk.schema import TREE_FEATURES


def test_condition_tokens(spark):
    # Made-up phrases, one with a trailing blank and one outside the vocabulary.
    df = spark.createDataFrame([("Light Rain / Windy",), ("Thunder ",), ("Sunny",), (None,)], "condition string")
    toks = [r[0] for r in df.select(FE.condition_token("condition")).collect()]
    assert toks == ["Windy", "Thunder", "Sunny", None]
    ind = df.select(*FE.condition_indicators(FE.condition_token("condition"))).collect()
    assert ind[0]["condition_windy"] == 1 and sum(ind[0]) == 1
    assert ind[1]["condition_thunder"] == 1
    assert sum(ind[2]) == 0 and sum(ind[3]) == 0


def test_cyclic_hours_differ(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0), 0), (dt.datetime(2020, 1, 1, 23), 0)],
                               "ts timestamp_ntz, label int")
    df = df.select("ts", "label", *[F.lit(0.0).alias(c) for c in ("temperature", "humidity", "start_lat", "start_lng")],
                   *[F.lit(False).alias(f) for f in FE.FLAGS], F.lit("Fair").alias("condition"))
    open_rows = FE.network_columns(df).select("hour_sin", "hour_cos").collect()
    assert open_rows[0] != open_rows[1]
    closed = FE.network_columns(df, closed_period=True).select("hour_sin", "hour_cos").collect()
    assert closed[0]["hour_cos"] == pytest.approx(closed[1]["hour_cos"])


@pytest.mark.parametrize("round_up,expected", [(True, 3), (False, 2)])
def test_split_sizes(spark, round_up, expected):
    df = spark.range(25).withColumnRenamed("id", "x")
    out = split_train_test(df, 0.1, round_up=round_up)
    assert out.where("split = 'test'").count() == expected
    assert out.count() == 25


def test_runs_break_on_repeats(spark):
    # Made-up sites: one at hours 1, 2, 3, 5; one at 6, 7; one at 1, 2, 2, 3.
    base = dict(time="2020-01-01 00:00:00", temperature=50.0, humidity=50.0, condition="Fair", label=0)
    rows = []
    for lat, hours in ((1.0, [1, 2, 3, 5]), (2.0, [6, 7]), (3.0, [1, 2, 2, 3])):
        for h in hours:
            rows.append({**base, "start_lat": lat, "start_lng": 0.0,
                         "start_hour2": f"2020-01-01 {h:02d}:00:00", **{f: False for f in FE.FLAGS}})
    df = spark.createDataFrame(rows)
    got = [(r["start_lat"], r["end_hour"].hour) for r in FE.consecutive_hours(df).collect()]
    assert got == [(1.0, 3)]


def test_condition_aliases_and_site_columns_once(spark):
    row = spark.createDataFrame([("Blowing Sand",), ("Fair / Windy ",), ("  ",), (None,)], "c string")
    assert rows_of(row.select(FE.condition_token("c", {"Sand": "Dust"}))) == [("Dust",), ("Windy",), (None,), (None,)]
    steps = [tuple(100 * step + i for i in range(len(TREE_FEATURES))) for step in range(3)]
    shape = ", ".join(f"{c}: int" for c in TREE_FEATURES)
    seqs = spark.createDataFrame([(steps, 1)], f"steps array<struct<{shape}>>, label int")
    once = FE.flatten_sequences(seqs, static_once=True)
    assert len(once.columns) == 15 + 3 * 30 + 1
    flat = once.first()
    assert flat["start_lat"] == TREE_FEATURES.index("start_lat")
    assert flat["s2_hour"] == 200 + TREE_FEATURES.index("hour")
