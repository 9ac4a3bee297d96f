"""CSV and text readers, the feature writer and small helpers: exact round trips of the stored tables."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from roadrisk.functions.geo import distance_ring
from roadrisk.operators import weather as W
from roadrisk.operators.features import union_aligned
from roadrisk.session import fresh_dir
from roadrisk.sources import files
from roadrisk.sources.tables import accidents, read_accidents, read_table


def _csv(df, path, **options):
    w = df.write.mode("overwrite").option("header", True)
    for k, v in options.items():
        w = w.option(k, v)
    w.csv(path)


def test_read_coordinates_many_parts(spark):
    base = fresh_dir(spark, "test-coords")
    os.makedirs(base.removeprefix("file:"))
    for i, lines in enumerate([["Start_Lat,Start_Lng,Other", "34.1,-118.2,x", "35,-117,y"],
                               ["Start_Lat,Start_Lng,Other", "bad,-118.5,z", "36.5,,w"]]):
        with open(os.path.join(base.removeprefix("file:"), f"part{i}.csv"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    got = sorted(rows_of(files.read_coordinates(spark, base)), key=repr)
    assert got == sorted([(34.1, -118.2), (35.0, -117.0), (None, -118.5), (36.5, None)], key=repr)


@pytest.mark.parametrize("break_", [" ", "\n"])
def test_raw_export_equals_the_stored_table(spark, odd, break_):
    """The headered export as spreadsheets write it: other column names, doubled quotes, commas and line breaks in text."""
    stored = accidents(spark, odd)
    # Made-up description with every character that needs quoting.
    table = stored.unionByName(stored.limit(1).withColumn("description", F.lit(f'He said "stop", then{break_}left\\ "'))).collect()
    path = fresh_dir(spark, "test-export").removeprefix("file:")
    os.makedirs(path)
    with open(f"{path}/export.csv", "w", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow([f"Column {i}" for i in range(len(stored.columns))])
        writer.writerows([["" if v is None else str(v) for v in row] for row in table])
    back = read_accidents(spark, path, fmt="csv", multi_line=break_ == "\n")
    assert back.schema == stored.schema
    # An empty field reads as null.
    expected = [tuple(None if v == "" else v for v in row) for row in table]
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, expected))


def test_read_labelled_round_trip_in_latin1(spark, sf0001):
    stored = read_table(spark, sf0001, "site_examples")
    # Made-up street name with a Latin-1 letter, to check the encoding.
    extra = stored.limit(1).withColumn("street", F.lit("Rue de l'Église"))
    table = stored.unionByName(extra)
    path = fresh_dir(spark, "test-labelled")
    _csv(table, path, encoding=files.EXAMPLE_ENCODING)
    back = files.read_labelled(spark, path)
    assert back.columns == table.columns
    assert sorted(map(repr, rows_of(back))) == sorted(map(repr, rows_of(table)))


def test_read_weather_round_trip(spark, sf0001):
    stored = read_table(spark, sf0001, "weather_obs")
    path = fresh_dir(spark, "test-weather-csv")
    _csv(stored, path)
    back = files.read_weather(spark, path)
    assert sorted(map(repr, rows_of(back))) == sorted(map(repr, rows_of(W.stored_weather(stored))))


def test_sequences_go_out_long_in_csv(spark):
    # Made-up sequences of two features over three steps.
    step = "struct<a:int,b:double>"
    seqs = spark.createDataFrame(
        [(1.0, 2.0, [(1, 0.5), (2, 1.5), (3, 2.5)], 1), (1.0, 3.0, [(4, 0.0), (5, 0.1), (6, 0.2)], 0)],
        f"start_lat double, start_lng double, steps array<{step}>, label int")
    path = fresh_dir(spark, "test-seq-csv")
    files.write_features(seqs, path, "csv", key=["start_lat", "start_lng"])
    back = spark.read.option("header", True).option("inferSchema", True).csv(path)
    assert back.columns == ["start_lat", "start_lng", "step", "a", "b", "label"]
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted([(1.0, 2.0, 0, 1, 0.5, 1), (1.0, 2.0, 1, 2, 1.5, 1), (1.0, 2.0, 2, 3, 2.5, 1),
                          (1.0, 3.0, 0, 4, 0.0, 0), (1.0, 3.0, 1, 5, 0.1, 0), (1.0, 3.0, 2, 6, 0.2, 0)])
    parquet = fresh_dir(spark, "test-seq-parquet")
    files.write_features(seqs, parquet)
    assert spark.read.parquet(parquet).count() == 2


def test_union_aligned_fills_missing_indicators(spark):
    a = spark.createDataFrame([(1, 1, "x")], "label int, condition_fair int, name string")
    b = spark.createDataFrame([(0, 1)], "label int, condition_rain int")
    got = union_aligned([a, b])
    assert got.columns == ["condition_fair", "condition_rain", "label", "name"]
    assert sorted(rows_of(got), key=repr) == sorted([(1, 0, 1, "x"), (0, 1, 0, None)], key=repr)


def test_distance_ring(spark):
    df = spark.createDataFrame([(0.2,), (0.5,), (0.7,), (1.5,), (1.6,), (None,)], "d double")
    got = [r[0] for r in df.select(distance_ring(F.col("d"))).collect()]
    assert got == [500, 500, 1000, 1500, None, None]
