"""Cleaning job, its audit and the one-scan report suite."""

from __future__ import annotations

import csv
import glob
import io
import os

from pyspark.sql import functions as F
from roadrisk.operators import report_suite as S
from roadrisk.plans import report_suite
from roadrisk.plans import reports as report_jobs
from roadrisk.session import fresh_dir
from roadrisk.sources.tables import accidents


def _formatted(df):
    out = []
    for r in df.collect():
        vals = list(r)
        keys = [None if v is None else (str(v).lower() if isinstance(v, bool) else str(v)) for v in vals[:-1]]
        keys += [None] * (2 - len(keys))
        out.append((keys[0], keys[1], vals[-1]))
    return out


def test_report_suite_equals_each_report(spark, odd):
    out = fresh_dir(spark, "test-suite")
    suite = report_suite.report_suite(spark, odd, out=out)
    rows = suite.collect()
    path = out[len("file:"):] if out.startswith("file:") else out
    for name in S.REPORTS:
        mine = [(r["key1"], r["key2"], r["num_accidents"]) for r in rows if r["report"] == name]
        expected = _formatted(getattr(report_jobs, name)(spark, odd))
        assert mine == expected, name
        files = glob.glob(f"{path}/report={name}/part-*")
        assert len(files) == 1
        with open(files[0], newline="") as fh:
            lines = list(csv.reader(fh))
        assert lines[0] == getattr(report_jobs, name)(spark, odd).columns
        assert [(x[:-1], int(x[-1])) for x in lines[1:]] == [
            (["" if k is None else k for k in m[:len(lines[0]) - 1]], m[2]) for m in mine]


def test_report_files_hold_any_text_and_replace_earlier_ones(spark, odd):
    """Made-up places with quotes, line breaks and blanks; the files are read back and parsed."""
    cities = ['New, York', 'say "hi"', "two\nlines", "\r", '"', "", " blank ", "Zürich", "x" * 50_000 + '"\n' * 9000, None, "last"]
    schema = accidents(spark, odd).schema
    rows = [{"city": c, "state": "NY", "severity": 2, "amenity": i > 3} for i, c in enumerate(cities) for _ in range(12 - i)]
    table = S.report_table(S.report_aggregate(spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)))
    path = fresh_dir(spark, "test-files")
    report_suite.write_reports(table.withColumn("key1", F.lit("old")), path)
    report_suite.write_reports(table, path)
    lines = sorted(report_suite.read_report_files(spark, path).collect())
    text = {name: [r.text for r in lines if r.report == name] for name in S.REPORTS}
    assert sum(map(len, text.values())) == len(lines)
    assert all([r.line_no for r in lines if r.report == name] == list(range(1, len(text[name]) + 1)) for name in S.REPORTS)
    assert text["count_by_year"] == ["year,num_accidents"]
    assert text["count_by_state"] == ["state,num_accidents", "NY,77"]
    assert text["road_feature_counts"] == ["feature,value,num_accidents", "amenity,false,42", "amenity,true,35"]
    csv.field_size_limit(1 << 20)
    parsed = [next(csv.reader(io.StringIO(t, newline=""))) for t in text["count_by_city"]]
    assert parsed[1:] == [[c, str(12 - i)] for i, c in enumerate(cities) if c is not None]
    assert text["count_by_city"][1:8] == ['"New, York",12', '"say ""hi""",11', '"two\nlines",10', '"\r",9', '"""",8', '"",7', " blank ,6"]
