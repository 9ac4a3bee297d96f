"""Row shuffles, running sums and ranking quality against plain versions, on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from roadrisk.operators import sampling


def test_shuffle_scatters_equal_rows_and_keeps_odd_values(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES", 7)
    rows = [("a", None, 0.0)] * 100 + [(None, "a", -0.0)] * 60 + [("b", "c", math.nan), ("b", "c", None), ("", "", 1e-300)]
    table = spark.createDataFrame(rows, "x string, y string, z double").repartition(3)
    found = sorted(sampling.shuffle_rows(table).collect(), key=lambda r: r.position)
    assert [r.position for r in found] == list(range(1, 164))
    assert Counter(str(tuple(r[:-1])) for r in found) == Counter(map(str, rows))
    half = sum(r.x == "a" for r in found[:80])
    assert 30 < half < 70
    assert sampling.shuffle_rows(table.limit(0)).collect() == []
