"""Traffic disruption against its statement and a plain count of open accidents."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from conftest import assert_same_rows, duck, duck_rows, rows_of
from roadrisk import sqlcheck
from roadrisk.operators.disruption import traffic_disruption
from roadrisk.plans import reports as jobs

ROWS = "state string, county string, id string, start_time string, end_time string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_disruption_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of(jobs.traffic_disruption(spark, data_dir)), duck_rows(duck(data_dir), sqlcheck.load("traffic_disruption")))


def test_disruption_matches_a_plain_count(spark):
    """Made-up accidents that touch, overlap over midnights and last for years, with repeated and unreadable rows."""
    rng, rows = random.Random(4), []
    for county in ("Kent", "Lake", "Polk"):
        for i in range(150):
            start = datetime(2020, 12, 30, 20) + timedelta(minutes=10 * rng.randrange(900))
            rows.append(("DE", county, f"A-{i}", str(start), str(start + timedelta(minutes=rng.choice([10, 10, 20, 95, 3000, 900000])))))
    expected = []
    for county in ("Kent", "Lake", "Polk"):
        spells = [(datetime.fromisoformat(r[3]), datetime.fromisoformat(r[4])) for r in rows if r[1] == county]
        lengths = sorted((b - a).total_seconds() / 60 for a, b in spells)
        most, since = min((-sum(a <= at < b for a, b in spells), at) for at, _ in spells)
        expected.append(("DE", county, 150, lengths[74], lengths[134], -most, since))
    odd = [("DE", None, "A-1", "2021-01-01 00:00:00", "2021-01-02 00:00:00"), ("DE", "Kent", "A-2", "2021-01-01 00:00:00", "N/A"),
           ("DE", "Kent", "A-3", "2021-01-01 00:00:00", "2021-01-01 00:00:00"), ("DE", "Sussex", "A-4", None, "2021-01-01 00:00:00")]
    found = traffic_disruption(spark.createDataFrame(rows + rows[:70] + odd, ROWS).repartition(5))
    assert_same_rows(rows_of(found), expected)


def test_an_end_does_not_overlap_a_start(spark):
    rows = [("DE", "Kent", "A-1", "2021-01-01 23:00:00", "2021-01-02 00:00:00"), ("DE", "Kent", "A-2", "2021-01-02 00:00:00", "2021-01-02 00:00:30")]
    assert rows_of(traffic_disruption(spark.createDataFrame(rows, ROWS))) == [("DE", "Kent", 2, 0.5, 60.0, 1, datetime(2021, 1, 1, 23))]
    assert traffic_disruption(spark.createDataFrame([], ROWS)).count() == 0
