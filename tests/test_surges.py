"""Accident waves and unusual weeks against their statements and plain loops."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from conftest import assert_same_rows, duck, duck_rows, rows_of
from roadrisk import sqlcheck
from roadrisk.operators import surges
from roadrisk.plans import reports as jobs

WAVE_ROWS = "airport_code string, start_time string, id string, severity int, weather_condition string"


@pytest.mark.parametrize("name", ["accident_waves", "unusual_weeks"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_surges_match_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of(getattr(jobs, name)(spark, data_dir)), duck_rows(duck(data_dir), sqlcheck.load(name)))


def test_waves_match_a_plain_loop(spark):
    """Made-up chains over several midnights, gaps of exactly the limit, repeated rows and unknown values."""
    rng, rows = random.Random(2), []
    for station in ("KA", "KB", "KC"):
        at = datetime(2020, 2, 27, 22)
        for i in range(200):
            at += timedelta(seconds=rng.choice([0, 60, 900, 1799, 1800, 1800, 1801, 7200] if station != "KC" else [1800]))
            rows.append((station, str(at), f"A-{station}{rng.randrange(i + 1)}", rng.choice([None, 1, 2, 3]), rng.choice([None, " ", "Fog", "Ice", "ice"])))
    rows += rows[:50] + [(None, "2020-03-01 00:00:00", "A-1", 1, "Fog"), ("KA", None, "A-2", 1, "Fog")]
    chains = []
    for row in sorted((r for r in rows if r[0] and r[1]), key=lambda r: r[:2]):
        t = datetime.fromisoformat(row[1])
        if not chains or chains[-1][0][0] != row[0] or t - datetime.fromisoformat(chains[-1][-1][1]) > timedelta(minutes=30):
            chains.append([])
        chains[-1].append(row)
    expected = []
    for chain in chains:
        ids = {r[2] for r in chain}
        if len(ids) >= 3:
            votes = {}
            for r in chain:
                if (r[4] or "").strip():
                    votes.setdefault(r[4], set()).add(r[2])
            expected.append((chain[0][0], datetime.fromisoformat(chain[0][1]), datetime.fromisoformat(chain[-1][1]), len(ids),
                             max((r[3] for r in chain if r[3]), default=None), min(votes, key=lambda c: (-len(votes[c]), c), default=None)))
    found = rows_of(surges.accident_waves(spark.createDataFrame(rows, WAVE_ROWS).repartition(5)))
    assert_same_rows(found, expected)
    assert max(end - start for _, start, end, *_ in expected) > timedelta(days=3)


def test_a_surge_is_flagged_and_one_outlier_does_not_move_the_baseline(spark):
    def week(number: int, accidents: int, county: str):
        monday = date(2018, 1, 1) + timedelta(weeks=number)
        return [("TX", county, f"A-{county}{number}-{i}", f"{monday + timedelta(days=i % 7)} 23:59:59") for i in range(accidents)]

    rows = [r for n in range(60) for r in week(n, {20: 90, 55: 12}.get(n, 2 if n % 2 else 4), "steady")]
    rows += week(0, 1, "new") + week(51, 50, "new") + week(52, 5, "new") + week(60, 4, "new") + week(3, 1, "late") + week(54, 9, "late")
    found = surges.unusual_weeks(spark.createDataFrame(rows + rows[:300], "state string, county string, id string, start_time string"))
    assert sorted(map(tuple, found.collect())) == [
        ("TX", "new", date(2018, 12, 31), 5, 0.0, 0.0), ("TX", "steady", date(2019, 1, 21), 12, 3.0, 1.0)]
