"""Incidents, adaptive cells and hotspot scores against plain versions, on made-up accidents."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from roadrisk.operators import areas, incidents
from roadrisk.operators.components import smallest_connected

SCHEMA = "id string, start_time string, start_lat double, start_lng double"


def kilometres(a, b):
    (lat1, lng1), (lat2, lng2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def all_pairs(rows) -> dict[str, tuple[str, int]]:
    """Incidents by comparing every row with every other."""
    group = {r[0]: {r[0]} for r in rows}
    usable = [r for r in rows if r[1] and r[2] is not None and not math.isnan(r[2])]
    times = [datetime.fromisoformat(r[1]) for r in usable]
    for i, a in enumerate(usable):
        for j, b in enumerate(usable[:i]):
            if abs(times[i] - times[j]) <= timedelta(minutes=10) and kilometres(a[2:], b[2:]) <= 0.25:
                if group[a[0]] is not group[b[0]]:
                    group[a[0]] |= group[b[0]]
                    for k in group[b[0]]:
                        group[k] = group[a[0]]
    return {k: (min(g), len(g)) for k, g in group.items()}


@pytest.mark.parametrize("centre", [(34.0, -118.0), (0.0, 0.0), (65.0, 180.0), (89.999, 10.0)])
def test_incidents_match_all_pairs(spark, centre):
    """Dense starts around midnight, grid lines, the date line and a pole; ids with several rows; unusable rows."""
    rng = random.Random(str(centre))
    midnight = datetime(2020, 1, 1)
    rows = []
    for i in range(250):
        lat, lng = centre[0] + rng.uniform(-0.012, 0.012), centre[1] + rng.uniform(-0.012, 0.012) / math.cos(math.radians(centre[0]))
        lat, lng = min(lat, 90.0), (lng + 180) % 360 - 180
        rows.append((f"A-{rng.randrange(230)}", str(midnight + timedelta(seconds=rng.randrange(-6000, 6000))), lat, lng))
    rows += rows[:20] + [(f"A-9{i}", t, x, centre[1]) for i, (t, x) in enumerate(
        [(None, 1.0), ("no date", 1.0), ("2020-01-01 00:00:00", math.nan), ("2020-01-01 00:00:00", None), ("2020-01-01 00:00:00", math.inf)])]
    found = incidents.merge_duplicate_reports(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = all_pairs([(k, None if t == "no date" else t, x, y) for k, t, x, y in rows if x is None or not math.isinf(x)] + [("A-94", None, None, None)])
    assert {r.id: (r.incident_id, r.num_ids) for r in found} == expected
    assert len(found) == len(expected) and any(n > 2 for _, n in expected.values())


def test_both_limits_are_inclusive_and_reach_over_slots(spark):
    rows = [("A-1", "2020-01-01 23:55:00", 10.0, 20.0), ("A-2", "2020-01-02 00:05:00", 10.0, 20.0), ("A-3", "2020-01-02 00:15:01", 10.0, 20.0),
            ("A-10", "2020-01-01 23:55:00", 50.0, 20.0), ("A-9", "2020-01-01 23:55:00", 50.0 + 0.2499 / 111.19492664, 20.0)]
    found = incidents.merge_duplicate_reports(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: (r.incident_id, r.num_ids) for r in found} == {
        "A-1": ("A-1", 2), "A-2": ("A-1", 2), "A-3": ("A-3", 1), "A-10": ("A-10", 2), "A-9": ("A-10", 2)}


def test_one_place_and_time_with_very_many_reports_sends_no_pairs(spark):
    rows = [(f"A-{i}", "2020-01-01 00:00:00", 10.0, 20.0) for i in range(5000)]
    acc = spark.createDataFrame(rows, SCHEMA)
    assert incidents.incident_links(acc).count() == 5000
    assert incidents.merge_duplicate_reports(acc).select("incident_id", "num_ids").distinct().collect() == [("A-0", 5000)]


def test_long_chains_and_stars_are_one_group(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(200)]
    star = [("s0", f"s{i}") for i in range(1, 50)] + [("s5", "s5"), ("s1", "s0")]
    found = smallest_connected(spark.createDataFrame(chain + star, "id string, other string")).collect()
    assert {r.id: r.smallest for r in found} == {**{f"n{i:03}": "n000" for i in range(1, 201)}, **{f"s{i}": "s0" for i in range(1, 50)}}


def quartered(points, most, deepest, level=0, south=-90.0, west=-180.0):
    """Final cells by splitting one after the other."""
    height, width = 180 / 2 ** level, 360 / 2 ** level
    if not points:
        return []
    if len(points) <= most or level == deepest:
        return [(level, south, west, south + height, west + width, len(points))]
    parts = {}
    for lat, lng in points:
        parts.setdefault((lat >= south + height / 2, lng >= west + width / 2), []).append((lat, lng))
    return [cell for (up, right), part in parts.items()
            for cell in quartered(part, most, deepest, level + 1, south + up * height / 2, west + right * width / 2)]


@pytest.mark.parametrize("most, deepest", [(1, 6), (5, 20), (1000, 8)])
def test_adaptive_cells_match_recursive_splitting(spark, most, deepest):
    rng = random.Random(most)
    points = [(rng.gauss(40, 3), rng.gauss(-100, 3)) for _ in range(300)] + [(10.0, 10.0)] * 8
    points += [(a, b) for a in (-90.0, 90.0, 0.0, -1e-17, 45.0) for b in (-180.0, 180.0, 0.0, -1e-17, 90.0)]
    off = [(91.0, 0.0), (0.0, -181.0), (math.nan, 0.0), (0.0, math.nan), (None, 0.0)]
    acc = spark.createDataFrame(points + off, "start_lat double, start_lng double")
    assert sorted(map(tuple, areas.adaptive_cells(acc, most, deepest).collect())) == sorted(quartered(points, most, deepest))


def test_a_planted_cluster_ranks_first_and_uniform_cells_give_none(spark):
    even = [(f"A-{i}", None, 30 + 0.02 * (i % 20), -90 + 0.02 * (i // 20)) for i in range(400)]
    assert areas.significant_hotspots(spark.createDataFrame(even, SCHEMA)).collect() == []
    assert areas.significant_hotspots(spark.createDataFrame(even[:1], SCHEMA)).collect() == []
    assert areas.significant_hotspots(spark.createDataFrame([], SCHEMA)).collect() == []
    planted = even + [("A-0", None, 30.2 + 0.02 * a, -89.8 + 0.02 * b) for a in (-1, 0, 1) for b in (-1, 0, 1) for _ in range(5)]
    first = max(areas.significant_hotspots(spark.createDataFrame(planted, SCHEMA)).collect(), key=lambda r: r.z_score)
    assert (first.cell_lat, first.cell_lng, first.num_nearby) == (1510, -4490, 54)
