"""Drift, outcomes, city boxes and open spans against plain Python, with odd and empty inputs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashcast.operators.drift import feature_drift
from crashcast.operators.overlaps import DAY, daily_peaks
from crashcast.operators.places import with_located_city
from crashcast.operators.running import with_running_totals


def test_running_totals_of_a_hot_group(spark):
    chosen = random.Random(1)
    rows = [("hot" if i % 10 else f"g{i}", i, chosen.randrange(5)) for i in range(900)]
    got = with_running_totals(spark.createDataFrame(rows, "name string, place int, n long"), "name", "place", ["n"])
    for r in got.collect():
        assert r["n_upto"] == sum(n for name, place, n in rows if name == r["name"] and place <= r["place"])
    assert got.count() == len(rows)


def test_drift_of_missing_and_unseen_values(spark):
    old = spark.createDataFrame([(1.0, "a", None), (2.0, "a", None), (math.nan, "b", None), (None, None, None)], "x double, v string, w string")
    new = spark.createDataFrame([(2.0, "b", "k"), (5.0, "c", "k")], "x double, v string, w string")
    compare = lambda a, b: {r["feature"]: tuple(r)[1:] for r in feature_drift(a, b, {"x": F.col("x")}, {"v": F.col("v"), "w": F.col("w")}).collect()}
    found = compare(old, new)
    assert found["x"] == (0.5, 0.0, 0.5, None)
    assert found["v"] == pytest.approx((0.25, 0.0, (2 / 3 + 1 / 6 + 1 / 2) / 2, 0.5))
    assert found["w"] == (1.0, 0.0, None, None)
    assert compare(old, new.limit(0))["v"] == (0.25, None, None, None)
    assert set(compare(old.limit(0), new.limit(0)).values()) == {(None,) * 4}


def test_smallest_box_wins_wherever_it_lies(spark):
    inf, nan = math.inf, math.nan
    cities = [("Wide", "W", -inf, inf, -inf, inf), ("Big", "B", 10.0, 14.0, -5.5, 3.0), ("b", "1", 11.0, 12.0, 0.0, 1.0),
              ("a", "2", 11.5, 12.5, 0.0, 1.0), ("Point", "P", 13.0, 13.0, 2.0, 2.0), ("Broken", "X", nan, 20.0, 0.0, 9.0),
              ("Swapped", "Y", 14.0, 10.0, 0.0, 1.0), ("Pole", "N", 89.5, 90.0, 170.0, 180.0)]
    table = spark.createDataFrame(cities, "city string, state string, lat_min double, lat_max double, lng_min double, lng_max double")
    chosen = random.Random(2)
    points = [(11.5, 1.0), (12.0, 0.0), (13.0, 2.0), (10.0, -5.5), (90.0, 180.0), (nan, 1.0), (None, 1.0), (500.0, 1.0)]
    points += [(chosen.uniform(9, 15), chosen.uniform(-6, 4)) for _ in range(200)] + [(11.5, 1.0)]

    def best(x, y):
        if x is None or math.isnan(x):
            return None
        held = [((b - a) * (d - c), city) for city, _, a, b, c, d in cities if a <= x <= b and c <= y <= d]
        return min(held)[1] if held else None

    got = with_located_city(spark.createDataFrame(points, "start_lat double, start_lng double"), table)
    assert Counter(r["located_city"] for r in got.collect()) == Counter(best(*p) for p in points)
    assert {r["located_city"] for r in with_located_city(got.select("start_lat", "start_lng"), table.limit(0)).collect()} == {None}


def test_daily_peaks_equal_a_count_at_every_second(spark):
    chosen = random.Random(3)
    spans = [(chosen.choice("ab"), s, s + chosen.choice([1, 50, DAY // 2, 3 * DAY + 7])) for s in (chosen.randrange(0, 9 * DAY, 900) for _ in range(60))]
    spans += [(None, -DAY, DAY), (None, DAY, 2 * DAY), ("a", 20 * DAY, 25 * DAY), ("a", 20 * DAY, 25 * DAY)]
    wanted = {}
    for group in ("a", "b", None):
        own = [(s, e) for g, s, e in spans if g == group]
        for day in range(-2, 30):
            low, high = day * DAY, (day + 1) * DAY
            moments = [low] + sorted(s for s, _ in own if low < s < high)
            open_at = [(sum(s <= m < e for s, e in own), -m) for m in moments]
            total = sum(s < high and e > low for s, e in own)
            if total:
                wanted[group, day] = (total, max(open_at)[0], -max(open_at)[1])
    table = spark.createDataFrame(spans, "name string, start long, end long")
    got = {(r["name"], r["day"]): (r["spans"], r["peak"], r["peak_second"]) for r in daily_peaks(table, "name").collect()}
    assert got == wanted
    assert daily_peaks(table.limit(0), "name").count() == 0
