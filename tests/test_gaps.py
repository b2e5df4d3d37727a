"""Filled weather readings against a search of all observations."""

import math
import random
from datetime import datetime, timedelta

from crashcast.operators.nearest import fill_from_nearest

SCHEMA = "id string, station string, seen timestamp, x double, y double"


def test_nearest_reading_wins_at_busy_and_quiet_stations(spark):
    chosen = random.Random(4)
    start = datetime(2020, 1, 1)
    value = lambda: chosen.choice([None, math.nan, float(chosen.randrange(100))])
    rows = [(f"A-{i}", chosen.choice(["busy", "busy", "quiet", None]),
             start + timedelta(minutes=10 * chosen.randrange(300)) if i % 9 else None, value(), value()) for i in range(500)]
    # Exactly an hour away, a microsecond more, and as far before as after.
    rows += [("e1", "edge", start, None, 1.0), ("e2", "edge", start + timedelta(hours=1), 5.0, None),
             ("e3", "edge", start + timedelta(hours=2, microseconds=1), None, 2.0),
             ("t1", "tie", start, 1.0, 1.0), ("t2", "tie", start + timedelta(minutes=5), None, 1.0),
             ("t3", "tie", start + timedelta(minutes=10), 2.0, 1.0)]
    known = lambda v: v is not None and not math.isnan(v)

    def search(row, column):
        if known(row[column]):
            return row[column]
        near = [(abs(o[2] - row[2]), o[2], o[0], o[column]) for o in rows if row[1] and row[2] and o[1] == row[1] and o[2]
                and known(o[column]) and abs(o[2] - row[2]) <= timedelta(hours=1)]
        return min(near)[3] if near else None

    wanted = {r[0]: (search(r, 3), search(r, 4)) for r in rows if not (known(r[3]) and known(r[4]))}
    table = spark.createDataFrame(rows, SCHEMA)
    got = fill_from_nearest(table.repartition(3), "id", "station", "seen", ["x", "y"]).collect()
    assert {r["id"]: (r["x"], r["y"]) for r in got} == wanted and len(got) == len(wanted)
    assert all(r["complete"] == (None not in wanted[r["id"]]) for r in got)
    assert fill_from_nearest(table.limit(0), "id", "station", "seen", ["x", "y"]).count() == 0
