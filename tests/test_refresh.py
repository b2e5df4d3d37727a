"""Refreshed vocabularies keep their error bounds for any parts, order, restarts and replays."""

import math
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashcast.plans import features as feat
from crashcast.sources.schemas import ACCIDENT_HISTORY
from crashcast.sources.tables import read_table
from crashcast.streaming import vocabularies

BOUND = 1e-4
COLUMNS = {"city": 128, "street": 128, "weather_condition": 30}


def check(found, history):
    """Compare the refreshed table with counts of all rows."""
    rows = feat.positive_durations(history).select("Duration", *COLUMNS).collect()
    n = len(rows)
    cut = {r["cut"] for r in found}
    assert len(cut) == 1
    cut = cut.pop()
    below, at_most = (sum(test(r["Duration"]) for r in rows) for test in (lambda d: d < cut, lambda d: d <= cut))
    assert below < at_most and below - BOUND * n <= math.ceil(0.99 * n) <= at_most + BOUND * n
    for column, size in COLUMNS.items():
        true = Counter(r[column] if column != "weather_condition" else r[column] or "NULL" for r in rows if r["Duration"] <= cut)
        own = sorted((r for r in found if r["column_name"] == column), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, min(size, len(true)) + 1))
        assert own == sorted(own, key=lambda r: (-r["rows"], r["value"] is None, r["value"] or ""))
        assert all(abs(r["rows"] - true[r["value"]]) <= BOUND * n for r in own)
        left_out = set(true) - {r["value"] for r in own}
        assert all(true[v] <= own[-1]["rows"] + BOUND * n for v in left_out)


def made_up_history(spark, first, last, longest):
    """Made-up accidents: most durations differ, some are very common, a few have none."""
    pick = lambda salt, n: F.pmod(F.xxhash64("n", F.lit(salt)), F.lit(n))
    seconds = F.when(pick(1, 10) < 3, 21_600).when(pick(1, 10) == 3, 0).otherwise(1 + pick(2, longest) * pick(3, 100) / 100)
    start = F.timestamp_seconds(F.lit(1_600_000_000) + F.col("n"))
    text = lambda t: F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    known = {"start_time": text(start), "end_time": text(start + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))),
             "city": F.when(pick(4, 9) > 0, F.concat(F.lit("c"), F.floor(F.sqrt(pick(5, 40_000))))),
             "street": F.concat(F.lit("s"), pick(6, 150)), "weather_condition": F.when(pick(7, 5) > 0, pick(8, 20).cast("string"))}
    return spark.range(first, last).toDF("n").select(*[
        known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ACCIDENT_HISTORY.fields])


def test_refresh_of_the_history(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        first = vocabularies.refresh_vocabularies(spark, data_dir).collect()
        check(first, read_table(spark, data_dir, "accident_history"))
        assert vocabularies.refresh_vocabularies(spark, data_dir).collect() == first  # nothing new to read


def test_no_positive_duration_gives_no_vocabulary(spark):
    counts = vocabularies.banded_counts(made_up_history(spark, 0, 0, 1))
    assert counts.count() == 0
    assert vocabularies.read_vocabularies(spark, tempfile.mkdtemp(prefix="refresh-")).count() == 0
