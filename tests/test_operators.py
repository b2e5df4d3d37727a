"""Operators against brute-force results on small built tables."""

import math
import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from crashcast.operators import evaluation, quantiles, vocabulary


def _discrete_quantile(values, p):
    s = sorted(values)
    k = math.ceil(p * len(s))
    return s[max(k, 1) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantile_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    values = [float(rng.choice([1, 2, 2, 3, 5, 8, 13, 100])) + rng.randint(0, 50) / 4
              for _ in range(rng.randint(50, 3000))]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "d double")
    for p in (0.5, 0.99, 0.999, 1.0):
        row = quantiles.exact_quantile(df, "d", p).collect()[0]
        assert row["rows"] == len(values)
        assert row["quantile"] == _discrete_quantile(values, p), p


def test_exact_quantile_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "d double")
    assert quantiles.exact_quantile(df, "d", 0.99).collect() == []
    assert quantiles.approx_quantile(df, "d", 0.99).collect() == []


def test_approx_quantile_within_rank_error(spark):
    rng = random.Random(7)
    values = [rng.expovariate(0.1) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    q = quantiles.approx_quantile(df, "d", 0.99, 1e-3).collect()[0]["quantile"]
    below = sum(v < q for v in values)
    at_most = sum(v <= q for v in values)
    target = math.ceil(0.99 * len(values))
    assert below - 1e-3 * len(values) <= target <= at_most + 1e-3 * len(values)


def test_trim_keeps_ties_at_the_cut(spark):
    values = [1.0] * 50 + [2.0] * 49 + [9.0]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    kept = quantiles.trim_upper_quantile(df, "d", 0.99).collect()
    assert sorted(r["d"] for r in kept) == sorted(values[:-1])


def test_top_values_tie_break_and_null_slot(spark):
    rows = ["b"] * 3 + ["a"] * 3 + [None] * 3 + ["c"] * 2 + ["Other"]
    df = spark.createDataFrame([(v,) for v in rows], "v string")
    top = vocabulary.top_values(vocabulary.value_counts(df, "v", "rows"), "v", 3).orderBy("rank")
    assert [(r["rank"], r["v"], r["rows"]) for r in top.collect()] == [
        (1, "a", 3), (2, "b", 3), (3, None, 3)]


def test_collapse_rare_keeps_exact_text_only(spark):
    df = spark.createDataFrame([("Main St",), ("Main St ",), ("MAIN ST",), (None,), ("Other",)], "s string")
    got = [r[0] for r in df.select(vocabulary.collapse_rare(F.col("s"), ["Main St"])).collect()]
    assert got == ["Main St", "Other", "Other", "Other", "Other"]


def test_metrics_match_mllib_evaluator(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(1, 4)), float(rng.choice([2, 2, 3, 0, 4]))) for _ in range(500)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    got = evaluation.evaluate(df).collect()[0]
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert got["accuracy"] == pytest.approx(ev.evaluate(df, {ev.metricName: "accuracy"}))
    assert got["weighted_precision"] == pytest.approx(ev.evaluate(df, {ev.metricName: "weightedPrecision"}))
    assert got["weighted_recall"] == pytest.approx(ev.evaluate(df, {ev.metricName: "weightedRecall"}))
    assert got["weighted_f1"] == pytest.approx(ev.evaluate(df, {ev.metricName: "f1"}))
    assert got["weighted_recall"] == pytest.approx(got["accuracy"])
    assert got["rows"] == 500


@pytest.mark.parametrize("p", [0.5, 0.99, 0.9999])
def test_exact_quantile_on_the_sketch_path(spark, p):
    df = spark.range(60_000).select(
        (F.pmod(F.xxhash64("id"), F.lit(5000)) / F.lit(7.0)).alias("d"))
    values = [r["d"] for r in df.collect()]
    row = quantiles.exact_quantile(df, "d", p).collect()[0]
    assert row["quantile"] == _discrete_quantile(values, p)
    approx = quantiles.approx_quantile(df, "d", p, 1e-3).collect()[0]["quantile"]
    target = math.ceil(p * len(values))
    below = sum(v < approx for v in values)
    at_most = sum(v <= approx for v in values)
    assert below - 1e-3 * len(values) <= target <= at_most + 1e-3 * len(values)


def test_exact_quantile_narrows_large_bands(spark, monkeypatch):
    # A continuous column with every value distinct; a small row limit forces narrowing passes.
    monkeypatch.setattr(quantiles, "BAND_ROW_LIMIT", 200)
    df = spark.range(200_000).select(F.sin(F.col("id").cast("double")).alias("d"))
    values = sorted(r["d"] for r in df.collect())
    for p in (0.5, 0.99):
        row = quantiles.exact_quantile(df, "d", p, band_error=1e-3).collect()[0]
        assert row["quantile"] == values[math.ceil(p * len(values)) - 1]
