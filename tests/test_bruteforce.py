"""Jobs without reference SQL, checked against brute force in Python or exact round trips."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from crashcast.plans import history, messages
from crashcast.sources.tables import read_table
from crashcast.streaming import topic as stream_topic


def _durations(spark, data_dir):
    return [r["Duration"] for r in history.positive_durations(spark, data_dir).collect()]


@pytest.mark.parametrize("job,err", [(history.duration_quantile_approx, 1e-4),
                                     (history.duration_quantile_exact, 0.0)])
def test_quantile_jobs_within_rank_error(spark, sf001, job, err):
    values = _durations(spark, sf001)
    n = len(values)
    row = job(spark, sf001).collect()[0]
    q = row["duration_quantile"]
    assert row["rows"] == n and q in set(values)
    below = sum(v < q for v in values)
    at_most = sum(v <= q for v in values)
    target = math.ceil(0.99 * n)
    assert below - err * n <= target <= at_most + err * n


def test_coarse_quantile_trim_laws(spark, sf001):
    values = _durations(spark, sf001)
    kept = [r["Duration"] for r in history.coarse_quantile_trim(spark, sf001).collect()]
    assert 0.98 * len(values) <= len(kept) <= len(values)
    removed = sorted(set(values) - set(kept))
    assert not removed or min(removed) > max(kept)


def _fixed4(x):
    text = str(Decimal(abs(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
    return ("-" if x < 0 else "") + text


def _shortest(t):
    if t is None:
        return ""
    return str(int(t)) if t == int(t) else repr(t)


def _expected_text(r):
    sev = math.floor(r["severity"] + 0.5)
    name = {1: "Minor", 2: "Moderate", 3: "Severe", 4: "Fatal"}[sev]
    dur = r["duration_name"] if r["duration_name"] not in (None, "") else r["estimated_duration"]
    def s(v):
        return "" if v is None else v

    summary = (f"New accident: Severity {sev} ({name}) - Duration: {s(dur)} - Location: "
               f"[{_fixed4(r['lat'])}, {_fixed4(r['lng'])}] - Weather: {s(r['weather'])}")
    detail = (f"Location: {s(r['city'])}, {s(r['street'])} | Weather: {s(r['weather'])} | "
              f"Temperature: {_shortest(r['temperature'])}°F | Time: {s(r['time'])}")
    return summary, detail


def _known(rows):
    return [r for r in rows if r["severity"] is not None and 1 <= math.floor(r["severity"] + 0.5) <= 4]


def test_describe_events_matches_python(spark, odd_dir):
    decoded = {(r["msg_partition"], r["msg_offset"]): r
               for r in messages.decode_messages(spark, odd_dir).collect()}
    got = {(r["msg_partition"], r["msg_offset"]): (r["summary"], r["detail"])
           for r in messages.describe_events(spark, odd_dir).collect()}
    want = {k: _expected_text(r) for k, r in decoded.items() if r in _known([r])}
    assert got == want


def test_recent_events_matches_python(spark, sf001):
    rows = _known(messages.decode_messages(spark, sf001).collect())
    rows.sort(key=lambda r: (r["emitted_at"], r["msg_partition"], r["msg_offset"]), reverse=True)
    want = [(i + 1, r["msg_partition"], r["msg_offset"], _expected_text(r)[0])
            for i, r in enumerate(rows[:50])]
    got = [(r["position"], r["msg_partition"], r["msg_offset"], r["summary"])
           for r in messages.recent_events(spark, sf001).orderBy("position").collect()]
    assert got == want


def test_feature_vectors_follow_index_table(spark, sf001):
    index = {(r["column_name"], r["value"]): r["idx"]
             for r in history.category_indexes(spark, sf001).collect()}
    vectors = history.feature_vectors(spark, sf001).collect()
    cleaned = {r["id"]: r for r in history.collapse_rare_cities_streets(spark, sf001).collect()}
    labels = history.training_labels(spark, sf001)
    assert len(vectors) == labels.count()
    states = {}
    for r in read_table(spark, sf001, "accident_history").select("id", "state").collect():
        states[r["id"]] = r["state"]
    for v in vectors[:500]:
        f = v["features"]
        assert len(f) == 21
        assert f[2] == index[("state", states[v["id"]])]
        assert f[17] == index[("City_Cleaned", cleaned[v["id"]]["City_Cleaned"])]
        assert f[18] == index[("Street_Cleaned", cleaned[v["id"]]["Street_Cleaned"])]


def test_consume_and_relay_round_trip(spark, sf0001):
    table = {(r["msg_partition"], r["msg_offset"]): bytes(r["msg_value"]).decode("utf-8")
             for r in read_table(spark, sf0001, "prediction_messages").collect()}
    consumed = {(r["msg_partition"], r["msg_offset"]): r["value"]
                for r in stream_topic.consume_messages(spark, sf0001).collect()}
    assert consumed == table
    relayed = stream_topic.relay_messages(spark, sf0001).collect()
    valid = {(r["msg_partition"], r["msg_offset"])
             for r in messages.decode_messages(spark, sf0001).collect()}
    assert {(r["msg_partition"], r["msg_offset"]) for r in relayed} == valid
    assert all(r["value"] == table[(r["msg_partition"], r["msg_offset"])] for r in relayed)
    assert len(relayed) == len(valid)


def test_approximate_quantile_holds_its_bound_at_every_size(spark):
    from crashcast.operators.quantiles import approx_quantile

    for n in (1, 2, 13, 99, 101, 1000, 5000, 7390, 9999, 10_001, 20_000, 33_333, 50_000):
        # Values 1 to n in mixed order, so a value is its own rank.
        values = spark.range(1, n + 1, 1, 4).orderBy(F.xxhash64("id")).select(F.col("id").cast("double").alias("v"))
        for error in (1e-4, 1e-2):
            rank = approx_quantile(values, "v", 0.99, error).first()["quantile"]
            assert abs(rank - math.ceil(0.99 * n)) <= error * n, (n, error)
