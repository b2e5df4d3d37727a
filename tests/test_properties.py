"""Property tests: numeric functions against Python's decimal arithmetic on random values."""

import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashcast.functions import codes, numbers

# Coordinates and readings: arbitrary doubles, plus values built to sit on exact
# decimal ties (k + 0.5 units of the last kept digit).
finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
ties = st.builds(lambda k, d: (k + 0.5) / 10 ** d, st.integers(-10**7, 10**7), st.sampled_from([1, 4]))
values = st.lists(st.one_of(finite, ties), min_size=1, max_size=200)


def _frame(spark, xs):
    return spark.createDataFrame([(float(x),) for x in xs], "x double")


def _exact_fixed(x: float, digits: int) -> str:
    text = str(Decimal(abs(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))
    return ("-" if x < 0 else "") + text


def _shortest_round(x: float, digits: int, mode) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=mode))


@settings(max_examples=15, deadline=None)
@given(values)
def test_fixed_decimals_round_the_exact_binary_value(spark, xs):
    got = [r[0] for r in _frame(spark, xs).select(numbers.fixed_decimals(F.col("x"), 4)).collect()]
    assert got == [_exact_fixed(x, 4) for x in xs]


@settings(max_examples=15, deadline=None)
@given(values)
def test_grid_rounding_works_on_the_shortest_decimal_form(spark, xs):
    df = _frame(spark, xs)
    up = [r[0] for r in df.select(numbers.snap_to_grid(F.col("x"), 1, "half_up")).collect()]
    even = [r[0] for r in df.select(numbers.snap_to_grid(F.col("x"), 1, "half_even")).collect()]
    assert up == [_shortest_round(x, 1, ROUND_HALF_UP) for x in xs]
    assert even == [_shortest_round(x, 1, ROUND_HALF_EVEN) for x in xs]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e4, max_value=1e4, allow_nan=False)),
                min_size=1, max_size=200))
def test_duration_class_and_severity_rounding(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select(codes.duration_class(F.col("x")), codes.round_severity(F.col("x"))).collect()
    for x, (cls, rounded) in zip(xs, rows):
        if x is None:
            assert cls == 4 and rounded is None
            continue
        assert cls == sum(x > b for b in codes.DURATION_BOUNDS)
        assert rounded == math.floor(x + 0.5)


text = st.one_of(st.none(), st.text(max_size=40))
messages_strategy = st.lists(st.tuples(
    st.floats(min_value=0, max_value=4, allow_nan=False), st.integers(0, 4),
    st.floats(min_value=-90, max_value=90, allow_nan=False),
    st.floats(min_value=-180, max_value=180, allow_nan=False),
    st.one_of(st.none(), st.floats(min_value=-80, max_value=130, allow_nan=False)),
    text, text, text, text), min_size=1, max_size=50)


@settings(max_examples=15, deadline=None)
@given(messages_strategy)
def test_messages_survive_encoding_and_strict_decoding(spark, rows):
    # Made-up messages with arbitrary text, to exercise escaping.
    import datetime as dt

    from crashcast.functions import messages as msg

    emitted = dt.datetime(2024, 3, 1, 12, 0, 0, 123456)
    data = [(i, sev, cls, lat, lng, temp, weather, time_text, city, street)
            for i, (sev, cls, lat, lng, temp, weather, time_text, city, street) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "record_id long, sev double, cls int, lat double, lng double, temp double, "
              "weather string, time_text string, city string, street string")
    flat = df.select("record_id", *msg.message_columns(
        severity=F.col("sev"), duration_class=F.col("cls"), emitted_at=F.lit(emitted),
        lat=F.col("lat"), lng=F.col("lng"), temperature=F.col("temp"), weather=F.col("weather"),
        time_text=F.col("time_text"), city=F.col("city"), street=F.col("street")))
    topic = flat.select(F.lit(0).cast("long").alias("msg_partition"),
                        F.col("record_id").alias("msg_offset"),
                        F.lit(None).cast("timestamp").alias("msg_time"),
                        msg.encode_json(msg.nest_message(flat)).cast("binary").alias("msg_value"))
    classified = msg.classify_records(topic)
    assert classified.filter(F.col("reason").isNotNull()).count() == 0
    back = classified.select(F.col("msg_offset").alias("record_id"), *msg.flat_decoded(classified))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, flat.collect()))
