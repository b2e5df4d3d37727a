"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from crashcast.functions import codes, numbers, times
from crashcast.functions import messages as msg


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_time_accepts_layout_and_fraction_only(spark):
    texts = ["2019-06-01 08:30:00", "2019-06-01 08:30:00.000000000", "2019-06-01 08:30:00.5",
             "+12019-06-01 08:30:00", "+12019-06-01 08:30:00.5000000", "2019-02-30 01:00:00",
             "2019-13-01 00:00:00", "07/15/2019 08:00", "", "N/A", None, " 2019-06-01 08:30:00"]
    got = [r[0] for r in _one_col(spark, texts, "string").select(times.parse_time("x")).collect()]
    first = dt.datetime(2019, 6, 1, 8, 30)
    assert got == [first, first] + [None] * 10
    loose = [r[0] for r in _one_col(spark, texts, "string").select(times.parse_time("x", any_fraction=True)).collect()]
    assert loose == [first, first, first.replace(microsecond=500_000)] + [None] * 9


def test_duration_ignores_fractions_and_can_be_negative(spark):
    df = spark.createDataFrame(
        [("2020-01-01 10:00:00.900000000", "2020-01-01 10:01:00"),
         ("2020-01-01 10:00:00", "2020-01-01 09:00:00"),
         ("2020-01-01 10:00:00", None)], "s string, e string")
    got = [r[0] for r in df.select(times.duration_minutes(times.parse_time("s"),
                                                          times.parse_time("e"))).collect()]
    assert got == [1.0, -60.0, None]


def test_time_slot_bounds_and_null(spark):
    hours = [0, 5, 6, 11, 12, 17, 18, 23, None]
    got = [r[0] for r in _one_col(spark, hours, "int").select(times.time_slot(F.col("x"))).collect()]
    assert got == [0, 0, 1, 1, 2, 2, 3, 3, 3]


def test_hour_bands(spark):
    hours = [4, 5, 6, 7, 9, 10, 15, 16, 18, 19, 21, 22, 23, 0, None]
    df = _one_col(spark, hours, "int").select(
        times.twilight_period(F.col("x")), times.traffic_factor(F.col("x")),
        times.hour_band(F.col("x")), times.day_or_night(F.col("x")))
    rows = [tuple(r) for r in df.collect()]
    assert [r[0] for r in rows] == ["Night", "Dawn", "Dawn", "Day", "Day", "Day", "Day", "Day",
                                    "Day", "Dusk", "Dusk", "Night", "Night", "Night", None]
    assert [r[2] for r in rows] == [22, 5, 5, 7, 7, 10, 10, 16, 16, 19, 19, 22, 22, 22, None]
    assert [r[3] for r in rows][:6] == ["Night", "Night", "Day", "Day", "Day", "Day"]
    assert rows[9][3] == "Day" and rows[10][3] == "Night" and rows[-1][3] is None


def test_duration_class_is_right_closed(spark):
    values = [-3.0, 0.0, 5.0, 5.01, 15.0, 60.0, 180.0, 180.01, None]
    got = [r[0] for r in _one_col(spark, values, "double")
           .select(codes.duration_class(F.col("x"))).collect()]
    assert got == [0, 0, 0, 1, 1, 2, 3, 4, 4]


def test_snap_to_grid_modes(spark):
    df = _one_col(spark, [40.25, -74.05, 38.12, 40.26], "double")
    up = [r[0] for r in df.select(numbers.snap_to_grid(F.col("x"), 1, "half_up")).collect()]
    even = [r[0] for r in df.select(numbers.snap_to_grid(F.col("x"), 1, "half_even")).collect()]
    assert up == [40.3, -74.1, 38.1, 40.3]
    assert even == [40.2, -74.0, 38.1, 40.3]


def test_wind_chill_rounds_shortest_form_half_even(spark):
    df = spark.createDataFrame([(28.9, 20.5), (56.7, 2.5), (10.0, None)], "t double, w double")
    got = [r[0] for r in df.select(numbers.wind_chill(F.col("t"), F.col("w"))).collect()]
    # 28.9 - 0.7 * 20.5 is 14.549999999999999 as a double: not a tie.
    assert got == [14.5, 55.0, None]


def _exact_fixed(x: float, digits: int) -> str:
    q = Decimal(1).scaleb(-digits)
    text = str(Decimal(abs(x)).quantize(q, rounding=ROUND_HALF_UP))
    return ("-" if x < 0 else "") + text


def test_fixed_decimals_follow_exact_binary_value(spark):
    values = [0.00015, 1.00005, 38.12345, -74.05005, 38.03125, 45.0, -0.5, 123.456789, 1e-9,
              999999999999.9999, 0.99999, 2.0 ** 52 + 0.5, -1e15, 179.99995]
    got = [r[0] for r in _one_col(spark, values, "double")
           .select(numbers.fixed_decimals(F.col("x"), 4)).collect()]
    assert got == [_exact_fixed(v, 4) for v in values]
    assert got[0] == "0.0001"   # %.4f would print 0.0002


def test_number_text_shortest_without_trailing_zero(spark):
    got = [r[0] for r in _one_col(spark, [56.0, 56.7, -3.25, None], "double")
           .select(numbers.number_text(F.col("x"))).collect()]
    assert got == ["56", "56.7", "-3.25", None]


def test_class_decoders_default_to_very_long(spark):
    df = _one_col(spark, [0, 1, 2, 3, 4, 7, None], "int")
    rows = df.select(codes.class_to_minutes(F.col("x")), codes.class_to_name(F.col("x"))).collect()
    assert [r[0] for r in rows] == [5, 15, 60, 180, 360, 360, 360]
    assert [r[1] for r in rows] == ["Very Short", "Short", "Medium", "Long", "Very Long",
                                    "Very Long", "Very Long"]


def test_severity_rounding_and_names(spark):
    df = _one_col(spark, [0.0, 1.0, 2.5, 4.0, 5.0, 2e9, 1e10, None], "double")
    r = codes.round_severity(F.col("x"))
    rows = df.select(r, codes.severity_name(r), codes.is_known_severity(r)).collect()
    assert [x[0] for x in rows] == [0, 1, 3, 4, 5, 2_000_000_000, None, None]
    assert [x[1] for x in rows] == [None, "Minor", "Severe", "Fatal", None, None, None, None]
    assert [x[2] for x in rows] == [False, True, True, True, False, False, False, False]


def test_marker_sizes(spark):
    names = ["Long", None, "", "Moderate", "very short", "Very Short", "Very Long"]
    got = [r[0] for r in _one_col(spark, names, "string")
           .select(codes.marker_size(F.col("x"))).collect()]
    assert got == [12, 10, 10, 8, 8, 6, 16]


def test_strict_json_classification(spark):
    # Made-up topic values for the test, including deliberately broken ones.
    values = [
        b'{"severity": 2.0, "location": {"lat": 1.5, "lng": 2}, "timestamp": 1.5}',
        b'{"severity": 2.0, "location": {"lat": 1.5, "lng": 2}} trailing',
        b'{"severity": NaN, "location": {"lat": 1.5, "lng": 2}}',
        b'{"severity": 2.0, "location": {"lat": 1.5',
        b'ping',
        b'{}',
        b'{"location": {"lat": "1.5", "lng": 2}}',
        b'{"location": null}',
        b'[1, 2]',
        b'\xff\xfe{}',
        b'{"a": 1}{"a": 2}',
        b'{"severity": 2.0, "location": {"lat": 1.5, "lng": 2}}]',
        b'{"severity": 2.0, "location": {"lat": 1.5, "lng": 2}}] junk',
        b"{'severity': 2.0, 'location': {'lat': 1.5, 'lng': 2}}",
        b'\n\t {"severity": 2.0, "location": {"lat": 1.5, "lng": 2}} \r\n',
    ]
    df = spark.createDataFrame([(0, i, None, bytearray(v)) for i, v in enumerate(values)],
                               "msg_partition long, msg_offset long, msg_time timestamp, msg_value binary")
    got = [r["reason"] for r in msg.classify_records(df).orderBy("msg_offset").collect()]
    assert got == [None, "malformed", "malformed", "malformed", "malformed", "no_location",
                   "no_location", "no_location", "malformed", "malformed", "malformed",
                   "malformed", "malformed", "malformed", None]


def test_message_round_trip(spark):
    # A made-up message for the test.
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    df = spark.createDataFrame(
        [(2.0, 60, "Medium", 38.123456, -100.5, ts, None, "Fog", "2024-01-02 03:00:00",
          "Medium", "60 minutes", 2, "Unknown", "Élm St")],
        "severity double, duration int, duration_name string, lat double, lng double, "
        "emitted_at timestamp, temperature double, weather string, time string, "
        "estimated_duration string, duration_minutes string, duration_class int, city string, "
        "street string")
    text = df.select(msg.encode_json(msg.nest_message(df)).alias("value"))
    back = text.withColumn("msg", msg.decode_fields(F.col("value")))
    row = back.select(*msg.flat_decoded(back)).collect()[0]
    assert tuple(row) == tuple(df.collect()[0])


def test_timestamp_round_trip_to_the_microsecond(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 10, 1, 0, 37, 34, 484256),)], "t timestamp")
    back = df.select(msg.from_epoch_seconds(msg.epoch_seconds(F.col("t")))).collect()[0][0]
    assert back == dt.datetime(2023, 10, 1, 0, 37, 34, 484256)


def test_odd_values_never_fail_a_job(spark):
    # Made-up topic values for the test: invalid UTF-8 and absurd but valid numbers.
    from crashcast.plans.messages import decoded_from, rejects_from
    from crashcast.operators import map_state

    values = [
        b'\xff\xfe{"location": {"lat": 1, "lng": 2}}',
        b'{"severity": 1e300, "timestamp": 1e300, "location": {"lat": 1e300, "lng": -2.5}}',
        b'{"severity": 2.0, "timestamp": -1e20, "location": {"lat": 45.12345, "lng": 2}}',
    ]
    df = spark.createDataFrame([(0, i, None, bytearray(v)) for i, v in enumerate(values)],
                               "msg_partition long, msg_offset long, msg_time timestamp, msg_value binary")
    rejects = rejects_from(df).collect()
    assert [r["reason"] for r in rejects] == ["malformed"]
    assert "�" in rejects[0]["raw"]
    shown = map_state.describe(map_state.with_display_fields(decoded_from(df))).orderBy("msg_offset").collect()
    assert [r["severity_rounded"] for r in shown] == [None, 2]
    assert [r["emitted_at"] for r in shown] == [None, None]
    assert shown[1]["summary"].startswith("New accident: Severity 2 (Moderate)")
