"""Jobs that tell when models or road crews need attention: drift of the features,
predictions against what happened, unplaced records and accidents open at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.functions import codes, times
from crashcast.operators import cleaning
from crashcast.operators import drift as dr
from crashcast.operators import overlaps, places
from crashcast.plans import models as mdl
from crashcast.plans import scoring
from crashcast.plans.history import PARSED_HISTORY_SQL
from crashcast.session import model_dir, use_utc
from crashcast.sources.tables import read_table

STORED_NUMBERS = ["start_lat", "start_lng", "temperature_f", "humidity_pct", "pressure_in", "visibility_mi", "wind_speed_mph"]
CATEGORIES = ["state", "city", "street", "weather_condition", "wind_direction", "sunrise_sunset", "civil_twilight", "junction"]


def _calendar() -> dict[str, Column]:
    start = times.parse_time("start_time")
    return {"Hour": F.hour(start), "DayOfWeek": F.dayofweek(start), "Month": F.month(start)}


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of incoming records have moved away from the training history."""
    use_utc(spark)
    needed = [*STORED_NUMBERS, *CATEGORIES, "start_time"]
    history = read_table(spark, data_dir, "accident_history").select("id", *needed).dropDuplicates(["id"])
    incoming = read_table(spark, data_dir, "incoming_accidents").select("record_id", *needed).dropDuplicates(["record_id"])
    found = dr.feature_drift(history, incoming, {c: F.col(c) for c in STORED_NUMBERS} | _calendar(),
                             {c: F.col(c) for c in CATEGORIES})
    return found.withColumnsRenamed({"old_missing": "history_missing", "new_missing": "incoming_missing"})


_FEATURES_SQL = ", ".join(
    [f"('{c}', CASE WHEN NOT isnan({c}) THEN {c} END, NULL)" for c in STORED_NUMBERS]
    + ["('Hour', hour(t), NULL)", "('DayOfWeek', dayofweek(t) + 1, NULL)", "('Month', month(t), NULL)"]
    + [f"('{c}', NULL, {c}::VARCHAR)" for c in CATEGORIES])
_START_SQL = r"""CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{9})?')
         THEN try_strptime(start_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%n']) END AS t"""

FEATURE_DRIFT_SQL = f"""WITH
sides AS (
  SELECT * FROM (SELECT DISTINCT ON (id) 1 AS o, 0 AS n, {', '.join(STORED_NUMBERS + CATEGORIES)}, {_START_SQL} FROM accident_history)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (record_id) 0, 1, {', '.join(STORED_NUMBERS + CATEGORIES)}, {_START_SQL} FROM incoming_accidents)
),
stacked AS (
  SELECT o, n, f.feature, f.x, f.v
  FROM sides, LATERAL (SELECT * FROM (VALUES {_FEATURES_SQL}) AS u(feature, x, v)) AS f
),
counts AS (SELECT feature, x, v, sum(o) AS o, sum(n) AS n FROM stacked GROUP BY ALL),
totals AS (
  SELECT feature, sum(o) AS orows, sum(n) AS nrows,
         sum(o) FILTER (WHERE x IS NOT NULL OR v IS NOT NULL) AS op, sum(n) FILTER (WHERE x IS NOT NULL OR v IS NOT NULL) AS np
  FROM counts GROUP BY feature
),
steps AS (
  SELECT feature, op, np, sum(o) OVER upto AS o, sum(n) OVER upto AS n
  FROM counts JOIN totals USING (feature) WHERE x IS NOT NULL
  WINDOW upto AS (PARTITION BY feature ORDER BY x)
),
found AS (
  SELECT feature, max(abs(o / nullif(op, 0) - n / nullif(np, 0))) AS drift, NULL AS unseen_share FROM steps GROUP BY feature
  UNION ALL
  SELECT feature, sum(abs(o / nullif(op, 0) - n / nullif(np, 0))) / 2,
         CASE WHEN any_value(op) > 0 THEN coalesce(sum(n) FILTER (WHERE o = 0), 0) / nullif(any_value(np), 0) END
  FROM counts JOIN totals USING (feature) WHERE v IS NOT NULL GROUP BY feature
)
SELECT feature, 1 - coalesce(op, 0) / nullif(orows, 0) AS history_missing, 1 - coalesce(np, 0) / nullif(nrows, 0) AS incoming_missing,
       drift, unseen_share::DOUBLE AS unseen_share
FROM totals LEFT JOIN found USING (feature)"""


def outcomes(ended: DataFrame) -> DataFrame:
    """Predicted against actual duration classes, from ``Duration`` and ``duration_prediction``."""
    actual, predicted = F.col("actual_class"), F.col("duration_prediction")
    return (ended.withColumn("actual_class", codes.duration_class(F.col("Duration"))).groupBy("actual_class")
            .agg(F.count(F.lit(1)).alias("records"), F.avg("Duration").alias("avg_minutes"),
                 F.count_if(predicted == actual).alias("correct"), F.count_if(predicted < actual).alias("too_short"),
                 F.count_if(predicted > actual).alias("too_long")))


def duration_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the saved duration forest did on incoming records whose end is known by now."""
    use_utc(spark)
    models = mdl.load_or_train(spark, data_dir, model_dir(spark, data_dir))
    return outcomes(predicted_durations(read_table(spark, data_dir, "incoming_accidents"), models))


def predicted_durations(records: DataFrame, models: mdl.Models) -> DataFrame:
    """``Duration`` and ``duration_prediction`` of each scorable record that has ended, copies once.

    Copies go after scoring, when a record is three numbers, so no text is sorted or shuffled.
    """
    ended = cleaning.keep_positive_duration(cleaning.with_duration(cleaning.with_parsed_times(records)).drop("Start_TS", "End_TS"))
    scored = scoring.score_records(ended, models, extra=["Duration"]).where("scorable")
    return scored.select("record_id", "Duration", "duration_prediction").dropDuplicates(["record_id"])


def locate_unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiled city at the coordinates of each incoming record whose own city has no profile."""
    cities = read_table(spark, data_dir, "city_profiles")
    records = read_table(spark, data_dir, "incoming_accidents").select("record_id", "city", "start_lat", "start_lng")
    unknown = records.join(cities.select("city"), "city", "left_anti")
    return places.with_located_city(unknown, cities).select("record_id", "city", "located_city", "located_state")


LOCATE_UNKNOWN_CITIES_SQL = """WITH unknown AS (
  SELECT row_number() OVER () AS r, record_id, city, start_lat AS x, start_lng AS y FROM incoming_accidents
  WHERE city IS NULL OR city NOT IN (SELECT city FROM city_profiles)
),
found AS (
  SELECT r, arg_min(p.city, (size, p.city)) AS city, arg_min(p.state, (size, p.city)) AS state
  FROM unknown, (SELECT *, (lat_max - lat_min) * (lng_max - lng_min) AS size FROM city_profiles) AS p
  WHERE x BETWEEN lat_min AND lat_max AND y BETWEEN lng_min AND lng_max
    AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(lat_max) AND NOT isnan(lng_max)
  GROUP BY r
)
SELECT record_id, unknown.city, found.city AS located_city, found.state AS located_state
FROM unknown LEFT JOIN found USING (r)"""


def daily_open_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents open per state and day, the most at one moment, and when that peak began."""
    use_utc(spark)
    history = read_table(spark, data_dir, "accident_history").select("id", "state", "start_time", "end_time").dropDuplicates(["id"])
    timed = cleaning.keep_positive_duration(cleaning.with_duration(cleaning.with_parsed_times(history)))
    spans = timed.select("state", F.unix_timestamp("Start_TS").alias("start"), F.unix_timestamp("End_TS").alias("end"))
    return overlaps.daily_peaks(spans, "state").select(
        "state", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("spans").alias("accidents"),
        F.col("peak").alias("peak_open"), F.timestamp_seconds("peak_second").alias("peak_start"))


DAILY_OPEN_ACCIDENTS_SQL = f"""WITH {PARSED_HISTORY_SQL},
accidents AS (
  SELECT state, floor(epoch(Start_TS))::BIGINT AS s, floor(epoch(End_TS))::BIGINT AS e
  FROM (SELECT DISTINCT ON (id) * FROM timed) WHERE Duration > 0
),
days AS (SELECT *, unnest(range(s // 86400, (e - 1) // 86400 + 1)) AS d FROM accidents),
moments AS (SELECT DISTINCT state, d, greatest(s, d * 86400) AS m FROM days),
open AS (
  SELECT moments.state, moments.d, m, count(*) AS n
  FROM moments JOIN days ON days.state IS NOT DISTINCT FROM moments.state AND days.d = moments.d AND s <= m AND m < e
  GROUP BY ALL
),
peaks AS (SELECT state, d, max(n) AS peak, arg_min(m, (-n, m)) AS m FROM open GROUP BY ALL),
counted AS (SELECT state, d, count(*) AS accidents FROM days GROUP BY ALL)
SELECT counted.state, DATE '1970-01-01' + counted.d::INTEGER AS day, accidents, peak AS peak_open, make_timestamp(m * 1000000) AS peak_start
FROM counted JOIN peaks ON counted.state IS NOT DISTINCT FROM peaks.state AND counted.d = peaks.d"""
