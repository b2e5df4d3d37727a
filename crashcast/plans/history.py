"""Jobs over the accident history: parsing, labels, counts, vocabularies and
the rows that reach training.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  Constants
ending in ``_SQL`` state the same result in DuckDB SQL over views named after
the tables; the tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.functions import codes, numbers, times
from crashcast.operators import cleaning, enrich, quantiles, split, vocabulary
from crashcast.plans import features as feat
from crashcast.session import model_dir, use_utc, work_dir, path_key
from crashcast.sources.tables import input_fingerprint, read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "accident_history")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_parsed_times(_history(spark, data_dir))


# Shared DuckDB fragment: the history with strictly parsed times and the duration.
PARSED_HISTORY_SQL = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{9})?')
         THEN try_strptime(start_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%n']) END AS Start_TS,
    CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{9})?')
         THEN try_strptime(end_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%n']) END AS End_TS
  FROM accident_history
),
timed AS (
  SELECT *, (floor(epoch(End_TS))::BIGINT - floor(epoch(Start_TS))::BIGINT) / 60.0 AS Duration
  FROM parsed
)"""

# --- parsing and per-row features -------------------------------------------


def parse_start_end_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end text read as UTC wall-clock timestamps; unreadable text is NULL."""
    return _parsed(spark, data_dir).select("id", "Start_TS", "End_TS")


PARSE_START_END_TIMES_SQL = f"WITH {PARSED_HISTORY_SQL} SELECT id, Start_TS, End_TS FROM timed"


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in minutes from whole epoch seconds; negative, zero or NULL kept."""
    return cleaning.with_duration(_parsed(spark, data_dir)).select("id", "Duration")


DURATION_MINUTES_SQL = f"WITH {PARSED_HISTORY_SQL} SELECT id, Duration FROM timed"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of week (1 = Sunday) and month of the start."""
    s = F.col("Start_TS")
    return _parsed(spark, data_dir).select(
        "id", F.hour(s).alias("Hour"), F.dayofweek(s).alias("DayOfWeek"), F.month(s).alias("Month"))


CALENDAR_FEATURES_SQL = f"""WITH {PARSED_HISTORY_SQL}
SELECT id, hour(Start_TS) AS Hour, dayofweek(Start_TS) + 1 AS DayOfWeek, month(Start_TS) AS Month
FROM timed"""


def weather_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and month of the weather observation (the month under the name Weather_Day)."""
    w = F.col("weather_timestamp")
    return _history(spark, data_dir).select(
        "id", F.hour(w).alias("Weather_Hour"), F.month(w).alias("Weather_Day"))


WEATHER_TIME_FEATURES_SQL = """
SELECT id, hour(weather_timestamp AT TIME ZONE 'UTC') AS Weather_Hour,
       month(weather_timestamp AT TIME ZONE 'UTC') AS Weather_Day
FROM accident_history"""


def time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day part of the start: 0 night, 1 morning, 2 afternoon, 3 evening or unknown."""
    return _parsed(spark, data_dir).select(
        "id", times.time_slot(F.hour("Start_TS")).alias("TimeSlot"))


TIME_SLOT_SQL_EXPR = """CASE WHEN hour(Start_TS) < 6 THEN 0 WHEN hour(Start_TS) < 12 THEN 1
            WHEN hour(Start_TS) < 18 THEN 2 ELSE 3 END"""
TIME_SLOTS_SQL = f"WITH {PARSED_HISTORY_SQL} SELECT id, {TIME_SLOT_SQL_EXPR} AS TimeSlot FROM timed"


def snap_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start coordinates on a 0.1 degree grid, halves away from zero and halves to even."""
    lat, lng = F.col("start_lat"), F.col("start_lng")
    return _history(spark, data_dir).select(
        "id",
        numbers.snap_to_grid(lat, 1, "half_up").alias("lat_half_up"),
        numbers.snap_to_grid(lng, 1, "half_up").alias("lng_half_up"),
        numbers.snap_to_grid(lat, 1, "half_even").alias("lat_half_even"),
        numbers.snap_to_grid(lng, 1, "half_even").alias("lng_half_even"))


SNAP_COORDINATES_SQL = """
SELECT id, round(start_lat, 1) AS lat_half_up, round(start_lng, 1) AS lng_half_up,
       round_even(start_lat, 1) AS lat_half_even, round_even(start_lng, 1) AS lng_half_even
FROM accident_history"""


def duration_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five right-closed duration classes (bounds 5, 15, 60, 180 minutes); NULL gives 4."""
    df = cleaning.with_duration(_parsed(spark, data_dir))
    return df.select("id", "Duration", codes.duration_class(F.col("Duration")).alias("Duration_Class"))


DURATION_CLASS_SQL_EXPR = """CASE WHEN Duration <= 5 THEN 0 WHEN Duration <= 15 THEN 1
            WHEN Duration <= 60 THEN 2 WHEN Duration <= 180 THEN 3 ELSE 4 END"""
DURATION_CLASSES_SQL = f"""WITH {PARSED_HISTORY_SQL}
SELECT id, Duration, {DURATION_CLASS_SQL_EXPR} AS Duration_Class FROM timed"""


def encode_road_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junction, crossing and traffic-signal flags as 0/1 (NULL counts as 0)."""
    return _history(spark, data_dir).select(
        "id", codes.flag_bit(F.col("junction")).alias("Junction_Bin"),
        codes.flag_bit(F.col("crossing")).alias("Crossing_Bin"),
        codes.flag_bit(F.col("traffic_signal")).alias("Traffic_Signal_Bin"))


ENCODE_ROAD_FLAGS_SQL = """
SELECT id, CASE WHEN junction THEN 1 ELSE 0 END AS Junction_Bin,
       CASE WHEN crossing THEN 1 ELSE 0 END AS Crossing_Bin,
       CASE WHEN traffic_signal THEN 1 ELSE 0 END AS Traffic_Signal_Bin
FROM accident_history"""


def weather_null_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing weather condition becomes the category ``NULL``."""
    return _history(spark, data_dir).select(
        "id", codes.fill_missing_category(F.col("weather_condition")).alias("weather_condition"))


WEATHER_NULL_TOKEN_SQL = "SELECT id, coalesce(weather_condition, 'NULL') AS weather_condition FROM accident_history"


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history without the 23 columns the models never use."""
    return cleaning.drop_unused(_history(spark, data_dir))


DROP_UNUSED_COLUMNS_SQL = """
SELECT severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, street, city, state,
       weather_timestamp, temperature_f, humidity_pct, pressure_in, visibility_mi, wind_direction,
       wind_speed_mph, weather_condition, crossing, junction, traffic_signal, sunrise_sunset,
       civil_twilight
FROM accident_history"""


def preview_table(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Row count, column names and the first ``n`` rows by id (a top-k, not a sort)."""
    return cleaning.preview(_history(spark, data_dir), ["id"], n,
                            ["id", "severity", "start_time", "end_time", "city", "street"])


PREVIEW_TABLE_SQL = """
SELECT id, severity, start_time, end_time, city, street,
       (SELECT count(*) FROM accident_history) AS row_count,
       ['id','source','severity','start_time','end_time','start_lat','start_lng','end_lat','end_lng',
        'distance_mi','description','street','city','county','state','zipcode','country','timezone',
        'airport_code','weather_timestamp','temperature_f','wind_chill_f','humidity_pct','pressure_in',
        'visibility_mi','wind_direction','wind_speed_mph','precipitation_in','weather_condition',
        'amenity','bump','crossing','give_way','junction','no_exit','railway','roundabout','station',
        'stop','traffic_calming','traffic_signal','turning_loop','sunrise_sunset','civil_twilight',
        'nautical_twilight','astronomical_twilight'] AS column_names
FROM accident_history ORDER BY id LIMIT 20"""


def load_accident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history with its declared schema, drop the unused columns, parse
    the times and write the typed table (replacing an earlier copy); returns it."""
    df = cleaning.with_parsed_times(_history(spark, data_dir), any_fraction=True)
    typed = df.select(
        "id", "severity", "Start_TS", "End_TS", "start_lat", "start_lng", "end_lat", "end_lng",
        "temperature_f", "humidity_pct", "pressure_in", "visibility_mi", "wind_speed_mph",
        "wind_direction", "weather_condition", "weather_timestamp", "street", "city", "state",
        "junction", "crossing", "traffic_signal", "sunrise_sunset", "civil_twilight")
    out = f"{work_dir(spark)}/tables/{path_key(data_dir)}/accident_history_typed"
    typed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


LOAD_ACCIDENT_HISTORY_SQL = f"""WITH {PARSED_HISTORY_SQL.replace('{9}', '{1,9}')}
SELECT id, severity, Start_TS, End_TS, start_lat, start_lng, end_lat, end_lng, temperature_f,
       humidity_pct, pressure_in, visibility_mi, wind_speed_mph, wind_direction, weather_condition,
       weather_timestamp, street, city, state, junction, crossing, traffic_signal, sunrise_sunset,
       civil_twilight
FROM timed"""

# --- counts and vocabularies ------------------------------------------------


def city_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per stored city value, NULL as one group."""
    return vocabulary.value_counts(_history(spark, data_dir), "city", "accidents")


CITY_VALUE_COUNTS_SQL = "SELECT city, count(*) AS accidents FROM accident_history GROUP BY city"


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of city, street and weather_condition values together, one scan."""
    specs = [vocabulary.VocabularySpec(c, 0, c) for c in ("city", "street", "weather_condition")]
    return vocabulary.stacked_value_counts(_history(spark, data_dir), specs, "rows")


CATEGORY_VALUE_COUNTS_SQL = """
SELECT 'city' AS column_name, city AS value, count(*) AS rows FROM accident_history GROUP BY city
UNION ALL
SELECT 'street', street, count(*) FROM accident_history GROUP BY street
UNION ALL
SELECT 'weather_condition', weather_condition, count(*) FROM accident_history GROUP BY weather_condition"""


def _top(spark: SparkSession, data_dir: str, col: str, n: int, null_token: str | None = None) -> DataFrame:
    df = _history(spark, data_dir)
    if null_token:
        df = df.withColumn(col, codes.fill_missing_category(F.col(col), null_token))
    counts = vocabulary.value_counts(df, col, "accidents")
    return vocabulary.top_values(counts, col, n, "accidents").select("rank", col, "accidents")


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 128 most frequent cities; ties by value, NULL last."""
    return _top(spark, data_dir, "city", 128)


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 128 most frequent streets; ties by value, NULL last."""
    return _top(spark, data_dir, "street", 128)


def top_weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most frequent weather conditions, a missing one counted as ``NULL``."""
    return _top(spark, data_dir, "weather_condition", 30, vocabulary.NULL_TOKEN)


def _top_sql(col: str, n: int, expr: str | None = None) -> str:
    e = expr or col
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {e} ASC NULLS LAST) AS INTEGER) AS rank,
       {e} AS {col}, count(*) AS accidents
FROM accident_history GROUP BY {e}
ORDER BY rank LIMIT {n}"""


TOP_CITIES_SQL = _top_sql("city", 128)
TOP_STREETS_SQL = _top_sql("street", 128)
TOP_WEATHER_CONDITIONS_SQL = _top_sql("weather_condition", 30, "coalesce(weather_condition, 'NULL')")

# --- durations, quantiles and trimming ---------------------------------------


def _positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.positive_durations(_history(spark, data_dir))


def positive_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents whose duration is known and above zero."""
    return _positive(spark, data_dir).select("id", "Duration")


POSITIVE_DURATIONS_SQL = f"WITH {PARSED_HISTORY_SQL} SELECT id, Duration FROM timed WHERE Duration > 0"


def duration_quantile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact discrete 0.99 quantile of positive durations (a value in the data)."""
    return quantiles.exact_quantile(_positive(spark, data_dir), "Duration", 0.99,
                                    out="duration_quantile")


DURATION_QUANTILE_EXACT_SQL = f"""WITH {PARSED_HISTORY_SQL}
SELECT 0.99::DOUBLE AS p, count(*) AS rows, quantile_disc(Duration, 0.99) AS duration_quantile
FROM timed WHERE Duration > 0 HAVING count(*) > 0"""


def duration_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.99 quantile of positive durations within a 1e-4 rank error, from a mergeable sketch."""
    return quantiles.approx_quantile(_positive(spark, data_dir), "Duration", 0.99, 1e-4,
                                     out="duration_quantile")


def _trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    positive = _positive(spark, data_dir)
    return feat.trim(positive, feat.duration_cut(positive))


def trim_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive durations at most their exact 0.99 quantile."""
    positive = _positive(spark, data_dir)
    cut = quantiles.quantile_value(quantiles.exact_quantile(positive, "Duration", 0.99))
    return quantiles.trim_at(positive, "Duration", cut).select("id", "Duration")


TRIMMED_SQL = f"""{PARSED_HISTORY_SQL},
positive AS (SELECT * FROM timed WHERE Duration > 0),
trimmed AS (SELECT * FROM positive
            WHERE Duration <= (SELECT quantile_disc(Duration, 0.99) FROM positive))"""

TRIM_DURATION_OUTLIERS_SQL = f"WITH {TRIMMED_SQL} SELECT id, Duration FROM trimmed"


def coarse_quantile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim at an approximate 0.99 quantile with a coarse 0.01 rank error (nearly a no-op)."""
    positive = _positive(spark, data_dir)
    cut = quantiles.quantile_value(quantiles.approx_quantile(positive, "Duration", 0.99, 0.01))
    return quantiles.trim_at(positive, "Duration", cut).select("id", "Duration")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of accidents with every value the models need."""
    return cleaning.drop_incomplete(_parsed(spark, data_dir)).select("id")


COMPLETE_WHERE_SQL = """severity IS NOT NULL AND Start_TS IS NOT NULL AND End_TS IS NOT NULL
  AND start_lat IS NOT NULL AND NOT isnan(start_lat) AND start_lng IS NOT NULL AND NOT isnan(start_lng)
  AND temperature_f IS NOT NULL AND NOT isnan(temperature_f)
  AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct)
  AND pressure_in IS NOT NULL AND NOT isnan(pressure_in)
  AND visibility_mi IS NOT NULL AND NOT isnan(visibility_mi)
  AND wind_speed_mph IS NOT NULL AND NOT isnan(wind_speed_mph)
  AND weather_timestamp IS NOT NULL AND wind_direction IS NOT NULL AND civil_twilight IS NOT NULL
  AND sunrise_sunset IS NOT NULL AND state IS NOT NULL"""

DROP_INCOMPLETE_ROWS_SQL = f"WITH {PARSED_HISTORY_SQL} SELECT id FROM timed WHERE {COMPLETE_WHERE_SQL}"


def training_labels(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows that reach training (trimmed and complete) with both labels, plus any
    ``extra`` raw columns."""
    complete = cleaning.drop_incomplete(_trimmed(spark, data_dir))
    return feat.labelled(complete).select("id", "severity", "Duration", "Duration_Class", *extra)


TRAINING_LABELS_SQL = f"""WITH {TRIMMED_SQL}
SELECT id, severity, Duration, {DURATION_CLASS_SQL_EXPR} AS Duration_Class
FROM trimmed WHERE {COMPLETE_WHERE_SQL}"""


def keyed_train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train or test side of each training row, by a seeded hash of its id."""
    rows = training_labels(spark, data_dir)
    return rows.select("id", split.side_of(F.col("id"), seed, (0.8, 0.2)).alias("side"))


KEYED_TRAIN_TEST_SPLIT_SQL = f"""WITH {TRIMMED_SQL}
SELECT id, CASE WHEN ('0x' || substr(md5('42:' || id), 1, 8))::UBIGINT / 4294967296.0 < 0.8
                THEN 'train' ELSE 'test' END AS side
FROM trimmed WHERE {COMPLETE_WHERE_SQL}"""


def vocabulary_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, street and weather vocabularies of the trimmed rows, learned in one pass
    and saved beside the models for scoring."""
    vocab = vocabulary.learn_vocabularies(_trimmed(spark, data_dir))
    return vocabulary.save_vocabulary(vocab, snapshot_folder(spark, data_dir))


def snapshot_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the vocabularies of the history's present files are saved; other files have another folder."""
    files = input_fingerprint(read_table(spark, data_dir, "accident_history"))
    return f"{model_dir(spark, data_dir)}/vocabularies/{files.replace(':', '_')}"


VOCAB_COUNTED_SQL = f"""{TRIMMED_SQL},
stacked AS (
  SELECT 'city' AS column_name, city AS value FROM trimmed
  UNION ALL SELECT 'street', street FROM trimmed
  UNION ALL SELECT 'weather_condition', coalesce(weather_condition, 'NULL') FROM trimmed
),
counted AS (
  SELECT column_name, value, count(*) AS rows,
         row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC NULLS LAST) AS rn
  FROM stacked GROUP BY column_name, value
)"""

VOCABULARY_SNAPSHOT_SQL = f"""WITH {VOCAB_COUNTED_SQL}
SELECT column_name, CAST(rn AS INTEGER) AS rank, value, rows FROM counted
WHERE rn <= CASE column_name WHEN 'weather_condition' THEN 30 ELSE 128 END"""


def _cleaned_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    trimmed = _trimmed(spark, data_dir)
    return vocabulary.apply_vocabularies(trimmed, vocabulary.learn_vocabularies(trimmed))


def collapse_rare_cities_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and street outside their learned top 128 become ``Other``."""
    return _cleaned_trimmed(spark, data_dir).select("id", "City_Cleaned", "Street_Cleaned")


VOCAB_CTE_SQL = f"""{VOCAB_COUNTED_SQL},
vocab AS (
  SELECT column_name, value FROM counted
  WHERE rn <= CASE column_name WHEN 'weather_condition' THEN 30 ELSE 128 END AND value IS NOT NULL
),
cleaned AS (
  SELECT *,
    CASE WHEN city IN (SELECT value FROM vocab WHERE column_name = 'city') THEN city ELSE 'Other' END
      AS City_Cleaned,
    CASE WHEN street IN (SELECT value FROM vocab WHERE column_name = 'street') THEN street ELSE 'Other' END
      AS Street_Cleaned,
    CASE WHEN coalesce(weather_condition, 'NULL') IN
              (SELECT value FROM vocab WHERE column_name = 'weather_condition')
         THEN coalesce(weather_condition, 'NULL') ELSE 'Other' END AS Weather_Condition_Cleaned
  FROM trimmed
)"""

COLLAPSE_RARE_CITIES_STREETS_SQL = f"WITH {VOCAB_CTE_SQL} SELECT id, City_Cleaned, Street_Cleaned FROM cleaned"


def collapse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather outside its learned top 30 becomes ``Other``; a missing one is ``NULL``."""
    return _cleaned_trimmed(spark, data_dir).select("id", "Weather_Condition_Cleaned")


COLLAPSE_WEATHER_SQL = f"WITH {VOCAB_CTE_SQL} SELECT id, Weather_Condition_Cleaned FROM cleaned"


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    trimmed = _trimmed(spark, data_dir)
    lists = vocabulary.vocabulary_lists(vocabulary.learn_vocabularies(trimmed))
    return feat.training_rows(trimmed, lists)


def category_index_table(rows: DataFrame, columns=feat.CATEGORICAL) -> DataFrame:
    """``(column_name, value, idx, rows)``: values numbered by falling count, ties by value.

    The numbering the models' indexers learn; the window's groups are the
    columns, each bounded by its category count (which the forests' bins must
    cover anyway).
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    counts = (rows.select(F.explode(pairs).alias("p"))
              .filter(F.col("p.value").isNotNull())
              .groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.select("column_name", "value",
                         (F.row_number().over(order) - 1).cast("double").alias("idx"), "rows")


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexes of the seven categorical features over the rows that reach training."""
    return category_index_table(_training_rows(spark, data_dir))


CATEGORY_INDEXES_SQL = f"""WITH {VOCAB_CTE_SQL},
rows_ AS (SELECT * FROM cleaned WHERE {COMPLETE_WHERE_SQL}),
features_stacked AS (
  SELECT 'wind_direction' AS column_name, wind_direction AS value FROM rows_
  UNION ALL SELECT 'civil_twilight', civil_twilight FROM rows_
  UNION ALL SELECT 'Weather_Condition_Cleaned', Weather_Condition_Cleaned FROM rows_
  UNION ALL SELECT 'sunrise_sunset', sunrise_sunset FROM rows_
  UNION ALL SELECT 'state', state FROM rows_
  UNION ALL SELECT 'City_Cleaned', City_Cleaned FROM rows_
  UNION ALL SELECT 'Street_Cleaned', Street_Cleaned FROM rows_
)
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC) - 1)::DOUBLE AS idx,
       count(*) AS rows
FROM features_stacked WHERE value IS NOT NULL GROUP BY column_name, value"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-feature vector of each training row, indexed as the models index it."""
    from crashcast.plans.models import fit_features

    rows = _training_rows(spark, data_dir)
    prep = fit_features(rows)
    return prep.transform(rows).select(
        "id", "Duration_Class", "severity", vector_to_array(F.col("features")).alias("features"))


# --- summaries ----------------------------------------------------------------


def slot_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean duration per time slot and duration class, positive durations only.

    The mean is the sum of whole seconds divided once, so it is exact and does
    not depend on how rows are split across tasks.
    """
    df = _positive(spark, data_dir).withColumns({
        "TimeSlot": times.time_slot(F.hour("Start_TS")),
        "Duration_Class": codes.duration_class(F.col("Duration")),
        "_seconds": F.unix_timestamp("End_TS") - F.unix_timestamp("Start_TS"),
    })
    return (df.groupBy("TimeSlot", "Duration_Class").agg(
        F.count(F.lit(1)).alias("accidents"),
        (F.sum("_seconds") / F.lit(60.0) / F.count(F.lit(1))).alias("avg_duration_minutes"),
        F.max("Duration").alias("max_duration_minutes")))


SLOT_DURATION_SUMMARY_SQL = f"""WITH {PARSED_HISTORY_SQL}
SELECT {TIME_SLOT_SQL_EXPR} AS TimeSlot, {DURATION_CLASS_SQL_EXPR} AS Duration_Class,
       count(*) AS accidents,
       sum(floor(epoch(End_TS))::BIGINT - floor(epoch(Start_TS))::BIGINT) / 60.0 / count(*)
         AS avg_duration_minutes,
       max(Duration) AS max_duration_minutes
FROM timed WHERE Duration > 0 GROUP BY 1, 2"""


def hour_band_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per traffic hour band and severity, for parseable starts."""
    df = _parsed(spark, data_dir).filter(F.col("Start_TS").isNotNull())
    counts = (df.groupBy(times.hour_band(F.hour("Start_TS")).alias("band"), "severity")
              .agg(F.count(F.lit(1)).alias("accidents")))
    band = F.col("band")
    return counts.select("band", "severity", times.twilight_period(band).alias("twilight_period"),
                         times.traffic_factor(band).alias("traffic_factor"), "accidents")


HOUR_BAND_SQL_EXPR = """CASE WHEN h BETWEEN 5 AND 6 THEN 5 WHEN h BETWEEN 7 AND 9 THEN 7
  WHEN h BETWEEN 10 AND 15 THEN 10 WHEN h BETWEEN 16 AND 18 THEN 16 WHEN h BETWEEN 19 AND 21 THEN 19
  ELSE 22 END"""

HOUR_BAND_SEVERITY_SQL = f"""WITH {PARSED_HISTORY_SQL},
banded AS (SELECT severity, {HOUR_BAND_SQL_EXPR.replace('h ', 'hour(Start_TS) ')} AS band
           FROM timed WHERE Start_TS IS NOT NULL)
SELECT band, severity,
       CASE band WHEN 5 THEN 'Dawn' WHEN 19 THEN 'Dusk' WHEN 22 THEN 'Night' ELSE 'Day' END
         AS twilight_period,
       CASE band WHEN 5 THEN 1.0 WHEN 7 THEN 1.3 WHEN 10 THEN 1.0 WHEN 16 THEN 1.5 WHEN 19 THEN 1.1
         ELSE 0.8 END::DOUBLE AS traffic_factor,
       count(*) AS accidents
FROM banded GROUP BY band, severity"""


def severity_by_weather_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per weather family and severity, with each severity's share of its family."""
    history = _history(spark, data_dir).select("weather_condition", "severity")
    families = read_table(spark, data_dir, "weather_families")
    tagged = enrich.with_weather_family(history, families)
    counts = (tagged.groupBy(F.coalesce(F.col("weather_family"), F.lit("Unmatched"))
                             .alias("weather_family"), "severity")
              .agg(F.count(F.lit(1)).alias("accidents")))
    # Families x severities: a small table, so the per-family window is tiny.
    total = F.sum("accidents").over(Window.partitionBy("weather_family"))
    return counts.withColumn("share", F.col("accidents") / total)


SEVERITY_BY_WEATHER_FAMILY_SQL = """
WITH lookup AS (SELECT unnest(conditions) AS condition, family FROM weather_families),
tagged AS (
  SELECT coalesce(l.family, 'Unmatched') AS weather_family, h.severity
  FROM accident_history h LEFT JOIN lookup l ON h.weather_condition = l.condition
)
SELECT weather_family, severity, count(*) AS accidents,
       count(*) / sum(count(*)) OVER (PARTITION BY weather_family) AS share
FROM tagged GROUP BY weather_family, severity"""
