"""Jobs over the prediction topic: strict decoding, rejects, display fields,
event descriptions, per-location map state and the event log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.functions import codes
from crashcast.functions import messages as msg
from crashcast.operators import map_state
from crashcast.session import use_utc
from crashcast.sources.tables import read_table

KEY = ["msg_partition", "msg_offset"]


def classified_records(records: DataFrame) -> DataFrame:
    return msg.classify_records(records)


def decoded_from(records: DataFrame) -> DataFrame:
    """Valid messages as flat typed columns, keyed by topic position."""
    c = classified_records(records)
    return c.filter(F.col("reason").isNull()).select(*KEY, *msg.flat_decoded(c))


def rejects_from(records: DataFrame) -> DataFrame:
    """Records that are malformed or carry no location, with the reason and the raw text."""
    c = classified_records(records)
    return c.filter(F.col("reason").isNotNull()).select(
        *KEY, "reason", msg.readable_text(F.col("msg_value")).alias("raw"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "prediction_messages")


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_from(_records(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed messages that carry a location, as typed columns."""
    return _decoded(spark, data_dir)


# DuckDB statement of a strictly valid message: UTF-8, one JSON object, no NaN
# or Infinity token, numeric location.lat and location.lng.
_NUM = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"
_INT = "('UBIGINT', 'BIGINT')"

CLASSIFIED_SQL = rf"""
texts AS (
  SELECT msg_partition, msg_offset, msg_value, try(decode(msg_value)) AS value
  FROM prediction_messages
),
checked AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
      AND NOT regexp_matches(value, '[:\[,]\s*-?(NaN|Infinity)') AS well_formed
  FROM texts
),
checked_json AS (
  SELECT *, CASE WHEN well_formed THEN value END::JSON AS wj FROM checked
),
classified AS (
  SELECT *,
    CASE WHEN NOT well_formed THEN 'malformed'
         WHEN coalesce(json_type(wj, '$.location.lat') IN {_NUM}, false)
              AND coalesce(json_type(wj, '$.location.lng') IN {_NUM}, false) THEN NULL
         ELSE 'no_location' END AS reason
  FROM checked_json
),
decoded AS (
  SELECT msg_partition, msg_offset,
    CASE WHEN json_type(j, '$.severity') IN {_NUM} THEN json_extract(j, '$.severity')::DOUBLE END AS severity,
    CASE WHEN json_type(j, '$.duration') IN {_INT} THEN json_extract(j, '$.duration')::INTEGER END AS duration,
    json_extract_string(j, '$.duration_name') AS duration_name,
    json_extract(j, '$.location.lat')::DOUBLE AS lat,
    json_extract(j, '$.location.lng')::DOUBLE AS lng,
    CASE WHEN json_type(j, '$.timestamp') IN {_NUM}
         THEN make_timestamp(round(json_extract(j, '$.timestamp')::DOUBLE * 1000000)::BIGINT) END AS emitted_at,
    CASE WHEN json_type(j, '$.details.temperature') IN {_NUM}
         THEN json_extract(j, '$.details.temperature')::DOUBLE END AS temperature,
    json_extract_string(j, '$.details.weather') AS weather,
    json_extract_string(j, '$.details.time') AS time,
    json_extract_string(j, '$.details.estimated_duration') AS estimated_duration,
    json_extract_string(j, '$.details.duration_minutes') AS duration_minutes,
    CASE WHEN json_type(j, '$.details.duration_class') IN {_INT}
         THEN json_extract(j, '$.details.duration_class')::INTEGER END AS duration_class,
    json_extract_string(j, '$.details.city') AS city,
    json_extract_string(j, '$.details.street') AS street
  FROM (SELECT *, wj AS j FROM classified WHERE reason IS NULL)
)"""

DECODE_MESSAGES_SQL = f"WITH {CLASSIFIED_SQL} SELECT * FROM decoded"


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records quarantined as ``malformed`` or ``no_location``."""
    return rejects_from(_records(spark, data_dir))


MESSAGE_REJECTS_SQL = f"""WITH {CLASSIFIED_SQL}
SELECT msg_partition, msg_offset, reason, value AS raw FROM classified WHERE reason IS NOT NULL"""


def duration_class_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes, name and minutes text of each message's duration class."""
    cls = F.col("duration_class")
    minutes = codes.class_to_minutes(cls)
    return _decoded(spark, data_dir).select(
        *KEY, cls, minutes.cast("int").alias("minutes"), codes.class_to_name(cls).alias("name"),
        codes.minutes_text(minutes).alias("minutes_text"))


DURATION_CLASS_DECODE_SQL = f"""WITH {CLASSIFIED_SQL},
m AS (SELECT *, CASE duration_class WHEN 0 THEN 5 WHEN 1 THEN 15 WHEN 2 THEN 60 WHEN 3 THEN 180
                     ELSE 360 END AS minutes FROM decoded)
SELECT msg_partition, msg_offset, duration_class, minutes::INTEGER AS minutes,
       CASE duration_class WHEN 0 THEN 'Very Short' WHEN 1 THEN 'Short' WHEN 2 THEN 'Medium'
            WHEN 3 THEN 'Long' ELSE 'Very Long' END AS name,
       minutes || ' minutes' AS minutes_text
FROM m"""


def _displayed(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_state.with_display_fields(_decoded(spark, data_dir))


def severity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded severity (halves up) with its display name and colour."""
    return _displayed(spark, data_dir).select(*KEY, "severity_rounded", "severity_name", "color")


DISPLAY_SQL = f"""{CLASSIFIED_SQL},
display AS (
  SELECT *, floor(severity + 0.5)::INTEGER AS severity_rounded FROM decoded
),
display2 AS (
  SELECT *,
    CASE severity_rounded WHEN 1 THEN 'Minor' WHEN 2 THEN 'Moderate' WHEN 3 THEN 'Severe'
         WHEN 4 THEN 'Fatal' END AS severity_name,
    CASE severity_rounded WHEN 1 THEN '#22c55e' WHEN 2 THEN '#facc15' WHEN 3 THEN '#f97316'
         WHEN 4 THEN '#dc2626' END AS color,
    coalesce(severity_rounded BETWEEN 1 AND 4, false) AS known,
    CASE coalesce(nullif(duration_name, ''), 'Medium') WHEN 'Very Short' THEN 6 WHEN 'Short' THEN 8
         WHEN 'Medium' THEN 10 WHEN 'Long' THEN 12 WHEN 'Very Long' THEN 16 ELSE 8 END AS marker_size,
    coalesce(nullif(duration_name, ''), estimated_duration) AS duration_display
  FROM display
)"""

SEVERITY_LABELS_SQL = f"""WITH {DISPLAY_SQL}
SELECT msg_partition, msg_offset, severity_rounded, severity_name, color FROM display2"""


def known_severity_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose rounded severity is a known level 1-4."""
    return (_displayed(spark, data_dir).filter("known")
            .select(*KEY, "severity_rounded", "emitted_at"))


KNOWN_SEVERITY_MESSAGES_SQL = f"""WITH {DISPLAY_SQL}
SELECT msg_partition, msg_offset, severity_rounded, emitted_at FROM display2 WHERE known"""


def marker_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map marker size from the duration name."""
    return _displayed(spark, data_dir).select(*KEY, "duration_name", "marker_size")


MARKER_SIZES_SQL = f"""WITH {DISPLAY_SQL}
SELECT msg_partition, msg_offset, duration_name, marker_size FROM display2"""


def _described(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_state.describe(_displayed(spark, data_dir).filter("known"))


def describe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text log line and popup text of each message of known severity."""
    return _described(spark, data_dir).select(*KEY, "summary", "detail")


def latest_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current map state per exact location."""
    return map_state.latest_by_location(_decoded(spark, data_dir))


LATEST_BY_LOCATION_SQL = f"""WITH {DISPLAY_SQL}
SELECT lat, lng,
  arg_max(marker_size, (emitted_at, msg_partition, msg_offset)) AS marker_size,
  arg_max(severity_rounded, (emitted_at, msg_partition, msg_offset)) FILTER (WHERE known) AS severity_rounded,
  arg_max(severity_name, (emitted_at, msg_partition, msg_offset)) FILTER (WHERE known) AS severity_name,
  coalesce(arg_max(color, (emitted_at, msg_partition, msg_offset)) FILTER (WHERE known), '#9ca3af') AS color,
  arg_max(duration_display, (emitted_at, msg_partition, msg_offset)) FILTER (WHERE known) AS duration_display,
  arg_max(city, (emitted_at, msg_partition, msg_offset)) FILTER (WHERE known) AS city,
  arg_max(street, (emitted_at, msg_partition, msg_offset)) FILTER (WHERE known) AS street,
  arg_max(weather, (emitted_at, msg_partition, msg_offset)) FILTER (WHERE known) AS weather,
  max(emitted_at) AS last_emitted_at
FROM display2 GROUP BY lat, lng"""


def location_cell_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map state per 0.1-degree grid cell, with a message count."""
    return map_state.location_cells(_decoded(spark, data_dir))


LOCATION_CELL_STATE_SQL = f"""WITH {DISPLAY_SQL},
cells AS (SELECT *, round(lat, 1) AS cell_lat, round(lng, 1) AS cell_lng FROM display2)
SELECT cell_lat, cell_lng,
  arg_max(marker_size, (emitted_at, msg_partition, msg_offset)) AS marker_size,
  arg_max(severity_rounded, (emitted_at, msg_partition, msg_offset)) FILTER (WHERE known) AS severity_rounded,
  arg_max(severity_name, (emitted_at, msg_partition, msg_offset)) FILTER (WHERE known) AS severity_name,
  coalesce(arg_max(color, (emitted_at, msg_partition, msg_offset)) FILTER (WHERE known), '#9ca3af') AS color,
  arg_max(duration_display, (emitted_at, msg_partition, msg_offset)) FILTER (WHERE known) AS duration_display,
  count(*) AS messages
FROM cells GROUP BY cell_lat, cell_lng"""


def recent_events(spark: SparkSession, data_dir: str, n: int = map_state.EVENT_LOG_SIZE) -> DataFrame:
    """The 50 newest messages of known severity, newest first."""
    known = _displayed(spark, data_dir).filter("known")
    return map_state.describe(map_state.recent_events(known, n)).select(
        "position", *KEY, "emitted_at", "summary")
