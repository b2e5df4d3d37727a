"""The prediction message: assembling, encoding and strict decoding.

A message is one JSON object per scored record::

    {"severity": 2.0, "duration": 60, "duration_name": "Medium",
     "location": {"lat": .., "lng": ..}, "timestamp": <epoch seconds>,
     "details": {"temperature", "weather", "time", "estimated_duration",
                 "duration_minutes", "duration_class", "city", "street"}}

Decoding is strict: the value must be UTF-8 text holding exactly one JSON
object, with no ``NaN`` token, no truncation and nothing after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.functions import codes
from crashcast.sources.schemas import MESSAGE

# Flat columns of a message, in published order.
MESSAGE_COLUMNS = [
    "severity", "duration", "duration_name", "lat", "lng", "emitted_at", "temperature",
    "weather", "time", "estimated_duration", "duration_minutes", "duration_class", "city",
    "street",
]

UNKNOWN_PLACE = "Unknown"

_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
JSON_SPACE = " \t\n\r"


def message_columns(severity: Column, duration_class: Column, emitted_at: Column,
                    lat: Column, lng: Column, temperature: Column, weather: Column,
                    time_text: Column, city: Column, street: Column) -> list[Column]:
    """The flat message columns from predictions and the record's raw fields.

    Coordinates, weather and place are the raw values (before any rounding or
    collapsing); a missing city or street is published as ``Unknown``.
    """
    cls = duration_class.cast("int")
    name = codes.class_to_name(cls)
    minutes = codes.class_to_minutes(cls)
    return [
        severity.cast("double").alias("severity"),
        minutes.cast("int").alias("duration"),
        name.alias("duration_name"),
        lat.alias("lat"),
        lng.alias("lng"),
        emitted_at.alias("emitted_at"),
        temperature.alias("temperature"),
        weather.alias("weather"),
        time_text.alias("time"),
        name.alias("estimated_duration"),
        codes.minutes_text(minutes).alias("duration_minutes"),
        cls.alias("duration_class"),
        F.coalesce(city, F.lit(UNKNOWN_PLACE)).alias("city"),
        F.coalesce(street, F.lit(UNKNOWN_PLACE)).alias("street"),
    ]


def epoch_seconds(ts: Column) -> Column:
    """Timestamp as epoch seconds with a microsecond fraction."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59, the timestamp range.
MIN_EPOCH_SECONDS = -62135596800.0
MAX_EPOCH_SECONDS = 253402300799.0


def from_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp, to the nearest microsecond; NULL outside
    the timestamp range."""
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_micros(F.round(seconds * F.lit(1_000_000.0)).cast("long")))


def nest(cols: dict[str, Column]) -> Column:
    """Nest flat message columns (by name) into the published structure."""
    def c(name: str) -> Column:
        return cols[name].alias(name)

    return F.struct(
        c("severity"), c("duration"), c("duration_name"),
        F.struct(c("lat"), c("lng")).alias("location"),
        epoch_seconds(cols["emitted_at"]).alias("timestamp"),
        F.struct(
            c("temperature"), c("weather"), c("time"), c("estimated_duration"),
            c("duration_minutes"), c("duration_class"), c("city"), c("street"),
        ).alias("details"),
    )


def nest_message(df: DataFrame) -> Column:
    """Nest the flat message columns of ``df`` into the published structure."""
    return nest({name: F.col(name) for name in MESSAGE_COLUMNS})


def encode_json(message: Column) -> Column:
    """Serialise a message struct as JSON text (NULL fields are left out)."""
    return F.to_json(message)


def utf8_text(raw: Column) -> Column:
    """Bytes as a string, unchecked (see :func:`readable_text` for display)."""
    return raw.cast("string")


def readable_text(raw: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD (never an error)."""
    return F.make_valid_utf8(raw.cast("string"))


def is_strict_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON object.

    Spark's JSON reader stops after the first value, so whatever follows would
    pass unnoticed.  The text is therefore read as the first of two elements of an
    array, with its own hash as the second: only if the text is one whole value
    does the array have exactly two elements with that hash at its end.
    """
    digest = F.md5(text)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>", _STRICT_JSON)
    whole = (F.size(pair) == 2) & (F.element_at(pair, -1) == digest)
    return F.coalesce(whole & F.ltrim(text, F.lit(JSON_SPACE)).startswith("{"), F.lit(False))


def decode_fields(text: Column) -> Column:
    """Typed message struct parsed from JSON text (missing keys and type mismatches give NULL)."""
    return F.from_json(text, MESSAGE, _STRICT_JSON)


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``value`` (text), ``msg`` (typed struct) and ``reason`` to topic records.

    ``reason`` is NULL for a valid message, ``malformed`` when the value is not
    UTF-8 text holding one strict JSON object, and ``no_location`` when it is
    such an object but ``location.lat`` or ``location.lng`` is missing or not a
    number.

    Each value is parsed exactly twice (syntax check, typed decode).  Both
    parses are produced by a one-row ``inline`` so that filters on ``reason``
    run on its output instead of being pushed below it, which would re-run the
    parses inside the filter.
    """
    value = utf8_text(F.col("msg_value"))
    parsed = F.struct(
        (F.is_valid_utf8(value) & is_strict_json_object(value)).alias("_well_formed"),
        decode_fields(value).alias("_decoded"))
    df = records.select("*", value.alias("value"), F.inline(F.array(parsed)))
    well_formed = F.col("_well_formed")
    df = df.withColumn("msg", F.when(well_formed, F.col("_decoded")))
    has_location = F.col("msg.location.lat").isNotNull() & F.col("msg.location.lng").isNotNull()
    reason = (F.when(~well_formed, F.lit("malformed"))
              .when(~has_location, F.lit("no_location")))
    return df.withColumn("reason", reason).drop("_well_formed", "_decoded")


def flat_decoded(df: DataFrame) -> list[Column]:
    """Flat message columns from the ``msg`` struct of :func:`classify_records`."""
    m = "msg"
    return [
        F.col(f"{m}.severity").alias("severity"),
        F.col(f"{m}.duration").alias("duration"),
        F.col(f"{m}.duration_name").alias("duration_name"),
        F.col(f"{m}.location.lat").alias("lat"),
        F.col(f"{m}.location.lng").alias("lng"),
        from_epoch_seconds(F.col(f"{m}.timestamp")).alias("emitted_at"),
        F.col(f"{m}.details.temperature").alias("temperature"),
        F.col(f"{m}.details.weather").alias("weather"),
        F.col(f"{m}.details.time").alias("time"),
        F.col(f"{m}.details.estimated_duration").alias("estimated_duration"),
        F.col(f"{m}.details.duration_minutes").alias("duration_minutes"),
        F.col(f"{m}.details.duration_class").alias("duration_class"),
        F.col(f"{m}.details.city").alias("city"),
        F.col(f"{m}.details.street").alias("street"),
    ]
