"""Declared schemas of the tables the jobs read and the message they write.

Reading with a declared schema skips type inference (a full pass over CSV
input) and pins every column's type, so a malformed file fails fast instead of
silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B, TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                     T.BooleanType(), T.TimestampType())


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Recorded accidents, in stored column order.
ACCIDENT_HISTORY = _struct([
    ("id", S), ("source", S), ("severity", I), ("start_time", S), ("end_time", S),
    ("start_lat", D), ("start_lng", D), ("end_lat", D), ("end_lng", D), ("distance_mi", D),
    ("description", S), ("street", S), ("city", S), ("county", S), ("state", S),
    ("zipcode", S), ("country", S), ("timezone", S), ("airport_code", S),
    ("weather_timestamp", TS), ("temperature_f", D), ("wind_chill_f", D),
    ("humidity_pct", D), ("pressure_in", D), ("visibility_mi", D), ("wind_direction", S),
    ("wind_speed_mph", D), ("precipitation_in", D), ("weather_condition", S),
    ("amenity", B), ("bump", B), ("crossing", B), ("give_way", B), ("junction", B),
    ("no_exit", B), ("railway", B), ("roundabout", B), ("station", B), ("stop", B),
    ("traffic_calming", B), ("traffic_signal", B), ("turning_loop", B),
    ("sunrise_sunset", S), ("civil_twilight", S), ("nautical_twilight", S),
    ("astronomical_twilight", S),
])

# New accident records to score, in stored column order.
INCOMING_ACCIDENTS = _struct([
    ("record_id", L), ("sent_at", TS), ("start_time", S), ("end_time", S),
    ("temperature_f", D), ("humidity_pct", D), ("pressure_in", D), ("visibility_mi", D),
    ("wind_speed_mph", D), ("precipitation_in", D), ("weather_condition", S),
    ("wind_direction", S), ("civil_twilight", S), ("sunrise_sunset", S), ("state", S),
    ("city", S), ("street", S), ("wind_chill_f", D), ("junction", B), ("crossing", B),
    ("traffic_signal", B), ("start_lat", D), ("start_lng", D),
])

# Raw records of the prediction topic, named after their Kafka counterparts.
TOPIC_RECORDS = _struct([
    ("msg_partition", L), ("msg_offset", L), ("msg_time", TS), ("msg_value", T.BinaryType()),
])

CITY_PROFILES = _struct([
    ("city", S), ("state", S), ("lat_min", D), ("lat_max", D), ("lng_min", D),
    ("lng_max", D), ("temp_min", D), ("temp_max", D),
])

STREET_PROFILES = _struct([("street", S), ("road_type", S), ("traffic_mult", D)])

WEATHER_FAMILIES = _struct([("family", S), ("conditions", T.ArrayType(S))])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "accident_history": ACCIDENT_HISTORY,
    "incoming_accidents": INCOMING_ACCIDENTS,
    "prediction_messages": TOPIC_RECORDS,
    "city_profiles": CITY_PROFILES,
    "street_profiles": STREET_PROFILES,
    "weather_families": WEATHER_FAMILIES,
}

# The published prediction message (one JSON object per scored record).
MESSAGE = T.StructType([
    T.StructField("severity", D),
    T.StructField("duration", I),
    T.StructField("duration_name", S),
    T.StructField("location", _struct([("lat", D), ("lng", D)])),
    T.StructField("timestamp", D),
    T.StructField("details", _struct([
        ("temperature", D), ("weather", S), ("time", S), ("estimated_duration", S),
        ("duration_minutes", S), ("duration_class", I), ("city", S), ("street", S),
    ])),
])
