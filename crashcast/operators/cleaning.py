"""Row and column cleaning of accident tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast.functions import times

# The 23 input columns the models never use.
UNUSED_COLUMNS = [
    "id", "source", "zipcode", "timezone", "airport_code", "amenity", "wind_chill_f",
    "distance_mi", "bump", "give_way", "no_exit", "railway", "description", "county",
    "precipitation_in", "turning_loop", "roundabout", "station", "stop", "nautical_twilight",
    "astronomical_twilight", "country", "traffic_calming",
]

# Values a training row must have: NULL or NaN in any of them drops the row.
# Start_TS and End_TS are the parsed start_time and end_time.
REQUIRED_FOR_TRAINING = [
    "severity", "Start_TS", "End_TS", "start_lat", "start_lng", "temperature_f",
    "humidity_pct", "pressure_in", "visibility_mi", "wind_speed_mph", "weather_timestamp",
    "wind_direction", "civil_twilight", "sunrise_sunset", "state",
]


def drop_unused(df: DataFrame, cols: Iterable[str] = UNUSED_COLUMNS) -> DataFrame:
    """Drop the listed columns; names the table lacks are ignored."""
    return df.drop(*cols)


def with_parsed_times(df: DataFrame, start: str = "start_time", end: str = "end_time",
                      any_fraction: bool = False) -> DataFrame:
    """Add ``Start_TS`` and ``End_TS`` parsed from the wall-clock text columns.

    The two parses come out of a one-row ``inline``, so each runs once per row:
    filters on the parsed times (or on durations derived from them) apply to
    its output instead of being pushed below it, where Catalyst would repeat
    the parsing inside the filter and again in the projection.
    """
    parsed = F.struct(times.parse_time(start, any_fraction).alias("Start_TS"),
                      times.parse_time(end, any_fraction).alias("End_TS"))
    return df.select("*", F.inline(F.array(parsed)))


def with_duration(df: DataFrame) -> DataFrame:
    """Add ``Duration`` in minutes from ``Start_TS`` and ``End_TS``."""
    return df.withColumn("Duration", times.duration_minutes("Start_TS", "End_TS"))


def keep_positive_duration(df: DataFrame, col: str = "Duration") -> DataFrame:
    """Keep rows whose duration is above 0; NULL durations go too."""
    return df.filter(F.col(col) > 0)


def missing(df: DataFrame, col: str) -> Column:
    """True when a column is NULL, or NaN for floating types."""
    c = F.col(col)
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_incomplete(df: DataFrame, cols: Sequence[str] = REQUIRED_FOR_TRAINING) -> DataFrame:
    """Remove rows with NULL or NaN in any of ``cols``."""
    return df.dropna(subset=list(cols))


def select_features(df: DataFrame, features: Sequence[str], labels: Sequence[str] = (),
                    keep: Sequence[str] = ()) -> DataFrame:
    """Keep key columns, the features, then the labels."""
    return df.select(*keep, *features, *labels)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20,
            columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, with the table's row count and column names.

    The rows come from a top-k plan (each task keeps ``n``); the count is one
    more pass.  ``row_count`` and ``column_names`` repeat on every row.
    """
    names = F.array(*[F.lit(c) for c in df.columns])
    total = df.count()
    first = df.select(*(columns or df.columns)).orderBy(*order_by).limit(n)
    return first.withColumns({"row_count": F.lit(total).cast("long"), "column_names": names})
