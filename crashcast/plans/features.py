"""The 21 model features, defined once for training, batch and stream scoring.

Learning (the duration cut, vocabularies, category indexes, forests) is kept
apart from applying (stateless expressions), so a record's features depend
only on that record and on values learned beforehand - never on the other
records in its batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.functions import codes, numbers, times
from crashcast.operators import cleaning, quantiles, vocabulary

# Categorical features, in the order their indexes are learned.
CATEGORICAL = ["wind_direction", "civil_twilight", "Weather_Condition_Cleaned", "sunrise_sunset",
               "state", "City_Cleaned", "Street_Cleaned"]


def idx(c: str) -> str:
    return f"{c}_idx"


# Model input vector, in this fixed order.
VECTOR_FEATURES = [
    "start_lat", "start_lng", idx("state"), "temperature_f", "humidity_pct", "pressure_in",
    "visibility_mi", idx("wind_direction"), "wind_speed_mph", idx("sunrise_sunset"),
    idx("civil_twilight"), "Hour", "DayOfWeek", "Month", "Weather_Hour", "Weather_Day",
    "TimeSlot", idx("City_Cleaned"), idx("Street_Cleaned"), "Junction_Bin",
    idx("Weather_Condition_Cleaned"),
]

# Feature columns before indexing, as a feature table carries them.
FEATURE_COLUMNS = [
    "start_lat", "start_lng", "state", "temperature_f", "humidity_pct", "pressure_in",
    "visibility_mi", "wind_direction", "wind_speed_mph", "sunrise_sunset", "civil_twilight",
    "Hour", "DayOfWeek", "Month", "Weather_Hour", "Weather_Day", "TimeSlot", "City_Cleaned",
    "Street_Cleaned", "Junction_Bin", "Weather_Condition_Cleaned",
]

# Numeric inputs whose absence makes a record unscorable; ``start_time`` stands
# for the five calendar parts derived from it.
SCORING_REQUIRED = ["start_lat", "start_lng", "temperature_f", "humidity_pct", "pressure_in",
                    "visibility_mi", "wind_speed_mph", "start_time"]

LABELS = ["severity", "Duration_Class"]
DURATION_P = 0.99


def with_calendar(df: DataFrame, start: str = "Start_TS") -> DataFrame:
    """Hour, DayOfWeek (1 = Sunday), Month and TimeSlot of the start time."""
    s = F.col(start)
    return df.withColumns({
        "Hour": F.hour(s), "DayOfWeek": F.dayofweek(s), "Month": F.month(s),
        "TimeSlot": times.time_slot(F.hour(s)),
    })


def with_weather_time(df: DataFrame, observed: str | None = "weather_timestamp",
                      start: str = "Start_TS") -> DataFrame:
    """Weather_Hour (hour) and Weather_Day (the month, despite its name) of the weather
    observation; the start time stands in when the input has no observation column."""
    src = F.col(observed) if observed and observed in df.columns else F.col(start)
    return df.withColumns({"Weather_Hour": F.hour(src), "Weather_Day": F.month(src)})


def with_snapped_coordinates(df: DataFrame, mode: str = "half_up") -> DataFrame:
    return df.withColumns({
        "start_lat": numbers.snap_to_grid(F.col("start_lat"), 1, mode),
        "start_lng": numbers.snap_to_grid(F.col("start_lng"), 1, mode),
    })


def positive_durations(history: DataFrame) -> DataFrame:
    """Rows with parsed ``Start_TS``/``End_TS`` and a ``Duration`` above 0."""
    return cleaning.keep_positive_duration(
        cleaning.with_duration(cleaning.with_parsed_times(history)))


def duration_cut(positive: DataFrame, p: float = DURATION_P) -> float | None:
    """The exact ``p`` quantile of ``Duration``: a single fitted value (None without rows)."""
    return quantiles.quantile_value(quantiles.exact_quantile(positive, "Duration", p))


def trim(positive: DataFrame, cut: float | None) -> DataFrame:
    """Keep durations at most the cut; nothing survives when there was no cut."""
    return quantiles.trim_at(positive, "Duration", cut)


def feature_table(df: DataFrame, vocab_lists: dict[str, list[str]],
                  keep: Sequence[str | Column] = (), labels: Sequence[str] = (),
                  observed: str | None = "weather_timestamp") -> DataFrame:
    """The 21 feature columns (plus ``keep`` and ``labels``) for each row of ``df``.

    ``df`` needs ``Start_TS`` and the raw accident columns.  Coordinates are
    snapped half-up, categories collapsed with the learned vocabularies, and
    the junction flag encoded as 0/1.
    """
    out = with_calendar(df)
    out = with_weather_time(out, observed)
    out = out.withColumn("Junction_Bin", codes.flag_bit(F.col("junction")))
    out = out.withColumns(vocabulary.cleaned_columns(vocab_lists))
    out = with_snapped_coordinates(out)
    return cleaning.select_features(out, FEATURE_COLUMNS, labels=labels, keep=keep)


def labelled(trimmed: DataFrame) -> DataFrame:
    return trimmed.withColumn("Duration_Class", codes.duration_class(F.col("Duration")))


def training_rows(trimmed: DataFrame, vocab_lists: dict[str, list[str]],
                  keep: Sequence[str] = ("id",)) -> DataFrame:
    """Complete, labelled feature rows of trimmed history rows."""
    complete = cleaning.drop_incomplete(trimmed)
    return feature_table(labelled(complete), vocab_lists, keep=keep, labels=["Duration", *LABELS])


def missing_inputs(df: DataFrame) -> Column:
    """Names of the required scoring inputs a record lacks, in a fixed order."""
    flags = []
    for name in SCORING_REQUIRED:
        if name == "start_time":
            gone = times.parse_time("start_time").isNull()
        else:
            gone = cleaning.missing(df, name)
        flags.append(F.when(gone, F.lit(name)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def scoring_table(incoming: DataFrame, vocab_lists: dict[str, list[str]],
                  keep: Sequence[str] = ("record_id",),
                  carry: dict[str, Column] | None = None) -> DataFrame:
    """Feature rows of incoming records, with ``keep`` and ``carry`` columns carried through.

    ``carry`` maps new names to expressions over the raw record; they are
    evaluated before any feature step rounds or collapses a value.  Needs no
    end time or label and filters nothing; valid on streams.
    """
    carry = carry or {}
    parsed = (incoming.withColumns(carry) if carry else incoming) \
        .withColumn("Start_TS", times.parse_time("start_time"))
    return feature_table(parsed, vocab_lists, keep=[*keep, *carry], observed=None)
