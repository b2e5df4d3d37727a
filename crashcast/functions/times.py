"""Time functions: parsing, durations, calendar parts and hour bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock layout of start and end times; exported ones often carry ".000000000".
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"

# Traffic hour bands: (first hour, last hour, traffic factor, twilight, risk factor).
# The night band wraps midnight: 22-23 and 0-4.
HOUR_BANDS = [
    (5, 6, 1.0, "Dawn", 1.2),
    (7, 9, 1.3, "Day", 1.2),
    (10, 15, 1.0, "Day", 1.0),
    (16, 18, 1.5, "Day", 1.3),
    (19, 21, 1.1, "Dusk", 1.1),
    (22, 4, 0.8, "Night", 1.1),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column, any_fraction: bool = False) -> Column:
    """Parse wall-clock text into a timestamp; unreadable text gives NULL, never an error.

    A fraction has nine digits, or with ``any_fraction`` one to nine.  Years have four.
    """
    text = _col(c)
    length = F.length(text)
    sized = length.between(19, 29) if any_fraction else length.isin(19, 29)
    return F.when(sized & (F.substring(text, 5, 1) == "-"), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``, over 60, as a double.

    Fractions of a second are dropped before subtracting; the result is negative
    when the end precedes the start and NULL when either time is NULL.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(60.0)


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes between two times, rounded toward zero, as a bigint."""
    seconds = F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
    # Casting a double to bigint truncates toward zero.
    return (seconds / F.lit(60)).cast("long")


def time_slot(hour: Column) -> Column:
    """Day part of an hour: 0 for 0-5, 1 for 6-11, 2 for 12-17, otherwise 3 (NULL included)."""
    return F.coalesce(F.floor(hour / 6).cast("int"), F.lit(3))


def day_or_night(hour: Column) -> Column:
    """``Day`` for hours 6-19, ``Night`` otherwise, NULL for a NULL hour."""
    return F.when(hour.isNull(), F.lit(None).cast("string")).when(
        hour.between(6, 19), "Day").otherwise("Night")


def _band_value(hour: Column, pick) -> Column:
    expr = None
    for first, last, *rest in HOUR_BANDS:
        cond = hour.between(first, last) if first <= last else (hour >= first) | (hour <= last)
        value = F.lit(pick(first, rest))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def hour_band(hour: Column) -> Column:
    """First hour of the traffic band holding ``hour`` (5, 7, 10, 16, 19 or 22)."""
    return _band_value(hour, lambda first, rest: first)


def traffic_factor(hour: Column) -> Column:
    return _band_value(hour, lambda first, rest: rest[0])


def twilight_period(hour: Column) -> Column:
    return _band_value(hour, lambda first, rest: rest[1])


def risk_factor(hour: Column) -> Column:
    return _band_value(hour, lambda first, rest: rest[2])
