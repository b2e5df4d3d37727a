"""Code tables: duration classes, severity labels, marker sizes and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration classes: upper bound in minutes (right-closed), reported minutes and name.
DURATION_BOUNDS = (5, 15, 60, 180)
CLASS_MINUTES = (5, 15, 60, 180)      # classes 0-3; anything else reports 360
OTHER_CLASS_MINUTES = 360
CLASS_NAMES = ("Very Short", "Short", "Medium", "Long")  # anything else is "Very Long"
OTHER_CLASS_NAME = "Very Long"

# Severity levels 1-4: display name and colour; grey marks a location with no known level.
SEVERITY_NAMES = {1: "Minor", 2: "Moderate", 3: "Severe", 4: "Fatal"}
SEVERITY_COLORS = {1: "#22c55e", 2: "#facc15", 3: "#f97316", 4: "#dc2626"}
UNKNOWN_COLOR = "#9ca3af"

# Map marker size by duration name; a missing or empty name counts as Medium,
# any other text gets 8.
MARKER_SIZES = {"Very Short": 6, "Short": 8, "Medium": 10, "Long": 12, "Very Long": 16}
DEFAULT_NAME = "Medium"
OTHER_MARKER_SIZE = 8


def duration_class(duration: Column, bounds=DURATION_BOUNDS) -> Column:
    """Right-closed classes 0..len(bounds); a NULL duration falls into the last class."""
    expr = None
    for cls, bound in enumerate(bounds):
        expr = F.when(duration <= bound, cls) if expr is None else expr.when(duration <= bound, cls)
    return expr.otherwise(len(bounds))


def class_to_minutes(cls: Column) -> Column:
    expr = None
    for value, minutes in enumerate(CLASS_MINUTES):
        expr = F.when(cls == value, minutes) if expr is None else expr.when(cls == value, minutes)
    return expr.otherwise(OTHER_CLASS_MINUTES)


def class_to_name(cls: Column) -> Column:
    expr = None
    for value, name in enumerate(CLASS_NAMES):
        expr = F.when(cls == value, name) if expr is None else expr.when(cls == value, name)
    return expr.otherwise(OTHER_CLASS_NAME)


def minutes_text(minutes: Column) -> Column:
    """``60`` -> ``"60 minutes"``."""
    return F.concat(minutes.cast("string"), F.lit(" minutes"))


def round_severity(severity: Column) -> Column:
    """Round halves upward: floor(x + 0.5), as an int; NULL stays NULL, and a value that
    no int holds gives NULL."""
    return F.floor(severity + F.lit(0.5)).try_cast("int")


def _lookup(key: Column, table: dict) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(key == k, v) if expr is None else expr.when(key == k, v)
    return expr


def severity_name(rounded: Column) -> Column:
    """Name of a rounded severity 1-4; NULL for anything else."""
    return _lookup(rounded, SEVERITY_NAMES)


def severity_color(rounded: Column) -> Column:
    return _lookup(rounded, SEVERITY_COLORS)


def is_known_severity(rounded: Column) -> Column:
    """True for rounded severities 1-4, false otherwise (NULL included)."""
    return F.coalesce(rounded.between(1, 4), F.lit(False))


def marker_size(duration_name: Column) -> Column:
    name = F.coalesce(F.nullif(duration_name, F.lit("")), F.lit(DEFAULT_NAME))
    return F.coalesce(_lookup(name, MARKER_SIZES), F.lit(OTHER_MARKER_SIZE))


def flag_bit(flag: Column) -> Column:
    """1 for true, 0 for false or NULL."""
    return F.when(flag, 1).otherwise(0)


def fill_missing_category(c: Column, token: str = "NULL") -> Column:
    """Make a missing category a value of its own."""
    return F.coalesce(c, F.lit(token))
