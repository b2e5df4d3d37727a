"""Numeric functions: grid rounding, the wind-chill stand-in and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snap_to_grid(c: Column, scale: int = 1, mode: str = "half_up") -> Column:
    """Round a coordinate to ``scale`` decimals on its shortest decimal form.

    ``half_up`` rounds halves away from zero (40.25 -> 40.3, -74.05 -> -74.1);
    ``half_even`` rounds them to the even digit (40.25 -> 40.2, -74.05 -> -74.0).
    """
    if mode == "half_up":
        return F.round(c, scale)
    if mode == "half_even":
        return F.bround(c, scale)
    raise ValueError(f"unknown rounding mode {mode!r}")


def wind_chill(temperature: Column, wind_speed: Column) -> Column:
    """Linear wind-chill stand-in: temperature minus 0.7 times wind speed, one decimal, halves to even."""
    return F.bround(temperature - F.lit(0.7) * wind_speed, 1)


_SPLITTER = 134217729.0  # 2**27 + 1, Veltkamp's constant for splitting a double


def _two_product(a: Column, b: float) -> tuple[Column, Column]:
    """Dekker's exact product: ``a * b == p + e`` exactly, in plain double arithmetic."""
    p = a * F.lit(b)
    c = a * F.lit(_SPLITTER)
    a_hi = c - (c - a)
    a_lo = a - a_hi
    cb = b * _SPLITTER
    b_hi = cb - (cb - b)
    b_lo = b - b_hi
    e = (((a_hi * F.lit(b_hi) - p) + a_hi * F.lit(b_lo)) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)
    return p, e


def fixed_decimals(c: Column, digits: int) -> Column:
    """Text of a double with exactly ``digits`` decimals, rounded on its exact binary value.

    A value whose exact binary expansion lies above the halfway point rounds up,
    below it rounds down, and an exact half rounds away from zero (the rule of
    JavaScript's ``toFixed``).  Java's ``%.4f`` instead rounds the shortest
    decimal form, which differs on values such as 0.00015.
    """
    scale = 10 ** digits
    magnitude = F.abs(c)
    fraction = magnitude % F.lit(1.0)
    p, e = _two_product(fraction, float(scale))
    base = F.floor(p)
    # Sign of (exact fraction * scale) - (base + 0.5): p - (base + 0.5) is exact near a tie.
    above_half = ((p - (base + F.lit(0.5))) + e) >= 0
    units = base + F.when(above_half, 1).otherwise(0)
    carried = units == scale
    whole = magnitude - fraction + F.when(carried, 1.0).otherwise(0.0)
    text = F.format_string(f"%.0f.%0{digits}d", whole, F.when(carried, 0).otherwise(units).cast("long"))
    signed = F.when(c < 0, F.concat(F.lit("-"), text)).otherwise(text)
    # Infinity has no fraction.
    return F.when(F.isnan(fraction), c.cast("string")).when(c.isNotNull(), signed)


def number_text(c: Column) -> Column:
    """Shortest round-trip text of a double, without a trailing ``.0`` on whole numbers."""
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, c.cast("long").cast("string")).otherwise(c.cast("string"))
