"""Rounding and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column, scale: int = 1) -> Column:
    """Round half away from zero on the decimal value, as in SQL ``ROUND(x::numeric, n)``.

    The value passes through ``decimal(28, 9)`` first so the result does not depend on the
    binary expansion of the double (1.05 rounds to 1.1)."""
    return F.round(value.try_cast("decimal(28,9)"), scale).cast("double")


def round_half_even_int(value: Column) -> Column:
    """Round a double to the nearest whole number, ties to even, as an int;
    null beyond its range."""
    return F.bround(value, 0).try_cast("int")


def pace_seconds_per_km(speed_kmh: Column) -> Column:
    """Pace in seconds per km from a speed in km/h; null for a zero or null speed."""
    return F.try_divide(F.lit(3600.0), speed_kmh)
