"""Training-zone bands over supplied edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Heart-rate zone edges in bpm; zone 1 lies below the first edge, zone 5 at or above the last.
HEART_RATE_EDGES = (136, 152, 167, 182)
# Pace zone edges in seconds per km, slowest first; zone 1 at or above 298, zone 6 below 202.
PACE_EDGES = (298, 256, 230, 215, 202)


def rising_band(value: Column, edges: Sequence[float]) -> Column:
    """1 + the number of edges at or below the value; each band includes its lower edge."""
    zone = F.lit(1)
    for edge in edges:
        zone = zone + F.when(value >= edge, 1).otherwise(0)
    return F.when(value.isNotNull(), zone)


def falling_band(value: Column, edges: Sequence[float]) -> Column:
    """For edges listed slowest first: 1 + the number of edges above the value."""
    zone = F.lit(1)
    for edge in edges:
        zone = zone + F.when(value < edge, 1).otherwise(0)
    return F.when(value.isNotNull(), zone)
