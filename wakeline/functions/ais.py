"""Constants and normalization expressions for AIS report fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value for speed over ground, in knots, meaning "not available".
SOG_NOT_AVAILABLE = 102.3
# Navigation status codes that describe vessel movement.
NAV_STATUSES = {0: "under way", 1: "at anchor", 5: "moored", 7: "fishing"}
# Reports with an arrival delay above this many seconds are considered late.
MAX_DELAY_SECONDS = 3600


def reported_knots() -> Column:
    """Return ``sog`` in knots, or null if it is not available."""
    return F.when(F.col("sog") < SOG_NOT_AVAILABLE, F.col("sog"))


def normalize_ship_type() -> Column:
    """Trim and lowercase ``ship_type``, returning null if it is blank."""
    return F.nullif(F.lower(F.trim("ship_type")), F.lit(""))
