"""Rounding as the reports print it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int = 2) -> Column:
    """Scale by 10**places, round half to even, scale back.

    This is how NumPy rounds a float64, so 23/40 gives 0.57 and 49/40 gives
    1.23; ``F.round`` (half up) and ``F.bround`` (decimal half even) can
    differ from it by one unit in the last place.
    """
    scale = float(10**places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)
