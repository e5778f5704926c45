"""Daily scores from decoded habit flags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from streakwise.habits import LEAGUE_WEIGHTS, SUMMARY_WEIGHTS


def weighted_sum(flags: Mapping[str, Column], weights: Mapping[str, int]) -> Column:
    """Sum of flag * weight over the habits named in ``weights``."""
    total = F.lit(0)
    for habit, weight in weights.items():
        total = total + flags[habit] * F.lit(weight)
    return total.cast("int")


def weighted_score(flags: Mapping[str, Column]) -> Column:
    """Summary score, 0 to 9."""
    return weighted_sum(flags, SUMMARY_WEIGHTS)


def unweighted_score(flags: Mapping[str, Column]) -> Column:
    """League score, 0 to 5."""
    return weighted_sum(flags, LEAGUE_WEIGHTS)
