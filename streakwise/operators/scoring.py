"""Decoding answers and scoring form rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakwise.functions.decode import decode_exact, decode_trimmed, decode_yn
from streakwise.functions.scores import unweighted_score, weighted_score
from streakwise.functions.text import na_to_null
from streakwise.functions.times import parse_ts_lenient, parse_ts_strict
from streakwise.habits import HABITS
from streakwise.operators.errors import require_columns

DECODERS = {"exact": decode_exact, "trimmed": decode_trimmed, "yn": decode_yn}


def habit_flags(how: str) -> dict[str, Column]:
    """The five 0/1 flag expressions under one decoding."""
    decode = DECODERS[how]
    return {h: decode(F.col(h)) for h in HABITS}


def decode_answers(df: DataFrame, how: str, key: str = "row_no") -> DataFrame:
    """key and the five answers decoded to 0/1 under ``how``."""
    require_columns(df.columns, (key, *HABITS), "answer table")
    flags = habit_flags(how)
    return df.select(key, *[flags[h].alias(h) for h in HABITS])


def score_rows(form: DataFrame, weighted: bool) -> DataFrame:
    """row_no and daily_score: weighted from the exact decoding, else unweighted from trimmed."""
    require_columns(form.columns, ("row_no", *HABITS), "form export")
    if weighted:
        score = weighted_score(habit_flags("exact"))
    else:
        score = unweighted_score(habit_flags("trimmed"))
    return form.select("row_no", score.alias("daily_score"))


def scored_form(form: DataFrame, weighted: bool, strict_ts: bool = False) -> DataFrame:
    """One row per form row: row_no, ts, username (NA text null), flags, daily_score.

    ``weighted`` selects the summary scoring (exact decoding, weights 2/2/1/2/2),
    otherwise the league scoring (trimmed decoding, all weights 1).
    """
    require_columns(form.columns, ("row_no", "form_timestamp", "username", *HABITS), "form export")
    flags = habit_flags("exact" if weighted else "trimmed")
    score = weighted_score(flags) if weighted else unweighted_score(flags)
    parse = parse_ts_strict if strict_ts else parse_ts_lenient
    return form.select(
        "row_no",
        parse(F.col("form_timestamp")).alias("ts"),
        na_to_null(F.col("username")).alias("username"),
        *[flags[h].alias(h) for h in HABITS],
        score.alias("daily_score"),
    )


def daily_score_listing(form: DataFrame) -> DataFrame:
    """Every form row with its timestamp, username and weighted daily score."""
    return scored_form(form, weighted=True).select("row_no", "ts", "username", "daily_score")
