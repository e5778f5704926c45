"""Weekly league tables: unweighted scores inside a week window.

``as_of`` picks the week; without it that is the current one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.functions.rounding import round_half_even
from streakwise.functions.scores import unweighted_score
from streakwise.functions.times import anchored_week, as_datetime, calendar_week, ntz, week_start
from streakwise.operators.ranking import number_within, with_positions
from streakwise.operators.scoring import habit_flags, scored_form


def _league_rows(form: DataFrame, strict_ts: bool) -> DataFrame:
    return scored_form(form, weighted=False, strict_ts=strict_ts)


def rows_in_window(
    form: DataFrame, start: dt.datetime, end: dt.datetime, end_inclusive: bool, strict_ts: bool
) -> DataFrame:
    """League-scored rows with start <= ts <= end (or < end)."""
    rows = _league_rows(form, strict_ts)
    upper = F.col("ts") <= ntz(end) if end_inclusive else F.col("ts") < ntz(end)
    return rows.where((F.col("ts") >= ntz(start)) & upper)


def anchored_rows(form: DataFrame, as_of=None, strict_ts: bool = True) -> DataFrame:
    start, end = anchored_week(as_of)
    return rows_in_window(form, start, end, end_inclusive=True, strict_ts=strict_ts)


def calendar_rows(form: DataFrame, as_of=None, strict_ts: bool = True) -> DataFrame:
    start, end = calendar_week(as_of)
    return rows_in_window(form, start, end, end_inclusive=False, strict_ts=strict_ts)


def week_filter(form: DataFrame, as_of=None, strict_ts: bool = True) -> DataFrame:
    """row_no and ts of the rows inside the anchored week, bounds inclusive."""
    return anchored_rows(form, as_of, strict_ts).select("row_no", "ts")


def empty_week_check(form: DataFrame, as_of=None, strict_ts: bool = True) -> DataFrame:
    """One row: the anchored week's bounds, its row count and whether it has data."""
    as_of = as_datetime(as_of)
    start, end = anchored_week(as_of)
    counted = anchored_rows(form, as_of, strict_ts).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        ntz(start).alias("week_start"),
        ntz(end).alias("week_end"),
        "rows",
        (F.col("rows") > 0).alias("has_data"),
    )


def league_totals(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per user (and ``keys``): total_score, days_logged and the unrounded average."""
    return (
        rows.where(F.col("username").isNotNull())
        .groupBy(*keys, "username")
        .agg(
            F.sum("daily_score").cast("long").alias("total_score"),
            F.count(F.lit(1)).alias("days_logged"),
        )
        .withColumn("average_score", F.col("total_score") / F.col("days_logged"))
    )


def _ordered_league(totals: DataFrame) -> DataFrame:
    return totals.orderBy(
        F.desc("average_score"), F.desc("total_score"), F.asc("username")
    ).select(
        "username",
        "total_score",
        "days_logged",
        round_half_even(F.col("average_score")).alias("average_score"),
    )


def weekly_totals(form: DataFrame, as_of=None) -> DataFrame:
    """Per-user totals of the anchored week, unordered and unrounded."""
    return league_totals(anchored_rows(form, as_of)).select(
        "username", "total_score", "days_logged", "average_score"
    )


def weekly_league(form: DataFrame, as_of=None) -> DataFrame:
    """League of the anchored week (time of day kept), ordered then rounded."""
    return _ordered_league(league_totals(anchored_rows(form, as_of)))


def checked_weekly_league(checked: DataFrame, as_of=None) -> DataFrame:
    """The anchored week's league from a table written by ``cleaning.write_checked_load``.

    Equal to ``weekly_league`` of the export, whose junk timestamps stopped
    the load already; only the folders of the week's days are read.
    """
    start, end = anchored_week(as_of)
    days = F.col("log_date").between(F.lit(start.date()), F.lit(end.date()))
    week = checked.where(days).where(F.col("ts").between(ntz(start), ntz(end)))
    score = unweighted_score(habit_flags("trimmed"))
    return _ordered_league(league_totals(week.select("username", score.alias("daily_score"))))


def weekly_league_calendar(form: DataFrame, as_of=None) -> DataFrame:
    """League of the calendar week (Monday 00:00 to next Monday 00:00)."""
    return _ordered_league(league_totals(calendar_rows(form, as_of)))


def league_positions(form: DataFrame, as_of=None) -> DataFrame:
    """Anchored-week league positions, fixed on the unrounded average."""
    totals = league_totals(anchored_rows(form, as_of))
    ranked = with_positions(
        totals, [F.desc("average_score"), F.desc("total_score"), F.asc("username")]
    )
    return ranked.select(
        "username",
        "total_score",
        round_half_even(F.col("average_score")).alias("average_score"),
        "position",
    )


def league_history(form: DataFrame) -> DataFrame:
    """Calendar-week league tables for every week with rows, in one result."""
    rows = _league_rows(form, strict_ts=True).where(F.col("ts").isNotNull())
    rows = rows.withColumn("week_start", week_start(F.col("ts")))
    totals = league_totals(rows, keys=("week_start",))
    return totals.select(
        "week_start",
        "username",
        "total_score",
        "days_logged",
        round_half_even(F.col("average_score")).alias("average_score"),
    )


def league_movement(form: DataFrame) -> DataFrame:
    """Calendar-week positions of every user and the change since the week before.

    Positions follow the unrounded average, then the total, then the name.
    A week's users are numbered in blocks of equal average and total, so no
    task holds a whole week.
    """
    rows = _league_rows(form, strict_ts=True).where(F.col("ts").isNotNull())
    rows = rows.withColumn("week_start", week_start(F.col("ts")))
    totals = league_totals(rows, keys=("week_start",))
    # Averages lie between 0 and 5; different ones differ by more than a billionth.
    behind = F.floor((F.lit(5) - F.col("average_score")) * 1_000_000_000)
    block = behind * (1 << 30) + F.greatest(F.lit((1 << 30) - 1) - F.col("total_score"), F.lit(0))
    ordered = totals.select(
        "*", (-F.col("average_score")).alias("_average"), (-F.col("total_score")).alias("_total")
    )
    ranked = number_within(
        ordered, ["week_start"], ["_average", "_total", "username"], name="position", block=block
    ).select("week_start", "username", "position")
    earlier = ranked.select(
        F.date_add("week_start", 7).alias("week_start"), "username", F.col("position").alias("previous_position")
    )
    return ranked.join(earlier, ["week_start", "username"], "left").withColumn(
        "change", F.col("previous_position") - F.col("position")
    )
