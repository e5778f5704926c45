"""Consecutive-day streaks.

A streak group (academic, physical, mental) is a set of habits.  A form row
qualifies for a group when every habit of the group is 1 and the row has a
timestamp.  Walking a user's qualifying rows in day order, a row starts a
new run unless its day is exactly one day after the previous row's day, so
a second row on the same day restarts the run.  The streak is the length of
the latest run.

Scale.  One account may send a large share of all rows, so nothing here
puts all of one user's rows in one task.  Rows are first rolled up per
(user, day) with map-side partial aggregation; a user then has at most one
row per calendar day, and the run logic works on those bounded day rows.
For a day holding c qualifying rows with the previous qualifying day p:

* the day's first row continues the previous run when p is the day before,
  and every further row on the day starts a new run;
* the latest run therefore starts on the latest day s that has c >= 2 or
  whose day before has no qualifying row, and its length is
  ``last_day - s + 1`` (each day after s holds exactly one row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakwise.habits import STREAK_GROUPS, STREAK_LABELS

GROUPS: tuple[str, ...] = tuple(STREAK_GROUPS)
RUNS_AT_ONCE = 1 << 16  # run numbers that one row is turned into at once


def qualifies(group: str) -> Column:
    """The row qualifies for ``group``: every habit is 1 and ts is known."""
    cond = F.col("ts").isNotNull()
    for habit in STREAK_GROUPS[group]:
        cond = cond & (F.col(habit) == F.lit(1))
    return cond


def qualifying_rows(scored: DataFrame) -> DataFrame:
    """One row per (row_no, streak_group) the row qualifies for, users known.

    Input: rows of ``scored_form``.  Output: row_no, username, streak_group,
    ts, day.  A narrow transformation: no shuffle.
    """
    groups = F.array_compact(F.array(*[F.when(qualifies(g), F.lit(g)) for g in GROUPS]))
    return scored.where(F.col("username").isNotNull()).select(
        "row_no",
        "username",
        F.explode(groups).alias("streak_group"),
        "ts",
        F.to_date("ts").alias("day"),
    )


def numbered_runs(qualifying: DataFrame) -> DataFrame:
    """Each qualifying row with its day gap and run number.

    Rows are ordered by ts, then row_no, inside (username, streak_group).
    gap is the calendar days since the previous row (0 for the first row and
    for further rows of a day); run_no counts the rows up to and including
    this one whose gap is not exactly 1.

    Rows are dealt out once, by user, group and minute, so a busy account is
    spread over its minutes.  Each minute's rows are numbered on their own; the
    run arithmetic runs on one short row per minute that has any.
    """
    users = ["username", "streak_group"]
    minute = F.hour("ts") * F.lit(60) + F.minute("ts")
    slot = (F.unix_date("day") * F.lit(1440) + minute).alias("slot")
    rows = qualifying.select("row_no", *users, "ts", slot)
    # Everything about a slot but its own rows: a small table, joined where the rows already are.
    slots = rows.groupBy(*users, "slot").agg(F.count(F.lit(1)).alias("n"))
    slots = slots.withColumn("day", F.date_from_unix_date(F.floor(F.col("slot") / 1440).cast("int")))
    by_slot = Window.partitionBy(*users).orderBy("slot")
    earlier = by_slot.rowsBetween(Window.unboundedPreceding, -1)
    last_day = F.lag("day").over(by_slot)
    slots = slots.withColumns({"opens": last_day.isNull() | (last_day != F.col("day")), "last_day": last_day})
    slots = slots.withColumn("follows", F.coalesce(F.col("opens") & (F.datediff("day", "last_day") == 1), F.lit(False)))
    # A slot starts a run with each of its rows, but for a first row that goes on with the day before.
    starts = F.sum(F.col("n") - F.col("follows").cast("int"))
    slots = slots.withColumn("starts_before", F.coalesce(starts.over(earlier), F.lit(0))).drop("n")
    local = F.row_number().over(Window.partitionBy(*users, "slot").orderBy("ts", "row_no"))
    joined = rows.withColumn("k", local).join(slots, [*users, "slot"])
    first = F.col("opens") & (F.col("k") == 1)
    gap = F.when(first, F.coalesce(F.datediff("day", "last_day"), F.lit(0))).otherwise(F.lit(0))
    run_no = F.col("starts_before") + F.col("k") - F.col("follows").cast("int")
    return joined.select(
        "row_no",
        "streak_group",
        "username",
        "ts",
        "day",
        gap.cast("int").alias("gap"),
        run_no.cast("long").alias("run_no"),
    )


def day_gaps(qualifying: DataFrame) -> DataFrame:
    """Days since the previous qualifying row, for each one of a user and group.

    Only a day's first row (by ts, then row_no) can have a gap, so the days
    carry their first row and their gap, and no row is numbered.
    """
    key = ["username", "streak_group", "day"]
    days = qualifying.groupBy(*key).agg(F.min(F.struct("ts", "row_no")).alias("first"))
    by_day = Window.partitionBy("username", "streak_group").orderBy("day")
    gap = F.coalesce(F.datediff("day", F.lag("day").over(by_day)), F.lit(0))
    days = days.select(*key, F.col("first.row_no").alias("first_row"), gap.alias("gap"))
    return qualifying.join(days, key).select(
        "row_no",
        "streak_group",
        "username",
        "day",
        F.when(F.col("row_no") == F.col("first_row"), F.col("gap")).otherwise(F.lit(0)).cast("int").alias("gap"),
    )


def run_numbers(qualifying: DataFrame) -> DataFrame:
    return numbered_runs(qualifying).select("row_no", "streak_group", "username", "run_no")


def run_lengths(qualifying: DataFrame) -> DataFrame:
    """Length and first and last day of every run per (username, streak_group).

    Worked out from row counts per day: a day's first row goes on with the
    run of the day before or starts one, and each further row starts one.
    Only a day's first and last run can reach into other days; those between
    have one row each and are written out in small ranges, spread over tasks.
    """
    users = ["username", "streak_group"]
    days = qualifying.groupBy(*users, "day").agg(F.count(F.lit(1)).alias("c"))
    by_day = Window.partitionBy(*users).orderBy("day")
    follows = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) == 1, F.lit(False))
    days = days.withColumn("starts", F.col("c") - follows.cast("int"))
    last_run = F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = days.withColumn("last", last_run).withColumn("first", F.col("last") - F.col("c") + 1)
    outer = F.explode(F.array_distinct(F.array("first", "last"))).alias("run_no")
    linked = (
        days.select(*users, "day", outer)
        .groupBy(*users, "run_no")
        .agg(F.count(F.lit(1)).alias("run_length"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    between = days.where("c > 2").select(*users, "day", F.expr("first + 1 AS first"), F.expr("last - 1 AS last"))
    for step in (RUNS_AT_ONCE**2, RUNS_AT_ONCE):
        starts = F.explode(F.sequence("first", "last", F.lit(step))).alias("first")
        between = between.select(*users, "day", starts, "last").withColumn(
            "last", F.least("last", F.col("first") + (step - 1))
        )
    single = between.repartition(*users, "first").select(
        *users,
        F.explode(F.sequence("first", "last")).alias("run_no"),
        F.lit(1).cast("long").alias("run_length"),
        F.col("day").alias("first_day"),
        F.col("day").alias("last_day"),
    )
    return linked.union(single)


def daily_rollup(scored: DataFrame, marks: Sequence[str] = (), one_a_day: bool = False) -> DataFrame:
    """Per (username, day): score sum, row count and qualifying rows per group.

    Rows without a timestamp form the day-null row, which counts in totals
    and never in streaks.  Users that are null are dropped.  For each boolean
    column in ``marks``, the rows where it is true are counted too.  With
    ``one_a_day``, ``scored`` has one row per user and day, and nothing is grouped.
    """
    rows = scored.where(F.col("username").isNotNull())
    day = F.to_date("ts").alias("day")
    counted = {f"q_{g}": qualifies(g) for g in GROUPS} | {mark: F.col(mark) for mark in marks}
    flags = {name: F.when(condition, F.lit(1)).otherwise(F.lit(0)) for name, condition in counted.items()}
    if one_a_day:
        sums = [F.col("daily_score").alias("score_sum"), F.lit(1).alias("rows")]
        return rows.select("username", day, *sums, *[flag.alias(name) for name, flag in flags.items()])
    return rows.groupBy("username", day).agg(
        F.sum("daily_score").alias("score_sum"),
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(flag).alias(name) for name, flag in flags.items()],
    )


def rollup_to_users(daily: DataFrame, marks: Sequence[str] = ()) -> DataFrame:
    """Per username: total_score, days_logged, the latest streak per group and the sums of ``marks``.

    One window over the per-day rows (bounded per user by the calendar) and
    one aggregate that reuses its partitioning.
    """
    before = (
        Window.partitionBy("username").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = {}
    for g in GROUPS:
        q = F.col(f"q_{g}")
        prev = F.max(F.when(q > 0, F.col("day"))).over(before)
        starts[g] = (q > 0) & ((q >= 2) | prev.isNull() | (F.datediff("day", prev) != 1))
    marked = daily.select(
        "username",
        "day",
        "score_sum",
        "rows",
        *[F.col(f"q_{g}") for g in GROUPS],
        *[starts[g].alias(f"s_{g}") for g in GROUPS],
        *marks,
    )
    aggs = [
        F.sum("score_sum").cast("long").alias("total_score"),
        F.sum("rows").cast("long").alias("days_logged"),
    ]
    for g in GROUPS:
        last_day = F.max(F.when(F.col(f"q_{g}") > 0, F.col("day")))
        run_start = F.max(F.when(F.col(f"s_{g}"), F.col("day")))
        aggs.append(
            F.coalesce(F.datediff(last_day, run_start) + F.lit(1), F.lit(0))
            .cast("long")
            .alias(f"{g}_streak")
        )
    aggs += [F.sum(mark).alias(mark) for mark in marks]
    return marked.groupBy("username").agg(*aggs)


def user_streaks(scored: DataFrame, marks: Sequence[str] = (), one_a_day: bool = False) -> DataFrame:
    """username, total_score, days_logged, the three ``<group>_streak`` columns and the counts of ``marks``."""
    return rollup_to_users(daily_rollup(scored, marks, one_a_day), marks)


def latest_run(scored: DataFrame) -> DataFrame:
    """Long form: one row per (username, streak_group) with the latest streak."""
    wide = user_streaks(scored)
    return wide.select(
        "username",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(g).alias("streak_group"), F.col(f"{g}_streak").alias("streak"))
                    for g in GROUPS
                ]
            )
        ),
    )


def streak_of(scored: DataFrame, group: str) -> DataFrame:
    """username and the latest streak of one group, for every user with a row."""
    return user_streaks(scored).select("username", F.col(f"{group}_streak").alias("streak"))


def streak_series(summary: DataFrame) -> DataFrame:
    """Chart data: three rows per user labelled Academic, Physical and Mental."""
    return summary.select(
        "username",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(STREAK_LABELS[g]).alias("category"),
                        F.col(f"{g}_streak").alias("streak_length"),
                    )
                    for g in GROUPS
                ]
            )
        ),
    )
