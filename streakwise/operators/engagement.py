"""How users stay, which habits go together, and whether two logs agree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakwise.functions.text import na_to_null
from streakwise.functions.times import as_datetime, ntz, parse_ts_lenient, week_start
from streakwise.habits import HABITS
from streakwise.operators.ranking import number_within
from streakwise.operators.scoring import habit_flags, scored_form
from streakwise.operators.streaks import GROUPS, daily_rollup


def cohort_retention(form: DataFrame) -> DataFrame:
    """Per starting week and week since: how many of its users sent a row.

    A user belongs to the week of their earliest row.  Each user's weeks are
    gathered in one aggregate; there is at most one per calendar week.
    """
    rows = form.select(
        na_to_null(F.col("username")).alias("username"),
        week_start(parse_ts_lenient(F.col("form_timestamp"))).alias("week"),
    ).where("username is not null and week is not null")
    users = rows.groupBy("username").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = (
        users.select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Every user is active in the first week.  A row per cohort and week is left.
    size = F.max(F.when(F.col("week_no") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week",
        "week_no",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def habit_associations(form: DataFrame) -> DataFrame:
    """For each ordered pair of habits, how often the other is done with and without the first.

    All counts come from one pass without a shuffle of rows.
    """
    flags = form.select(*[flag.alias(h) for h, flag in habit_flags("exact").items()])

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    counts = flags.agg(
        F.count(F.lit(1)).alias("n"),
        *[total(F.col(h)).alias(h) for h in HABITS],
        *[total(F.col(a) * F.col(b)).alias(f"{a}+{b}") for a in HABITS for b in HABITS if a < b],
    )

    def pair(habit: str, other: str) -> Column:
        both = F.col("+".join(sorted((habit, other))))
        return F.struct(
            F.lit(habit).alias("habit"),
            F.lit(other).alias("other"),
            F.col(habit).alias("given_rows"),
            both.alias("both_rows"),
            F.try_divide(both, F.col(habit)).alias("rate_with"),
            F.try_divide(F.col(other) - both, F.col("n") - F.col(habit)).alias("rate_without"),
        )

    return counts.select(F.inline(F.array(*[pair(a, b) for a in HABITS for b in HABITS if a != b])))


def checkin_form_agreement(checkins: DataFrame, form: DataFrame) -> DataFrame:
    """Per user and day with a check-in and a form row, whether both report the same habits.

    The latest check-in and the latest form row of the day count.  Both sides
    are reduced to a row per user and day before they meet.
    """
    latest_checkin = (
        checkins.select(
            na_to_null(F.col("username")).alias("username"),
            F.col("log_date").alias("day"),
            F.struct("seq", *[f.alias(h) for h, f in habit_flags("yn").items()]).alias("entry"),
        )
        .where("username is not null")
        .groupBy("username", "day")
        .agg(F.max("entry").alias("checkin"))
    )
    latest_row = (
        scored_form(form, weighted=False)
        .where("username is not null and ts is not null")
        .groupBy("username", F.to_date("ts").alias("day"))
        .agg(F.max(F.struct("ts", "row_no", *HABITS)).alias("row"))
    )
    same = {h: F.col(f"checkin.{h}") == F.col(f"row.{h}") for h in HABITS}
    agreed = latest_checkin.join(latest_row, ["username", "day"]).select(
        "username", "day", *[s.alias(h) for h, s in same.items()]
    )
    return agreed.withColumn("agree", F.forall(F.array(*HABITS), lambda x: x))


def streak_leaderboard(form: DataFrame, as_of=None) -> DataFrame:
    """Users ranked by the streaks they hold at ``as_of`` (now, if not given), per streak group.

    A run is current if it reached that day or the day before.  Users are
    numbered in blocks of equal streak and leading characters, so no task
    holds all users.
    """
    instant = as_datetime(as_of)
    scored = scored_form(form, weighted=True).where(F.col("ts") <= ntz(instant))
    daily = daily_rollup(scored)
    earlier = Window.partitionBy("username").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def starts(group: str) -> Column:
        rows = F.col(f"q_{group}")
        before = F.max(F.when(rows > 0, F.col("day"))).over(earlier)
        return (rows > 1) | ((rows > 0) & (before.isNull() | (F.datediff("day", before) != 1)))

    marked = daily.select("*", *[starts(g).alias(f"s_{g}") for g in GROUPS])
    users = marked.groupBy("username").agg(
        *[F.max(F.when(F.col(f"q_{g}") > 0, F.col("day"))).alias(f"last_{g}") for g in GROUPS],
        *[F.max(F.when(F.col(f"s_{g}"), F.col("day"))).alias(f"first_{g}") for g in GROUPS],
    )
    yesterday = F.lit(instant.date() - dt.timedelta(days=1))

    def standing(group: str) -> Column:
        first, last = F.col(f"first_{group}"), F.col(f"last_{group}")
        streak = F.when(last >= yesterday, F.datediff(last, first) + 1).otherwise(0)
        return F.struct(F.lit(group).alias("streak_group"), streak.cast("long").alias("streak"), last.alias("last_day"))

    rows = users.select("username", F.inline(F.array(*[standing(g) for g in GROUPS])))
    leading = F.ascii("username").cast("long") * (1 << 21) + F.ascii(F.substring("username", 2, 1))
    behind = rows.withColumn("behind", -F.col("streak"))
    return number_within(
        behind,
        ["streak_group"],
        ["behind", "username"],
        name="position",
        block=F.col("behind") * (1 << 42) + leading,
    ).select("streak_group", "position", "username", "streak", "last_day")
