"""Form submissions and check-ins as one log, so that check-ins reach the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakwise.functions.rounding import round_half_even
from streakwise.functions.scores import weighted_score
from streakwise.functions.text import na_to_null
from streakwise.functions.times import parse_ts_lenient
from streakwise.habits import HABITS
from streakwise.operators.scoring import habit_flags
from streakwise.operators.streaks import user_streaks


def combined_log(form: DataFrame, checkins: DataFrame) -> DataFrame:
    """One row per user and day: the five flags of the day's latest entry, and where it came from.

    Usernames are lower-cased, as in journals.  At the same time a check-in
    wins over a form row, then the larger entry number.  Both sources are
    reduced to a row per user and day by one aggregate.
    """
    user = F.lower(na_to_null(F.col("username"))).alias("username")

    def entries(df: DataFrame, day: Column, time: Column, checkin: bool, number: str, how: str) -> DataFrame:
        flags = [flag.alias(habit) for habit, flag in habit_flags(how).items()]
        latest = F.struct(time.alias("time"), F.lit(checkin).alias("checkin"), F.col(number).alias("number"), *flags)
        return df.select(user, day.alias("day"), latest.alias("entry")).where("username is not null and day is not null")

    ts = parse_ts_lenient(F.col("form_timestamp"))
    submitted = entries(form, F.to_date(ts), ts, False, "row_no", "exact")
    typed = entries(checkins, F.col("log_date"), F.col("entered_at").cast("timestamp_ntz"), True, "seq", "yn")
    latest = submitted.union(typed).groupBy("username", "day").agg(F.max("entry").alias("entry"))
    return latest.select("username", "day", "entry.checkin", *[f"entry.{h}" for h in HABITS])


def write_combined_log(log: DataFrame, path: str) -> None:
    """Write the log as a table; a later run replaces it."""
    log.write.mode("overwrite").parquet(path)


def combined_user_summary(log: DataFrame) -> DataFrame:
    """The all-time summary of each user of a combined log.

    A user has at most one row a day, so the log is dealt out by user once and
    everything about a user is worked out where those rows are.
    """
    scored = log.repartition("username").withColumn("ts", F.col("day").cast("timestamp_ntz")).withColumn(
        "daily_score", weighted_score({h: F.col(h) for h in HABITS})
    )
    return user_streaks(scored, marks=["checkin"], one_a_day=True).select(
        "username",
        "total_score",
        round_half_even(F.col("total_score") / F.col("days_logged")).alias("average_score"),
        "days_logged",
        F.col("checkin").alias("checkin_days"),
        "academic_streak",
        "physical_streak",
        "mental_streak",
    )
