"""Form submissions as a stream: scored rows, the user summary, calendar leagues.

Late rows are the norm here (a row may be weeks older than rows already
seen), and none is dropped for lateness:

* scored rows are stateless and go straight to a Parquet file sink, which
  with its checkpoint writes every row exactly once;
* the user summary keeps per-(user, day) rollups, packed into a row per user,
  one epoch folder per micro-batch, and now and then adds them all up in one
  (``is_whole``).  A batch recomputes the summary of just the users it touched from all their
  days, so a late row that joins or splits a run changes the streak exactly
  as if every row had arrived at once;
* the calendar league adds a batch to the latest totals of the weeks it
  touches and writes the revised rows.  The table is its own state, so memory
  does not grow with users and weeks, and weeks that are over are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streakwise.functions.rounding import round_half_even
from streakwise.functions.times import week_start
from streakwise.operators.scoring import daily_score_listing, scored_form
from streakwise.operators.streaks import GROUPS, daily_rollup
from streakwise.operators.summary import summary_from_daily
from streakwise.streaming.folders import (
    AVAILABLE_NOW,
    epoch_folder,
    is_whole,
    latest_per_key,
    read_state,
    write_epoch,
)


def start_daily_scores(
    arrivals: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every arriving row, scored, to the Parquet table at ``out_dir``.

    Runs until the arrivals on hand are processed (available-now trigger);
    a later start with the same checkpoint picks up only newer files.
    """
    scored = daily_score_listing(arrivals).select("row_no", "ts", "username", "daily_score")
    return (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _added_up(days: DataFrame) -> DataFrame:
    """One row per user and day from the rollups of several micro-batches."""
    sums = ("score_sum", "rows", *[f"q_{g}" for g in GROUPS])
    return days.groupBy("username", "day").agg(*[F.sum(c).alias(c) for c in sums])


_DAY_COLUMNS = ("day", "score_sum", "rows", *[f"q_{g}" for g in GROUPS])


def _packed(days: DataFrame) -> DataFrame:
    """One row per user with an array for each column: far fewer bytes than a row per day."""
    users = days.groupBy("username").agg(F.collect_list(F.struct(*_DAY_COLUMNS)).alias("days"))
    return users.select("username", *[F.col(f"days.{c}").alias(c) for c in _DAY_COLUMNS])


def _unpacked(users: DataFrame) -> DataFrame:
    return users.select("username", F.inline(F.arrays_zip(*_DAY_COLUMNS)))


def start_user_summary(
    arrivals: DataFrame, state_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the all-time user summary current under ``state_dir``.

    ``state_dir/daily`` holds the rollups and ``state_dir/summary`` the
    revised summary rows, both by epoch; `current_summary` reads the table.
    """
    daily_dir = f"{state_dir.rstrip('/')}/daily"
    summary_dir = f"{state_dir.rstrip('/')}/summary"

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        days = daily_rollup(scored_form(batch, weighted=True))
        if epoch and is_whole(epoch):
            earlier = _unpacked(read_state(spark, daily_dir, epoch - 1))
            days = _added_up(earlier.unionByName(days))
        write_epoch(_packed(days), daily_dir, epoch)
        # Users are dealt out while packed; all later steps find them in place.
        history = read_state(spark, daily_dir, epoch).repartition("username")
        if not is_whole(epoch):
            touched = spark.read.parquet(epoch_folder(daily_dir, epoch)).select("username").distinct()
            history = history.join(touched, "username", "left_semi")
        write_epoch(summary_from_daily(_added_up(_unpacked(history))), summary_dir, epoch)

    return (
        arrivals.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def current_summary(spark, state_dir: str) -> DataFrame:
    """The summary table: each user's row from the latest epoch that touched them."""
    versions = read_state(spark, f"{state_dir.rstrip('/')}/summary")
    return latest_per_key(versions, ["username"])


def _league_totals(batch: DataFrame) -> DataFrame:
    """A batch's own score sum and row count per calendar week and user."""
    rows = scored_form(batch, weighted=False, strict_ts=True).where(
        F.col("ts").isNotNull() & F.col("username").isNotNull()
    )
    return rows.groupBy(week_start(F.col("ts")).alias("week_start"), "username").agg(
        F.sum("daily_score").cast("long").alias("total_score"), F.count(F.lit(1)).alias("days_logged")
    )


def _revised_league(totals: DataFrame, out_dir: str, epoch: int) -> DataFrame:
    """The league rows that a batch's totals change, or all of them in a whole epoch."""
    keys = ["week_start", "username"]
    sums = ("total_score", "days_logged")
    if epoch:
        earlier = read_state(totals.sparkSession, out_dir, epoch - 1)
        if not is_whole(epoch):
            weeks = [row[0] for row in totals.select("week_start").distinct().collect()]
            earlier = earlier.where(F.col("week_start").isin(weeks))
        # A key's totals only grow, so its greatest ones are the latest.
        earlier = earlier.select(*keys, *[F.col(c).alias(f"earlier_{c}") for c in sums])
        both = totals.unionByName(earlier, allowMissingColumns=True).groupBy(*keys)
        added = both.agg(
            F.sum("days_logged").alias("new"),
            *[(F.coalesce(F.sum(c), F.lit(0)) + F.coalesce(F.max(f"earlier_{c}"), F.lit(0))).alias(c) for c in sums],
        )
        totals = added if is_whole(epoch) else added.where(F.col("new").isNotNull())
    average = round_half_even(F.col("total_score") / F.col("days_logged")).alias("average_score")
    return totals.select(*keys, *sums, average)


def start_calendar_league(
    arrivals: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Revised calendar-week league rows under ``out_dir``, one epoch folder per batch.

    Timestamps are read strictly: text that is neither NA nor a readable
    timestamp stops the job.  Rows without a timestamp or user never count.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        # Kept while they are used, so the submissions are read and scored once.
        totals = _league_totals(batch).persist()
        try:
            write_epoch(_revised_league(totals, out_dir, epoch), out_dir, epoch)
        finally:
            totals.unpersist()

    return (
        arrivals.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def current_league(spark, out_dir: str) -> DataFrame:
    """Every (week_start, username) league row at its latest revision."""
    return latest_per_key(read_state(spark, out_dir), ["week_start", "username"])
