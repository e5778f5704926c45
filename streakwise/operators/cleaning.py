"""Cleaning the raw form export: NA text, timestamps and the typed load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.functions.text import na_to_null
from streakwise.functions.times import parse_ts_lenient, parse_ts_strict
from streakwise.habits import HABITS
from streakwise.operators.errors import require_columns
from streakwise.streaming.folders import publish_once

# Text columns of the form export, in export order.
FORM_TEXT_COLUMNS: tuple[str, ...] = ("form_timestamp", "username", *HABITS, "notes")


def na_token_cleanup(form: DataFrame) -> DataFrame:
    """Every text column with NA text turned into null; other values unchanged."""
    require_columns(form.columns, ("row_no", *FORM_TEXT_COLUMNS), "form export")
    return form.select("row_no", *[na_to_null(F.col(c)).alias(c) for c in FORM_TEXT_COLUMNS])


def timestamps_lenient(form: DataFrame) -> DataFrame:
    """row_no and the parsed timestamp; unreadable text gives null."""
    return form.select("row_no", parse_ts_lenient(F.col("form_timestamp")).alias("ts"))


def timestamps_strict(form: DataFrame) -> DataFrame:
    """row_no and the parsed timestamp; unreadable non-NA text fails the job.

    There is no filter in this plan, so every row's text is checked.
    """
    return form.select("row_no", parse_ts_strict(F.col("form_timestamp")).alias("ts"))


def typed_load(form: DataFrame) -> DataFrame:
    """The form export as a typed submissions table, one row per export row.

    Raw texts are kept (NA text becomes null) and each doubtful row carries a
    problem code: 'missing username' first, then 'bad timestamp'.
    """
    ts = parse_ts_lenient(F.col("form_timestamp"))
    user = na_to_null(F.col("username"))
    return form.select(
        "row_no",
        ts.alias("ts"),
        F.to_date(ts).alias("log_date"),
        user.alias("username"),
        *[na_to_null(F.col(c)).alias(c) for c in (*HABITS, "notes")],
        F.when(user.isNull(), F.lit("missing username"))
        .when(ts.isNull(), F.lit("bad timestamp"))
        .alias("problem"),
    )


def write_typed_load(typed: DataFrame, path: str, quarantine_path: str | None = None) -> None:
    """Write the typed table partitioned by log_date, replacing any earlier run.

    Rows with a problem are also copied to ``quarantine_path``.  Overwrite
    mode makes a rerun replace the table rather than add rows.
    """
    typed.write.mode("overwrite").partitionBy("log_date").parquet(path)
    if quarantine_path is not None:
        typed.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def write_checked_load(form: DataFrame, path: str) -> None:
    """Write the typed table by day once every timestamp of the export has been read strictly.

    An unreadable timestamp stops the job and leaves no table at ``path``.
    So whoever reads the table knows that all of the export was checked, and
    may read a few days alone (see ``league.checked_weekly_league``).  A table
    that is already there stays as it is.
    """
    ts = parse_ts_strict(F.col("form_timestamp"))
    checked = typed_load(form.withColumn("form_timestamp", ts.cast("string"))).drop("problem")
    by_day = checked.hint("rebalance", "log_date")
    publish_once(form.sparkSession, path, by_day.write.partitionBy("log_date").parquet)
