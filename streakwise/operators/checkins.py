"""Daily check-ins: decoding, the latest entry per user and day, record text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.functions.decode import decode_yn
from streakwise.functions.records import checkin_record
from streakwise.functions.times import as_datetime
from streakwise.habits import HABITS
from streakwise.sources.journal_text import journal_path

CHECKIN_COLUMNS: tuple[str, ...] = (
    "seq",
    "batch_id",
    "username",
    "log_date",
    "entered_at",
    *HABITS,
)


def distinct_entries(checkins: DataFrame) -> DataFrame:
    """One row per seq: rows equal in seq are delivery copies."""
    return checkins.dropDuplicates(["seq"])


def checkin_intake(checkins: DataFrame) -> DataFrame:
    """Each distinct entry with its five answers decoded (only y/Y is 1)."""
    entries = distinct_entries(checkins)
    return entries.select(
        "seq", "username", "log_date", *[decode_yn(F.col(h)).alias(h) for h in HABITS]
    )


def entered_today(entries: DataFrame, now: str | dt.datetime | None = None) -> DataFrame:
    """Entries typed without a date: each counts for today, the day of ``now`` or of the clock."""
    return entries.withColumn("log_date", F.lit(as_datetime(now).date()))


def decode_yn_answers(checkins: DataFrame) -> DataFrame:
    """seq and the five decoded answers, one row per distinct entry."""
    return checkin_intake(checkins).select("seq", *HABITS)


def latest_entries(checkins: DataFrame) -> DataFrame:
    """Per (username, log_date): the entry with the greatest seq, and the entry count.

    Copies share seq, so they neither win twice nor count twice.  One
    aggregate keyed by (username, log_date): partial aggregation keeps the
    shuffle small.
    """
    cols = [c for c in CHECKIN_COLUMNS if c not in ("username", "log_date")]
    return checkins.groupBy("username", "log_date").agg(
        F.max_by(F.struct(*cols), F.col("seq")).alias("e"),
        F.count_distinct("seq").alias("entries"),
    ).select("username", "log_date", *[F.col(f"e.{c}") for c in cols], "entries")


def checkin_batch_latest(checkins: DataFrame) -> DataFrame:
    return latest_entries(checkins).select(
        "username",
        "log_date",
        "seq",
        "batch_id",
        F.col("entered_at").cast("timestamp_ntz").alias("entered_at"),
        *HABITS,
        "entries",
    )


def checkin_record_format(checkins: DataFrame) -> DataFrame:
    """The latest entry of each user and day as check-in record text, with its path."""
    latest = latest_entries(checkins)
    return latest.select(
        "seq",
        journal_path(F.col("username")).alias("path"),
        "log_date",
        checkin_record(F.col("log_date"), [decode_yn(F.col(h)) for h in HABITS]).alias("record"),
    )


def checkin_as_records(entries: DataFrame) -> DataFrame:
    """Entries as parsed check-in records: path, seq, batch_id, dialect, date_text, 0/1 texts."""
    return entries.select(
        journal_path(F.col("username")).alias("path"),
        "seq",
        "batch_id",
        F.lit("checkin").alias("dialect"),
        F.date_format("log_date", "yyyy-MM-dd").alias("date_text"),
        *[decode_yn(F.col(h)).cast("string").alias(h) for h in HABITS],
    )


def latest_records(checkins: DataFrame) -> DataFrame:
    """``checkin_as_records`` of the latest entries, without their batches.

    The five decoded answers are kept as bits below seq, so the latest entry
    of a user and day is the greatest of plain numbers.  Those are grouped by
    hash, where whole entries would have to be sorted.
    """
    bits = len(HABITS)
    packed = F.shiftleft(F.col("seq").cast("long"), bits)
    for at, habit in enumerate(HABITS):
        packed = packed + F.shiftleft(decode_yn(F.col(habit)), at)
    latest = checkins.groupBy("username", "log_date").agg(F.max(packed).alias("entry"))
    return latest.select(
        journal_path(F.col("username")).alias("path"),
        F.shiftright("entry", bits).alias("seq"),
        F.lit("checkin").alias("dialect"),
        F.date_format("log_date", "yyyy-MM-dd").alias("date_text"),
        *[F.getbit("entry", F.lit(at)).cast("string").alias(h) for at, h in enumerate(HABITS)],
    )
