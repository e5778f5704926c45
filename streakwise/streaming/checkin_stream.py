"""Nightly check-in batches applied to stored journals as a stream.

The journals are kept as a state table: per journal its text and the check-ins
applied so far, one per day.  Each micro-batch writes the check-ins of the
journals that it changes in one epoch folder, which appears with one rename, so
all its changes show together.  A restart finds the folder and skips the batch.
The texts are written in whole epochs only: records that check-ins replace are
left out when a journal is read, so a batch neither reads nor writes any text.
Journals lie in hash buckets, and a batch reads the buckets of its users.

Per user and day the entry with the greatest seq wins.  It replaces every
record of that day; entries with a smaller seq that arrive later, and copies
that are delivered again, change nothing.  Check-ins follow the other records
in (batch_id, seq) order, also where a delivery is split over micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streakwise.operators import checkins as ck
from streakwise.operators.journals import OUTPUT_COLUMNS, gathered_records, kept_pieces, records_in_row
from streakwise.sources.journal_buckets import bucket_of, in_buckets
from streakwise.sources.journal_text import VALUE_COLUMNS
from streakwise.streaming.folders import (
    AVAILABLE_NOW,
    in_whole_epoch,
    is_whole,
    latest_per_key,
    read_epochs,
    read_state,
    write_epoch,
)


BROADCAST_PATHS = 500_000  # a batch of more journals is joined by shuffling

_ENTRY = "batch_id: long, seq: long, dialect: string, date_text: string, " + ", ".join(
    f"{column}: string" for column in VALUE_COLUMNS
)
STORED = f"path string, content string, applied array<struct<{_ENTRY}>>, bucket int, epoch int"


def start_checkin_stream(
    arrivals: DataFrame, journals: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Apply arriving check-ins to the journals stored under ``store_dir``.

    The first micro-batch fills the store from ``journals`` (``path``,
    ``content``); later ones, and restarts, go on from the store.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        apply_checkins(batch, journals, store_dir, epoch)

    return (
        arrivals.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def apply_checkins(batch: DataFrame, journals: DataFrame, store_dir: str, epoch: int) -> None:
    """Apply one batch of check-ins to the store as its update number ``epoch``.

    Updates count from 0, which fills the store from ``journals``.  An update
    that is already there stays as it is, so a rerun changes nothing.
    """
    base = store_dir.rstrip("/")
    new = ck.checkin_as_records(ck.latest_entries(batch))
    # Kept while they are used, so the entries are read and gathered once.
    arrived = new.groupBy("path").agg(gathered_records(["batch_id", "seq"]).alias("arrived")).persist()
    try:
        if not epoch:
            stored = journals.select("path", "content")
        elif is_whole(epoch):
            stored = _stored(batch.sparkSession, base, epoch - 1)
        else:
            stored = _applied(batch.sparkSession, base, epoch - 1, arrived.select("path"))
        changed = in_buckets(_with_checkins(stored, arrived, is_whole(epoch)))
        write_epoch(changed, f"{base}/journals", epoch)
    finally:
        arrived.unpersist()
    write_epoch(batch.select("batch_id").distinct(), f"{base}/batches", epoch)


def _stored(spark: SparkSession, base: str, epoch: int | None = None) -> DataFrame:
    """Every stored journal: its text and the check-ins applied to it."""
    rows = read_state(spark, f"{base}/journals", epoch, STORED)
    changes = latest_per_key(rows.where(~in_whole_epoch()).select("path", "applied", "epoch"), ["path"])
    whole = rows.where(in_whole_epoch()).select("path", "content", F.col("applied").alias("earlier"))
    return whole.join(changes, "path", "full").select(
        "path", "content", F.coalesce("applied", "earlier").alias("applied")
    )


def _applied(spark: SparkSession, base: str, epoch: int, touched: DataFrame) -> DataFrame:
    """The check-ins applied to the stored journals with a path in ``touched``, which names each once."""
    rows = read_state(spark, f"{base}/journals", epoch, STORED)
    buckets, count = touched.agg(F.collect_set(bucket_of(F.col("path"))), F.count("*")).first()
    few = F.broadcast(touched) if count <= BROADCAST_PATHS else touched
    rows = rows.where(F.col("bucket").isin(buckets)).join(few, "path", "left_semi")
    return latest_per_key(rows.select("path", "applied", "epoch"), ["path"])


def _with_checkins(stored: DataFrame, arrived: DataFrame, everything: bool) -> DataFrame:
    """Stored journals after the check-in records that ``arrived``: all of them, or those that have some."""
    none = F.array().cast(arrived.schema["arrived"].dataType)
    if "applied" not in stored.columns:
        stored = stored.withColumn("applied", none)
    if "content" not in stored.columns:
        stored = stored.withColumn("content", F.lit(None).cast("string"))
    rows = stored.join(arrived, "path", "full" if everything else "right").select(
        "path", "content", F.coalesce("applied", none).alias("applied"), F.coalesce("arrived", none).alias("arrived")
    )

    def same_day(x, y):
        return x["date_text"] == y["date_text"]

    winners = F.filter(
        "arrived", lambda x: ~F.exists("applied", lambda y: same_day(x, y) & (y["seq"] >= x["seq"]))
    )
    rows = rows.withColumn("winners", winners)
    others = F.filter("applied", lambda x: ~F.exists("winners", lambda y: same_day(x, y)))
    return rows.select("path", "content", F.array_sort(F.concat(others, "winners")).alias("applied"))


def stored_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every record of every stored journal, numbered in order."""
    dates = F.transform("applied", lambda x: F.concat(F.lit("Date: "), x["date_text"]))
    rows = _stored(spark, store_dir.rstrip("/")).select(
        "path", kept_pieces(F.col("content"), dates).alias("pieces"), F.col("applied").alias("entries")
    )
    return records_in_row(rows).select(*OUTPUT_COLUMNS)


def applied_batches(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each check-in batch id with the first epoch that brought any of its entries."""
    log = read_epochs(spark, f"{store_dir.rstrip('/')}/batches")
    return log.groupBy("batch_id").agg(F.min("epoch").alias("applied_epoch"))
