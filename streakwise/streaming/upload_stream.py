"""Uploaded CSV files ingested as they arrive.

Each micro-batch validates its files, quarantines records with a wrong
field count and loads the rest, writing the three tables under its epoch
folder.  The loaded rows of a file are written by one job, so they appear
together or not at all.  A file counts only from the first epoch that
brought it: a file delivered again later is never loaded twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streakwise.operators.uploads import ingest_parsed, parse_uploads
from streakwise.streaming.folders import AVAILABLE_NOW, read_epochs, write_epoch


def _parts(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {name: f"{base}/{name}" for name in ("files", "quarantine", "loaded")}


def start_upload_stream(
    arrivals: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Ingest arriving uploads into ``out_dir/{files,quarantine,loaded}``."""
    parts = _parts(out_dir)

    def apply(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        parsed = parse_uploads(batch).persist(StorageLevel.MEMORY_AND_DISK)
        result = ingest_parsed(parsed)
        write_epoch(result.validation, parts["files"], epoch)
        write_epoch(result.quarantine, parts["quarantine"], epoch)
        write_epoch(result.loaded, parts["loaded"], epoch)
        parsed.unpersist()

    return (
        arrivals.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _first_epochs(spark: SparkSession, out_dir: str) -> DataFrame:
    files = read_epochs(spark, _parts(out_dir)["files"])
    return files.groupBy("file_id").agg(F.min("epoch").alias("first_epoch"))


def _from_first_epoch(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    rows = read_epochs(spark, _parts(out_dir)[part])
    return (
        rows.join(_first_epochs(spark, out_dir), "file_id")
        .where(F.col("epoch") == F.col("first_epoch"))
        .drop("epoch", "first_epoch")
    )


def file_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per ingested file: status, reason, missing columns, data lines."""
    return _from_first_epoch(spark, out_dir, "files")


def loaded_uploads(spark: SparkSession, out_dir: str) -> DataFrame:
    """The loaded submissions table."""
    return _from_first_epoch(spark, out_dir, "loaded")


def quarantined_uploads(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records set aside for a wrong field count."""
    return _from_first_epoch(spark, out_dir, "quarantine")
