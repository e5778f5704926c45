"""Many journals in few files: records in hash buckets, sorted by user.

A folder per user suits people who read journals as text, but means as many
files as users times runs.  Here the number of files follows the amount of
data: users are dealt over buckets, and a Parquet file holds the records of
many buckets in order.  The files' own statistics tell where a bucket and a
user lie, so reading a few users decodes a small part of the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.sources.journal_text import (
    RECORD_COLUMNS,
    journal_path,
    journal_username,
    parse_pieces,
    record_text,
)

# Part of the layout: a stored folder can only be read with the number it was written with.
BUCKETS = 4096


def bucket_of(path: Column) -> Column:
    """The bucket of a journal, by its path."""
    return F.pmod(F.xxhash64(path), F.lit(BUCKETS)).cast("int")


def in_buckets(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``bucket``, laid out for writing: by bucket, path and ``order``.

    Small buckets share a file and a large one is split over several, so
    files come out at Spark's advised partition size.
    """
    dealt = rows.withColumn("bucket", bucket_of(F.col("path"))).hint("rebalance", "bucket")
    return dealt.sortWithinPartitions("bucket", "path", *order)


def write_record_buckets(records: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write journal records (``path``, ``record_no`` and the parsed columns) as text in buckets."""
    texts = records.select("path", "record_no", record_text(records).alias("value"))
    in_buckets(texts, "record_no").write.mode(mode).parquet(out_dir)


def write_export_buckets(export: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write the form export (``username``, ``row_no``, ``record``) as text in buckets."""
    texts = export.select(
        journal_path(F.col("username")).alias("path"),
        F.col("row_no").alias("record_no"),
        F.regexp_replace("record", r"\n\z", "").alias("value"),
    )
    in_buckets(texts, "record_no").write.mode(mode).parquet(out_dir)


def read_record_buckets(spark: SparkSession, folder: str, usernames: Iterable[str] | None = None) -> DataFrame:
    """Records written to buckets: all, or those of a few users, found by their buckets.

    ``record_no`` is the number that each record was written with.
    """
    rows = spark.read.schema("path string, record_no long, value string, bucket int").parquet(folder)
    if usernames is not None:
        paths = [f"data/{name}.txt" for name in usernames]
        found = spark.createDataFrame([(p,) for p in paths], "path string").select(bucket_of(F.col("path")))
        rows = rows.where(F.col("bucket").isin([r[0] for r in found.collect()]) & F.col("path").isin(paths))
    parsed = parse_pieces(rows, piece="value", carry=("path", "record_no"))
    return parsed.withColumn("username", journal_username(F.col("path"))).select(*RECORD_COLUMNS)
