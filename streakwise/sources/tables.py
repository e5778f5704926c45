"""Reading the habit tables from a data folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

FORM_RESPONSES = "form_responses"
FORM_UPLOADS = "form_uploads"
CHECKIN_ENTRIES = "checkin_entries"
JOURNAL_FILES = "journal_files"
FORM_CSV_FILES = "form_csv_files"

ROWS_IN_TASK = 250_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least the cluster's default parallelism.

    Parsing whole files is CPU work per row; a scan that yields fewer
    partitions than there are cores (a file of one row group) would parse in
    a few tasks, so it is spread round-robin first.  A scan that is already
    wide is left alone, so this costs nothing at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def tasks_for(df: DataFrame, rows: int) -> int:
    """The tasks that so many ``rows`` made from ``df`` need, at least one for each core."""
    return max(math.ceil(rows / ROWS_IN_TASK), df.sparkSession.sparkContext.defaultParallelism)


def dealt_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about so many ``rows``, dealt out by ``keys`` over as many tasks as they need.

    With a fixed number of tasks each one's rows, and the memory to group
    them, would grow with the table.  For a table that needs no more tasks
    than there are cores, Spark chooses the number and may merge small ones.
    """
    tasks = math.ceil(rows / ROWS_IN_TASK)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``.

    Column pruning and filter pushdown come from the operators' own
    projections (both pass through the round-robin spread), so the scan
    reads only the columns a query uses.  A table stored as few large row
    groups is spread over the cores first (see ``spread``).
    """
    return spread(spark.read.parquet(table_path(data_dir, name)))


def form_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORM_RESPONSES)


def form_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORM_UPLOADS)


def checkin_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHECKIN_ENTRIES)


def journal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, JOURNAL_FILES)


def form_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORM_CSV_FILES)
