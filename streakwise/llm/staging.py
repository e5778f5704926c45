"""Tables, shared intermediate results and running totals used by the corpus jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space, the same set that
# Python's bytes.split() splits on.
WORD = r"[^\x20\x09-\x0D]+"

# Each group of a running total is cut into this many blocks of its seeded
# order, so one group may hold most of the rows without filling one task.
ORDER_BLOCKS = 1024


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which every machine can reach.

    Only where the session names none (a single machine) a temporary one is set.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="streakwise-"))
    return context.getCheckpointDir()


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so lost executors cost no rework."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def with_running_total(
    df: DataFrame, group: str, value: str, order: Sequence[str], name: str, seed: int = 0
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come earlier.

    The order inside a group is that of a seeded hash of the ``order``
    columns.  ``group`` must not be null.  Each group is cut into blocks of
    the hash; a window runs inside a block, and a table of one total per
    block gives each block its start, so no task holds a whole group.
    Everything depends on values alone: a recomputed task gives the same
    totals.  Equal rows may swap places, which leaves the result unchanged.
    """
    hashed = df.withColumn("_order", F.xxhash64(F.lit(seed), *order)).withColumn(
        "_block", F.pmod("_order", F.lit(ORDER_BLOCKS))
    )
    starts = (
        hashed.groupBy(group, "_block")
        .agg(F.sum(value).alias("_total"))
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("_total").over(
                    Window.partitionBy(group)
                    .orderBy("_block")
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_total")
    )
    inside = Window.partitionBy(group, "_block").orderBy("_order", *order)
    before = F.coalesce(
        F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return (
        hashed.withColumn("_before", before)
        .join(starts, [group, "_block"])
        .withColumn(name, F.col("_start") + F.col("_before"))
        .drop("_order", "_block", "_before", "_start")
    )
