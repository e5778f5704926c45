"""Shared folders for checkpoints, state and staged arrivals."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Trigger that processes the arrivals on hand and stops.  Every start function
# takes another, such as {"processingTime": "1 minute"}, to run continuously.
AVAILABLE_NOW = {"availableNow": True}

# Every so many micro-batches a state table is written whole instead of only
# its changes, so what a batch reads doesn't grow with the number of batches.
WHOLE_EVERY = 16


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and state must live where every executor and a
    restarted driver can reach them, so the folder comes from the session
    and is never a machine-local default.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def arrivals(
    spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = 1
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, a few files per micro-batch.

    None takes all files on hand at once.  A delivery of many files is then one
    micro-batch, and jobs that keep state go over it once and not once per file.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def epoch_folder(base: str, epoch: int) -> str:
    return f"{base.rstrip('/')}/epoch={epoch}"


def _hadoop(spark: SparkSession, folder: str):
    """A folder's path and file system, as Hadoop objects."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder that then appears as ``folder`` with one rename.

    Readers see nothing or everything.  A folder that is already there stays
    as it is, so a job that was stopped can be started again.  What a stopped
    job had written stays behind in a folder whose name starts with a dot,
    which Spark doesn't read.
    """
    target, files = _hadoop(spark, folder)
    if files.exists(target):
        return
    unfinished = f"{target.getParent()}/.{uuid.uuid4().hex}"
    write(unfinished)
    if not files.rename(_hadoop(spark, unfinished)[0], target):
        raise OSError(f"{unfinished} could not be renamed to {folder}")


def write_epoch(df: DataFrame, base: str, epoch: int) -> None:
    """Write one micro-batch's rows to its epoch folder, unless an earlier try did."""
    publish_once(df.sparkSession, epoch_folder(base, epoch), df.write.parquet)


def read_epochs(spark: SparkSession, base: str) -> DataFrame:
    """All epoch folders under ``base`` with their ``epoch`` column."""
    return spark.read.option("basePath", base).parquet(base)


def is_whole(epoch: int) -> bool:
    """Whether this epoch of a state table holds all of it, not only changes."""
    return epoch % WHOLE_EVERY == 0


def in_whole_epoch() -> Column:
    """Whether a row of a state table lies in an epoch that holds all of it."""
    return F.col("epoch") % F.lit(WHOLE_EVERY) == 0


def read_state(
    spark: SparkSession, base: str, epoch: int | None = None, schema: str | None = None
) -> DataFrame:
    """The last whole epoch of a state table and the changes since, up to ``epoch`` or the latest."""
    if epoch is None:
        path, files = _hadoop(spark, base)
        names = [status.getPath().getName() for status in files.listStatus(path)]
        epoch = max(int(name.removeprefix("epoch=")) for name in names if name.startswith("epoch="))
    needed = range(epoch - epoch % WHOLE_EVERY, epoch + 1)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("basePath", base).parquet(*[epoch_folder(base, e) for e in needed])


def latest_per_key(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the columns of the row from the greatest epoch (one aggregate)."""
    values = [c for c in versions.columns if c not in (*keys, "epoch")]
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("epoch")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
