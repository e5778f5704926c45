"""Bringing form exports with different timestamp formats to one format.

Form services write timestamps as the owner's region does, so files of one
export may differ.  A file's format is that of its first timestamp that can be
read.  Afterwards all reports (summary, streaks, leagues) read every file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakwise.functions.times import TIMESTAMP_FORMATS, parse_ts_lenient


def _readable_format(text: Column, formats: Sequence[str]) -> Column:
    return F.coalesce(*(F.when(parse_ts_lenient(text, f).isNotNull(), F.lit(f)) for f in formats))


def file_formats(
    form: DataFrame, file: str, order: str = "row_no", formats: Sequence[str] = TIMESTAMP_FORMATS
) -> DataFrame:
    """``file`` and ``timestamp_format``: for each file, the format of its first readable timestamp.

    Files without one have no row.
    """
    found = form.select(file, order, _readable_format(F.col("form_timestamp"), formats).alias("found"))
    return (
        found.where(F.col("found").isNotNull())
        .groupBy(file)
        .agg(F.min_by("found", order).alias("timestamp_format"))
    )


def with_iso_timestamps(
    form: DataFrame, file: str, order: str = "row_no", formats: Sequence[str] = TIMESTAMP_FORMATS
) -> DataFrame:
    """The form rows with every ``form_timestamp`` that reads in its file's format written as ISO text.

    Other texts stay unreadable: they are kept for the error message of a
    strict reading, with the file's format behind a text that happens to be
    ISO.  A table that is a single file needs a ``file`` column with one value.
    """
    text, name = F.col("form_timestamp"), F.col("timestamp_format")
    own = F.coalesce(*(F.when(name == f, parse_ts_lenient(text, f)) for f in formats))
    kept = F.when(parse_ts_lenient(text).isNull(), text).otherwise(F.concat_ws(" in a file with ", text, name))
    known = form.join(file_formats(form, file, order, formats), file, "left")
    return known.withColumn("form_timestamp", F.coalesce(own.cast("string"), kept)).select(form.columns)
