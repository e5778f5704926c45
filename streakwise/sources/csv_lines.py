"""Records of large CSV files, read in parallel splits.

Spark cuts a text file into splits and lines; a quoted field may run over
several lines, and even over the border of two splits.  Whether a line starts
inside a quoted field depends on all lines before it.  Yet for one line there
are only two cases to look at: the quote state behind it when it starts
outside a quoted field, and when it starts inside one.  These two answers are
combined line by line within each split, and then split by split within each
file, so no task reads more than a split and the result is that of reading
the file from its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from streakwise.sources.csv_text import OPEN_RECORD_PATTERN, without_bom


def _with_state_before(rows: DataFrame, after_outside: str, after_inside: str, window: WindowSpec, name: str) -> DataFrame:
    """Add ``<name>_outside`` and ``<name>_inside``: whether a row starts inside a quoted field.

    There is one answer for a window that itself starts outside such a field
    and one for a window that starts inside.  ``after_outside`` and
    ``after_inside`` say whether the row's end is inside, for either start.
    If both agree, the row sets the state; if both differ from their start,
    the row turns it over; else it leaves it.
    """
    sets = F.col(after_outside) == F.col(after_inside)
    turns = F.when(~sets & F.col(after_outside), 1).otherwise(0)
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = window.rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("_turns", F.sum(turns).over(so_far)).withColumn(
        "_set", F.when(sets, F.struct(F.col(after_outside).alias("value"), "_turns"))
    )
    turned = F.coalesce(F.lag("_turns").over(window), F.lit(0))
    last = F.last("_set", ignorenulls=True).over(earlier)
    counted = counted.withColumn("_last", last).withColumn("_turned", turned)

    def state(start: bool) -> Column:
        odd = (F.col("_turned") - F.coalesce("_last._turns", F.lit(0))) % 2 == 1
        return F.coalesce("_last.value", F.lit(start)) != odd

    return counted.withColumns({f"{name}_outside": state(False), f"{name}_inside": state(True)}).drop(
        "_turns", "_set", "_turned", "_last"
    )


def read_csv_records(spark: SparkSession, path: str, only_headers: bool = False) -> DataFrame:
    """``name``, ``record_no`` and ``record`` of the CSV files at ``path``.

    A record is its text as written, with line breaks inside fields as LF;
    records are numbered 1, 2, ... in each file, the header included.  Blank
    lines between records hold none.  A quoted field left open runs to the
    last line of its file.  A CR before a line end or the file's end belongs
    to that end, any other to its field; a byte-order mark is dropped.
    ``only_headers`` gives the first record of each file and looks no further
    than the files' first splits.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),  # grows along a split
            F.regexp_replace("value", r"\r\z", "").alias("text"),
        )
    )
    if only_headers:
        lines = lines.where("split = 0")
    first = (F.col("split") == 0) & F.col("text").startswith("﻿")
    lines = lines.withColumn("text", F.when(first, without_bom(F.col("text"))).otherwise(F.col("text")))
    # The state behind a line: a quote in front puts the line inside a quoted field.
    lines = lines.withColumns(
        {
            "after_outside": F.col("text").rlike(OPEN_RECORD_PATTERN),
            "after_inside": F.concat(F.lit('"'), "text").rlike(OPEN_RECORD_PATTERN),
        }
    )
    in_split = Window.partitionBy("name", "split").orderBy("line")
    lines = _with_state_before(lines, "after_outside", "after_inside", in_split, "line")
    starts = {side: ~F.col(f"line_{side}") & (F.col("text") != "") for side in ("outside", "inside")}
    lines = lines.withColumns(
        {f"records_{side}": F.sum(new.cast("long")).over(in_split) for side, new in starts.items()}
    )

    # One short row for each split, whose last line tells how it ends.
    def end(side: str) -> Column:
        return F.max_by(
            F.when(F.col(f"line_{side}"), F.col("after_inside")).otherwise(F.col("after_outside")), "line"
        )

    splits = lines.groupBy("name", "split").agg(
        end("outside").alias("end_outside"),
        end("inside").alias("end_inside"),
        F.max("records_outside").alias("all_outside"),
        F.max("records_inside").alias("all_inside"),
    )
    in_file = Window.partitionBy("name").orderBy("split")
    splits = _with_state_before(splits, "end_outside", "end_inside", in_file, "split")
    own = F.when(F.col("split_outside"), F.col("all_inside")).otherwise(F.col("all_outside"))
    before = F.coalesce(F.sum(own).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.select("name", "split", F.col("split_outside").alias("opens_inside"), before.alias("before"))

    def own_side(column: str) -> Column:
        return F.when(F.col("opens_inside"), F.col(f"{column}_inside")).otherwise(F.col(f"{column}_outside"))

    placed = lines.join(splits, ["name", "split"]).select(
        "name",
        "split",
        "line",
        "text",
        own_side("line").alias("continues"),
        F.when(own_side("line"), F.col("after_inside")).otherwise(F.col("after_outside")).alias("goes_on"),
        (F.col("before") + own_side("records")).alias("record_no"),
    )
    whole = placed.where("not continues and not goes_on and text != ''").select(
        "name", "record_no", F.col("text").alias("record")
    )
    # Only records of several lines are brought together.
    pieces = F.sort_array(F.collect_list(F.struct("split", "line", "text")))
    joined = (
        placed.where("continues or goes_on")
        .groupBy("name", "record_no")
        .agg(F.array_join(F.transform(pieces, lambda piece: piece["text"]), "\n").alias("record"))
    )
    records = whole.union(joined)
    return records.where("record_no = 1") if only_headers else records
