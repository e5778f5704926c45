"""Per-user journal text: parsing records out of file text, and writing files.

A journal holds records of six ``Label: value`` lines closed by a line of
twenty hyphens, in two dialects (export and check-in; see
``streakwise.functions.records``).  Parsing works inside each file's row
with array expressions, so it needs no shuffle: the file text is split at
every line that begins with ``Date:``, each piece is cut at its first
separator line, and the label lines are looked up by label.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.functions.records import SEPARATOR, dialect_record
from streakwise.functions.text import strip_seldom, strip_unicode

RECORD_COLUMNS: tuple[str, ...] = (
    "path",
    "username",
    "record_no",
    "dialect",
    "date_text",
    "physics",
    "additional_subject",
    "exercise",
    "wake_up",
    "screen_control",
)
VALUE_COLUMNS: tuple[str, ...] = (
    "physics",
    "additional_subject",
    "exercise",
    "wake_up",
    "screen_control",
)

# Labels read for each value column; either dialect's label is accepted.
_LABELS: dict[str, tuple[str, ...]] = {
    "physics": ("Physics",),
    "additional_subject": ("Additional Subject",),
    "exercise": ("Exercise",),
    "wake_up": ("Wake Up On Time", "Wake on time"),
    "screen_control": ("Screen Control", "Screen control"),
}
CHECKIN_MARKER_LABEL = "Wake on time"

RECORDS_IN_ROW = 10_000  # longer journals lie in several rows of a journal table
ROWS_AT_ONCE = 1_000


def journal_username(path: Column) -> Column:
    """The user of a journal path: the path without 'data/' and '.txt'."""
    return F.regexp_replace(F.regexp_replace(path, r"^data/", ""), r"\.txt\z", "")


def journal_path(username: Column) -> Column:
    """The journal path of a username, case and spaces kept."""
    return F.concat(F.lit("data/"), username, F.lit(".txt"))


def _value_of(pairs: Column, labels: tuple[str, ...]) -> Column:
    hits = F.filter(pairs, lambda p: F.element_at(p, 1).isin(*labels))
    return strip_unicode(F.try_element_at(F.try_element_at(hits, F.lit(1)), F.lit(2)))


def record_pieces(content: Column) -> Column:
    """ARRAY<STRING> of a file's record texts: each starts at a line beginning ``Date:``.

    A trailing CR is dropped from every line first; text before the first
    record is ignored.  Only LF ends a line, so other separators stay in it.
    """
    text = F.when(F.contains(content, F.lit("\r")), F.regexp_replace(content, r"\r(?=\n|\z)", "")).otherwise(content)
    return F.filter(F.split(text, r"(?md)^(?=Date:)"), lambda p: p.startswith("Date:"))


def piece_date_line(piece: Column) -> Column:
    """A record text's first line, white space stripped (its date line)."""
    return strip_unicode(F.substring_index(piece, "\n", 1))


def journal_sizes(journals: DataFrame) -> DataFrame:
    """path and ``_base``, the number of records in each journal file.

    Only the lines that begin a record are counted; no text is split.
    """
    text = F.concat(F.lit("\n"), F.col("content"))
    marked = F.replace(text, F.lit("\nDate:"), F.lit("\nDate"))
    return journals.select("path", (F.octet_length(text) - F.octet_length(marked)).cast("long").alias("_base"))


# The lines of a record as both writers lay them out; anything else is looked up label by label.
_USUAL_LABELS: dict[str, tuple[str, ...]] = {
    "export": ("Date", "Physics", "Additional Subject", "Exercise", "Wake Up On Time", "Screen Control"),
    "checkin": ("Date", "Physics", "Additional Subject", "Exercise", "Wake on time", "Screen control"),
}


def _usual_dialect(lines: Column) -> Column:
    """The dialect of a record with exactly the usual lines, else null."""
    dialect = F.lit(None).cast("string")
    for name, labels in _USUAL_LABELS.items():
        usual = F.get(lines, F.lit(len(labels))) == SEPARATOR
        for at, label in enumerate(labels):
            usual = usual & F.startswith(F.get(lines, F.lit(at)), F.lit(f"{label}: "))
        dialect = F.when(usual, F.lit(name)).otherwise(dialect)
    return dialect


def _usual_value(at: int) -> Column:
    """The value in line ``at`` of a record in a ``usual`` dialect, white space around it included."""
    line, (export, checkin) = F.get("lines", F.lit(at)), (labels[at] for labels in _USUAL_LABELS.values())
    start = F.lit(len(export) + 3)
    if len(export) != len(checkin):
        start = F.when(F.col("usual") == "export", start).otherwise(F.lit(len(checkin) + 3))
    return F.substr(line, start)


def parse_pieces(rows: DataFrame, piece: str = "piece", carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse the record text in column ``piece`` of each row into its fields.

    Output: the ``carry`` columns, then dialect, date_text, the five values
    and date_line.  A null piece gives null fields.  Each intermediate array
    (lines, body, label/value pairs) is its own projection, so Spark
    computes it once per record rather than once per output field.

    Records with the usual lines are read by position, which takes a small
    part of the time; only others (``lines`` of ``odd``) go through the arrays.
    """
    rows = rows.select(*carry, F.split(piece, "\n").alias("lines"))
    rows = rows.select(*carry, "lines", _usual_dialect(F.col("lines")).alias("usual"))
    values = {"date_text": 0} | {c: at for at, c in enumerate(VALUE_COLUMNS, 1)}
    read = [F.when(F.col("usual").isNotNull(), _usual_value(at)).alias(f"usual_{c}") for c, at in values.items()]
    date_line = F.when(F.col("usual").isNotNull(), F.get("lines", F.lit(0))).alias("usual_date_line")
    keep = [*carry, "usual", *[f"usual_{c}" for c in values], "usual_date_line"]
    rows = rows.select(
        *carry, "usual", *read, date_line, F.when(F.col("usual").isNull(), F.col("lines")).alias("lines")
    )
    rows = rows.select(
        *carry,
        "usual",
        *[strip_seldom(F.col(c)).alias(c) for c in keep[len(carry) + 1 :]],
        "lines",
        F.array_position(
            F.transform("lines", lambda l: strip_unicode(l) == SEPARATOR), True
        ).alias("cut"),
    )
    rows = rows.select(
        *keep,
        F.filter(
            F.when(F.col("cut") > 0, F.slice("lines", F.lit(1), F.col("cut") - 1)).otherwise(
                F.col("lines")
            ),
            lambda l: strip_unicode(l) != "",
        ).alias("body"),
    )
    rows = rows.select(
        *keep,
        F.try_element_at("body", F.lit(1)).alias("first_line"),
        F.transform("body", lambda l: F.split(l, ": ", 2)).alias("pairs"),
    )
    first = F.try_element_at("pairs", F.lit(1))
    dialect = F.when(F.col("pairs").isNotNull(), F.when(
        F.exists("pairs", lambda p: F.element_at(p, 1) == CHECKIN_MARKER_LABEL),
        F.lit("checkin"),
    ).otherwise(F.lit("export")))
    date_text = strip_unicode(F.when(F.element_at(first, 1) == "Date", F.try_element_at(first, F.lit(2))))
    looked_up = {
        "date_text": date_text,
        **{c: _value_of(F.col("pairs"), _LABELS[c]) for c in VALUE_COLUMNS},
        "date_line": strip_unicode(F.col("first_line")),
    }
    return rows.select(
        *carry,
        F.coalesce("usual", dialect).alias("dialect"),
        *[F.coalesce(f"usual_{c}", column).alias(c) for c, column in looked_up.items()],
    )


def parse_records(journals: DataFrame) -> DataFrame:
    """One row per record of every journal file.

    Input columns: path, content.  Output: RECORD_COLUMNS plus ``date_line``,
    the record's first line with white space stripped (the replacement
    rules compare whole date lines).  Lines end at LF, a trailing CR is
    dropped and blank lines are ignored.  An empty file gives no rows.
    Parsing is per file row, with no shuffle.
    """
    rows = journals.select(
        "path", F.posexplode(record_pieces(F.col("content"))).alias("pos", "piece")
    )
    parsed = parse_pieces(rows, carry=("path", "pos"))
    return parsed.select(
        "path",
        journal_username(F.col("path")).alias("username"),
        (F.col("pos") + 1).cast("long").alias("record_no"),
        "dialect",
        "date_text",
        *VALUE_COLUMNS,
        "date_line",
    )


def record_text(records: DataFrame) -> Column:
    """A record's text (without the final line end) in its own dialect's labels."""
    text = dialect_record(
        F.col("dialect"), F.col("date_text"), [F.col(c) for c in VALUE_COLUMNS]
    )
    return F.regexp_replace(text, r"\n\z", "")


def write_texts(records: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write ``username, record_no, value`` as text files, one folder per user and run.

    Rows are range-partitioned on (username, record_no) and sorted inside
    each task, so a large journal is split over several tasks.  Runs are named
    by their start, and part files by their task: in name order the files
    under a user's folder hold the records in the order written, also after
    appending.
    """
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    (
        records.repartitionByRange("username", "record_no")
        .sortWithinPartitions("username", "record_no")
        .select("username", F.lit(run).alias("run"), "value")
        .write.mode(mode)
        .partitionBy("username", "run")
        .text(out_dir)
    )


def write_journals(records: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write parsed records as text journals that ``read_journal_folder`` reads back.

    The default mode refuses to write over an existing folder, so a job never
    overwrites the journals it read.
    """
    username = journal_username(F.col("path")).alias("username")
    write_texts(records.select(username, "record_no", record_text(records).alias("value")), out_dir, mode)


def _joined_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Journal texts from record texts that come sorted by path and record_no."""
    columns = ["path", "first_record", "content"]
    rows, size = [], 0
    records = (r for b in batches for r in zip(b["path"], b["record_no"], b["record"], strict=True))
    for path, journal in groupby(records, lambda r: r[0]):
        while piece := list(islice(journal, RECORDS_IN_ROW)):
            rows.append((path, piece[0][1], "".join(r[2] for r in piece)))
            size += len(piece)
            if len(rows) >= ROWS_AT_ONCE or size >= RECORDS_IN_ROW:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
    yield pd.DataFrame(rows, columns=columns)


def write_journal_table(records: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write ``path, record_no, record`` (whole record texts) as one text journal per path.

    The journals are rows of a Parquet table sorted by path, so the number of
    files follows the amount of data and not the number of users.  A very long
    journal lies in several rows, and maybe files, in the order of
    ``first_record``.
    """
    order = ["path", "record_no"]
    ordered = records.select(*order, "record").repartitionByRange(*order).sortWithinPartitions(*order)
    texts = ordered.mapInPandas(_joined_texts, "path string, first_record long, content string")
    texts.write.mode(mode).parquet(out_dir)


def read_journal_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the journals that this library wrote to ``folder``.

    A journal may lie in several files and runs; its records are numbered
    through all of them in the order written.  No file is cut inside a record,
    so each is parsed on its own and only the counts of a journal's files
    meet.  Journals written as a table are read the same way.
    """
    table = spark.read.schema("path string, first_record long, content string").parquet(
        folder, pathGlobFilter="*.parquet"
    )
    if table.inputFiles():
        files = table.select("path", F.col("first_record").alias("file"), "content")
    else:
        files = (
            spark.read.schema("value string, username string, run string")
            .text(folder, wholetext=True)
            .select(
                journal_path(F.col("username")).alias("path"),
                F.struct("run", F.input_file_name().alias("name")).alias("file"),
                F.col("value").alias("content"),
            )
        )
    earlier = Window.partitionBy("path").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("path", "file", F.size(record_pieces(F.col("content"))).alias("size"))
    before = sizes.select("path", "file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    pieces = files.select("path", "file", F.posexplode(record_pieces(F.col("content"))).alias("pos", "piece"))
    return (
        parse_pieces(pieces, carry=("path", "file", "pos"))
        .join(before, ["path", "file"])
        .withColumn("username", journal_username(F.col("path")))
        .withColumn("record_no", F.col("before") + F.col("pos") + 1)
        .select(*RECORD_COLUMNS)
    )
