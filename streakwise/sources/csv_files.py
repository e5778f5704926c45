"""Form exports stored as CSV files: reading, header normalisation, NA text.

The form service hands the export out as files whose columns may stand in any
order.  Each file is read by its own header, so columns are matched by name.
Every value stays text and NA text becomes null, so the result feeds the form
operators (scores, streaks, summary, leagues) directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.functions.headers import normalise_header, normalise_header_light
from streakwise.functions.text import na_to_null
from streakwise.functions.times import TIMESTAMP_FORMATS
from streakwise.habits import HABITS, LONG_SUBJECT_NAME
from streakwise.operators.errors import require_columns
from streakwise.operators.timestamps import with_iso_timestamps
from streakwise.sources.csv_lines import read_csv_records
from streakwise.sources.csv_text import csv_fields, csv_records, without_bom

# Form columns by their header names, normalised; notes may be missing.
NAMED: dict[str, str] = {
    "form_timestamp": "timestamp",
    "username": "username",
    **{habit: habit for habit in HABITS},
    "additional_subject": LONG_SUBJECT_NAME,
    "notes": "notes",
}
OPTIONAL = ("notes",)


def load_form_files(files: DataFrame, light: bool = False) -> DataFrame:
    """Records of the form's CSV files: ``file_no, record_no`` and the form columns.

    ``files`` has ``file_no`` and ``content``, a file's whole text.  Records
    are numbered 1, 2, ... in each file.  Fields missing at the end of a
    record are null.  The job fails and names the file if one is empty, lacks
    a column other than ``notes``, or has a record longer than its header.
    ``light`` keeps the punctuation of header names.
    """
    normalise = normalise_header_light if light else normalise_header
    required = [_header_name(name, light) for column, name in NAMED.items() if column not in OPTIONAL]
    parsed = (
        files.select("file_no", csv_records(without_bom(F.col("content"))).alias("records"))
        .withColumn("raw_names", csv_fields(F.try_element_at("records", F.lit(1))))
        .withColumn("names", F.transform("raw_names", normalise))
    )
    missing = F.array_except(F.array(*map(F.lit, required)), F.col("names"))
    checked = (
        F.when(F.coalesce(F.size("records"), F.lit(0)) <= 0, _failure(F.lit(" is empty")).cast("array<string>"))
        .when(
            F.size(missing) > 0,
            _failure(F.lit(" lacks the columns "), F.array_join(missing, ", ")).cast("array<string>"),
        )
        .otherwise(F.slice("records", F.lit(2), F.size("records")))
    )
    rows = parsed.select("file_no", "names", F.posexplode(checked).alias("at", "record"))
    return _form_rows(rows.withColumn("record_no", (F.col("at") + 1).cast("long")), light)


def _failure(*what: Column) -> Column:
    return F.raise_error(F.concat(F.lit("form file "), F.col("file_no").cast("string"), *what))


def _form_rows(rows: DataFrame, light: bool) -> DataFrame:
    """Form columns from ``record`` texts and the normalised header ``names`` of their files."""
    rows = rows.withColumn("fields", csv_fields(F.col("record")))
    longer = _failure(F.lit(" has more fields than its header in record "), F.col("record_no").cast("string"))
    rows = rows.withColumn(
        "fields",
        F.when(F.size("fields") > F.size("names"), longer.cast("array<string>")).otherwise(F.col("fields")),
    )

    # One short expression for all columns: written out for each, the code grows too long for Java to compile.
    header = F.array(*(F.lit(_header_name(name, light)) for name in NAMED.values()))

    def value(name: Column) -> Column:
        return F.get("fields", F.array_position("names", name).cast("int") - 1)

    rows = rows.select("file_no", "record_no", F.transform(header, value).alias("values"))
    rows = rows.withColumn("values", F.transform("values", na_to_null))
    # Generated columns are computed once: later conditions on them are not moved in front of the parsing.
    columns = F.struct(*(F.get("values", F.lit(at)).alias(column) for at, column in enumerate(NAMED)))
    return rows.select("file_no", "record_no", F.inline(F.array(columns)))


def _header_name(name: str, light: bool) -> str:
    return "additional_subject_(chemistry/maths)" if light and name == LONG_SUBJECT_NAME else name


def row_number_of_record() -> Column:
    """A number that follows the order of files and, in each, of records; it has gaps between files."""
    return F.shiftleft("file_no", 40) + F.col("record_no")


class EmptySourceError(ValueError):
    """There is no file with a header row, so there is nothing to read."""


def read_form_csv(
    spark: SparkSession, path: str, light: bool = False, formats: Sequence[str] = TIMESTAMP_FORMATS
) -> DataFrame:
    """The CSV files at ``path`` as the form table, ``row_no`` following file names and records.

    ``row_no`` grows with the order of the files' names and of the records in
    each, with gaps between files; line breaks inside fields read as LF.  The
    headers are looked at first: a path without content and missing columns,
    all of them named, are refused before any record is read.  Empty files
    beside others hold no records.  Large files are read in parallel splits.

    Each file's timestamps may be in any of ``formats``, told by its first
    readable one, and become ISO text.
    """
    normalise = normalise_header_light if light else normalise_header
    headers = read_csv_records(spark, path, only_headers=True).select(
        "name", F.transform(csv_fields(F.col("record")), normalise).alias("names")
    )
    form_names = {_header_name(name, light): column for column, name in NAMED.items()}
    files = 0
    # One short row per distinct header.
    for row in headers.groupBy("names").agg(F.min("name").alias("name")).collect():
        files += 1
        columns = [form_names.get(name, name) for name in row["names"] or ()]
        require_columns(columns, [c for c in NAMED if c not in OPTIONAL], f"CSV file {row['name']}")
    if not files:
        raise EmptySourceError(f"{path} holds no header row")
    # One short row per file is numbered in one task.
    files = headers.withColumn("file_no", F.row_number().over(Window.orderBy("name")).cast("long"))
    records = read_csv_records(spark, path).where("record_no > 1").join(files, "name")
    loaded = _form_rows(records.withColumn("record_no", F.col("record_no") - 1), light)
    read = with_iso_timestamps(loaded, "file_no", "record_no", formats)
    return read.select(row_number_of_record().alias("row_no"), *NAMED)
