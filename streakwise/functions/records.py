"""Journal record text in its two dialects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A record ends with a line of twenty hyphens.
SEPARATOR = "-" * 20

# Labels of the six record lines, per dialect, in the order written.
EXPORT_LABELS: tuple[str, ...] = (
    "Date",
    "Physics",
    "Additional Subject",
    "Exercise",
    "Wake Up On Time",
    "Screen Control",
)
CHECKIN_LABELS: tuple[str, ...] = (
    "Date",
    "Physics",
    "Additional Subject",
    "Exercise",
    "Wake on time",
    "Screen control",
)

def _record(labels: tuple[str, ...], values: list[Column]) -> Column:
    """The lines of the values that are there, and the separator."""
    lines = [F.concat(F.lit(f"{label}: "), value, F.lit("\n")) for label, value in zip(labels, values)]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines], F.lit(SEPARATOR + "\n"))


def export_record(date_text: Column, answers: list[Column]) -> Column:
    """An export record: raw timestamp text and raw answers, 'nan' for missing."""
    vals = [F.coalesce(date_text, F.lit("nan"))] + [F.coalesce(a, F.lit("nan")) for a in answers]
    return _record(EXPORT_LABELS, vals)


def checkin_record(log_date: Column, flags: list[Column]) -> Column:
    """A check-in record: ISO date and 0/1 values."""
    vals = [F.date_format(log_date, "yyyy-MM-dd")] + [f.cast("string") for f in flags]
    return _record(CHECKIN_LABELS, vals)


def dialect_record(dialect: Column, date_text: Column, values: list[Column]) -> Column:
    """A record written in the labels of its own dialect; null values have no line."""
    return F.when(
        dialect == F.lit("checkin"), _record(CHECKIN_LABELS, [date_text, *values])
    ).otherwise(_record(EXPORT_LABELS, [date_text, *values]))
