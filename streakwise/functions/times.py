"""Timestamp parsing and week arithmetic."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from streakwise.functions.text import is_na_text

# yyyy-MM-dd HH:mm:ss with ASCII digits and nothing around it.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Formats that form exports come in.  Where a text reads in several, the first counts.
TIMESTAMP_FORMATS = (ISO_FORMAT, "M/d/yyyy H:mm:ss", "M/d/yyyy H:mm", "d/M/yyyy H:mm:ss", "yyyy-MM-dd")


def _format_pattern(fmt: str) -> tuple[str, str]:
    """A pattern for texts in a format, and how to put its parts in ISO order.

    A single letter stands for one or two digits, repeated letters for as
    many; hours, minutes and seconds may be missing.
    """
    pattern, places = "", {}
    for letters, letter, other in re.findall(r"(([A-Za-z])\2*)|([^A-Za-z])", fmt):
        if letter:
            pattern += r"(\d{1,2})" if len(letters) == 1 else rf"(\d{{{len(letters)}}})"
            places[letter] = f"${len(places) + 1}"
        else:
            pattern += re.escape(other)
    if not set("yMd") <= set(places) <= set("yMdHms"):
        raise ValueError(f"{fmt}: a timestamp format has y, M and d, and may have H, m and s")
    y, month, d, h, m, s = (places.get(letter, "0") for letter in "yMdHms")
    return rf"^{pattern}\z", f"{y}-{month}-{d} {h}:{m}:{s}"


def parse_ts_lenient(c: Column, fmt: str = ISO_FORMAT) -> Column:
    """Read text in one format as TIMESTAMP_NTZ; anything else is null.

    The pattern guard keeps the cast from accepting looser spellings; the
    cast itself rejects impossible dates and times such as 2024-02-30.  No
    session zone applies, whatever the format.
    """
    if fmt == ISO_FORMAT:
        return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))
    pattern, iso = _format_pattern(fmt)
    return F.when(c.rlike(pattern), F.regexp_replace(c, pattern, iso).try_cast("timestamp_ntz"))


def parse_ts_strict(c: Column, what: str = "form_timestamp", fmt: str = ISO_FORMAT) -> Column:
    """As parse_ts_lenient, but unreadable non-NA text fails the job.

    Null and NA text give null.  The error names the offending text.
    """
    parsed = parse_ts_lenient(c, fmt)
    return (
        F.when(is_na_text(c), F.lit(None).cast("timestamp_ntz"))
        .when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c)).cast("timestamp_ntz"),
        )
        .otherwise(parsed)
    )


def as_datetime(value: str | dt.datetime | dt.date | None) -> dt.datetime:
    """Accept an instant as a datetime, a date or ISO text (no zone); None is the current time."""
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; built from text so no session zone applies."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def anchored_week(as_of: str | dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Week bounds that keep the instant's time of day.

    start is as_of minus its weekday (Monday 0) in days, end is six days
    later; both bounds are inclusive.
    """
    t = as_datetime(as_of)
    start = t - dt.timedelta(days=t.weekday())
    return start, start + dt.timedelta(days=6)


def calendar_week(as_of: str | dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Monday 00:00 of the instant's week (inclusive) to the next Monday (exclusive)."""
    t = as_datetime(as_of)
    monday = dt.datetime(t.year, t.month, t.day) - dt.timedelta(days=t.weekday())
    return monday, monday + dt.timedelta(days=7)


def week_start(day: Column) -> Column:
    """The Monday (a DATE) of the calendar week holding ``day``."""
    d = F.to_date(day)
    return F.date_sub(d, F.weekday(d))
