"""Timestamps in several formats, given or found out file by file."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streakwise.functions.times import parse_ts_lenient, parse_ts_strict
from streakwise.operators.timestamps import file_formats, with_iso_timestamps

EVENING = dt.datetime(2024, 1, 15, 20, 5)


@pytest.mark.parametrize(
    "fmt, text, value",
    [
        ("M/d/yyyy H:mm:ss", "1/15/2024 20:05:00", EVENING),
        ("M/d/yyyy H:mm:ss", "01/15/2024 20:05:00", EVENING),
        ("M/d/yyyy H:mm", "1/15/2024 20:05", EVENING),
        ("d/M/yyyy H:mm:ss", "15/1/2024 20:05:00", EVENING),
        ("dd.MM.yyyy HH:mm:ss", "15.01.2024 20:05:00", EVENING),
        ("dd.MM.yyyy HH:mm:ss", "15.1.2024 20:05:00", None),
        ("yyyy-MM-dd", "2024-01-15", dt.datetime(2024, 1, 15)),
        ("M/d/yyyy H:mm:ss", "15/1/2024 20:05:00", None),
        ("M/d/yyyy H:mm:ss", "2/30/2024 20:05:00", None),
        ("M/d/yyyy H:mm:ss", "2024-01-15 20:05:00", None),
        ("M/d/yyyy H:mm:ss", "1/15/2024 20:05:00 ", None),
        ("yyyy-MM-dd HH:mm:ss", "1/15/2024 20:05:00", None),
    ],
)
def test_formats(spark, fmt, text, value):
    rows = spark.createDataFrame([(text,), (None,), ("nan",)], "t string")
    assert [r[0] for r in rows.select(parse_ts_lenient(F.col("t"), fmt)).collect()] == [value, None, None]
    strict = rows.select(parse_ts_strict(F.col("t"), fmt=fmt))
    if value:
        assert [r[0] for r in strict.collect()] == [value, None, None]
    else:
        with pytest.raises(Exception, match="unreadable form_timestamp: " + text.replace("/", ".")):
            strict.collect()


def test_a_zone_with_summer_time_changes_nothing(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("3/10/2024 2:30:00",)], "t string")  # an hour that New York skips
        assert rows.select(parse_ts_lenient(F.col("t"), "M/d/yyyy H:mm:ss").cast("string")).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("fmt", ["yyyy H:mm", "M/d/yyyy h:mm a"])
def test_unknown_formats_are_refused(fmt):
    with pytest.raises(ValueError, match="a timestamp format has"):
        parse_ts_lenient(F.lit("x"), fmt)


def test_each_file_has_the_format_of_its_first_readable_timestamp(spark):
    rows = [
        (1, 1, None), (1, 2, "junk"), (1, 3, "1/2/2024 8:00:00"), (1, 4, "2024-01-03 08:00:00"), (1, 5, "1/15/2024 8:00:00"),
        (2, 2, "3/1/2024 8:00:00"), (2, 1, "15/1/2024 8:00:00"),
        (3, 1, "2024-01-03 08:00:00"), (3, 2, "1/15/2024 8:00:00"),
        (4, 1, "never"),
    ]
    form = spark.createDataFrame(rows, "file_no long, row_no long, form_timestamp string")
    formats = {r[0]: r[1] for r in file_formats(form, "file_no").collect()}
    assert formats == {1: "M/d/yyyy H:mm:ss", 2: "d/M/yyyy H:mm:ss", 3: "yyyy-MM-dd HH:mm:ss"}
    iso = with_iso_timestamps(form, "file_no")
    assert iso.columns == form.columns
    read = iso.select("file_no", "row_no", parse_ts_lenient(F.col("form_timestamp")).cast("date").cast("string"))
    assert {(r[0], r[1]): r[2] for r in read.collect() if r[2]} == {
        (1, 3): "2024-01-02", (1, 5): "2024-01-15", (2, 1): "2024-01-15", (2, 2): "2024-01-03", (3, 1): "2024-01-03",
    }
    strict = iso.where("row_no = 4").select(parse_ts_strict(F.col("form_timestamp")))
    with pytest.raises(Exception, match="2024-01-03 08:00:00 in a file with M/d/yyyy H:mm:ss"):
        strict.collect()
