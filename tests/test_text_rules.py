"""Line ends, white space and clock changes in texts that the tables rarely hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streakwise.functions.text import WHITESPACE, strip_unicode
from streakwise.operators import league
from streakwise.operators.approx import approx_heavy_submitters
from streakwise.operators.uploads import parse_uploads, validation
from streakwise.sources.csv_text import csv_fields, csv_records
from streakwise.sources.journal_text import parse_records


def test_only_line_feeds_end_journal_lines(spark):
    text = "Date: 2024-01-01\nPhysics: a Date: b\rDate: c\x85Date: d\n" + "-" * 20 + "\n"
    rows = parse_records(spark.createDataFrame([("data/u.txt", text)], "path string, content string")).collect()
    assert [(r.record_no, r.physics) for r in rows] == [(1, "a Date: b\rDate: c\x85Date: d")]


def test_lone_carriage_returns_stay_in_their_field(spark):
    df = spark.createDataFrame([('a\rb,"c\rd"\re,f\r\ng,h',)], "t string")
    records = df.select(csv_records(F.col("t"))).first()[0]
    assert records == ['a\rb,"c\rd"\re,f', "g,h"]
    assert df.select(csv_fields(F.lit(records[0]))).first()[0] == ["a\rb", "c\rd\re", "f"]


def test_strip_is_that_of_python(spark):
    texts = [f"{c}x {c}y{c}{c}" for c in WHITESPACE] + ["", " ", "​z﻿"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strip_unicode(F.col("t"))).collect()] == [t.strip() for t in texts]


def test_unreadable_uploads_have_no_line_count(spark):
    schema = "file_id long, file_name string, uploaded_at timestamp_ntz, content string"
    uploads = spark.createDataFrame([(1, "a", None, None)], schema)
    assert validation(parse_uploads(uploads)).first()["data_lines"] is None


def test_heavy_submitters_keep_their_bounds(spark):
    # Made-up names: two heavy ones, one on the border, and many light ones.
    counts = {"heavy": 5000, "just over": 1011, "light": 880, **{f"u{i}": 7 for i in range(13_300)}}
    n = sum(counts.values())
    rows = spark.createDataFrame(list(counts.items()), "username string, k int")
    form = rows.select("username", F.explode(F.sequence(F.lit(1), "k"))).repartition(6)
    got = {r.username: r.rows_estimate for r in approx_heavy_submitters(form).collect()}
    assert set(got) == {"heavy", "just over"}
    assert all(abs(estimate - counts[name]) <= 0.001 * n for name, estimate in got.items())


def test_leagues_default_to_the_current_week(spark):
    now = dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    row = (1, now, "ana", "yes", "yes", "yes", "yes", "yes")
    names = "row_no long, form_timestamp string, username string, physics string, additional_subject string"
    form = spark.createDataFrame([row], names + ", exercise string, wake_up string, screen_control string")
    assert league.weekly_league_calendar(form).first()["total_score"] == 5
    assert league.weekly_league_calendar(form, "2020-01-01").count() == 0
