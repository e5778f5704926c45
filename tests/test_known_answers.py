"""Reports over a small made-up export, with every expected value worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streakwise.functions.decode import decode_exact, decode_trimmed
from streakwise.functions.headers import normalise_header_text
from streakwise.functions.times import parse_ts_lenient, parse_ts_strict
from streakwise.operators import journals, league
from streakwise.operators.scoring import score_rows
from streakwise.sources.csv_files import read_form_csv

EXPORT = """\
Timestamp,Username,Physics,Additional Subject (Chemistry/Maths),Exercise,Wake Up,Screen Control
2024-01-15 08:00:00,ana,Done,Done,Done,Yes,Yes
2024-01-16 20:00:00,ana,Done,Done,Not done,Yes,Yes
2024-01-21 20:00:00,ana,Not done,Done,Done,Yes,Yes
2024-01-17 20:00:00,ana,Done,Done,Done,No,Yes
2024-01-15 20:00:00,ben,yes,yes,yes,yes,yes
2024-01-16 08:00:00,ben,yes,yes,yes,yes,yes
2024-01-16 21:00:00,ben,yes,yes,no,no,no
2024-01-17 20:00:00,ben,yes,yes,yes,yes,yes
2024-01-18 20:00:00,Ana, yes ,YES,y,1,
2024-01-10 20:00:00,cy,no,no,done,no,no
2024-01-15 12:00:00,cy,done,done,done,done,no
2024-01-21 12:00:00,cy,done,done,no,done,done
2024-01-17 09:00:00,,yes,yes,yes,yes,yes
,dee,yes,no,no,no,no
2024-01-19 20:00:00,abe,yes,yes,yes,yes,no
"""
AS_OF = "2024-01-17 12:00:00"
JOURNAL = """\
Date: 2024-01-15 08:00:00
Physics: Done
Additional Subject: Done
Exercise: Done
Wake Up On Time: Yes
Screen Control: Yes
--------------------
Date: 2024-01-15
Physics: 1
Additional Subject: 0
Exercise: 1
Wake on time: 0
Screen control: 1
--------------------
"""


@pytest.fixture(scope="module")
def form(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("form") / "form.csv"
    path.write_text(EXPORT, encoding="utf-8")
    return read_form_csv(spark, str(path)).cache()


@pytest.mark.parametrize(
    "weighted, scores",
    [(True, [9, 8, 7, 7, 9, 9, 4, 9, 2, 1, 7, 8, 9, 2, 7]), (False, [5, 4, 4, 4, 5, 5, 2, 5, 2, 1, 4, 4, 5, 1, 4])],
)
def test_scores(form, weighted, scores):
    rows = score_rows(form, weighted).orderBy("row_no").collect()
    assert [r.daily_score for r in rows] == scores


def test_weekly_leagues(form):
    last = [("cy", 8, 2, 4.0), ("abe", 4, 1, 4.0), ("Ana", 2, 1, 2.0)]
    anchored = [tuple(r) for r in league.weekly_league(form, AS_OF).collect()]
    assert anchored == [("ben", 17, 4, 4.25), ("ana", 8, 2, 4.0), *last]
    calendar = [tuple(r) for r in league.weekly_league_calendar(form, AS_OF).collect()]
    assert calendar == [("ana", 17, 4, 4.25), ("ben", 17, 4, 4.25), *last]


def test_journal_days(spark):
    files = spark.createDataFrame([("data/ana.txt", JOURNAL)], "path string, content string")
    day = dt.date(2024, 1, 15)
    answers = ["y", "Y", "yes", "n", ""]
    rows = [(1, "ana", day, *answers), (2, "ana", day + dt.timedelta(1), *answers), (3, "zoe", day, *answers)]
    schema = (
        "seq long, username string, log_date date, physics string, additional_subject string, "
        "exercise string, wake_up string, screen_control string"
    )
    checkins = spark.createDataFrame(rows, schema)
    logged = {(r.username, r.log_date.day): r.logged for r in journals.already_logged(files, checkins).collect()}
    assert logged == {("ana", 15): True, ("ana", 16): False, ("zoe", 15): False}
    first = checkins.where("seq = 1")
    (left,) = journals.remove_day(files, first).collect()
    assert left.date_text == "2024-01-15 08:00:00"


def test_repeated_records(spark):
    once = spark.createDataFrame([("data/ana.txt", JOURNAL)], "path string, content string")
    thrice = spark.createDataFrame([("data/ana.txt", JOURNAL * 3)], "path string, content string")
    found = journals.journal_duplicate_records(thrice).orderBy("first_record_no").collect()
    assert [(r.first_record_no, r.copies, r.dialect) for r in found] == [(1, 3, "export"), (2, 3, "checkin")]
    compacted = journals.journal_compaction(thrice).orderBy("record_no").collect()
    assert compacted == journals.journal_compaction(once).orderBy("record_no").collect()
    assert len(compacted) == 2


def test_odd_values(spark):
    assert normalise_header_text(" A  (B/C) ") == "a__bc"
    assert normalise_header_text(" A  (B/C) ", light=True) == "a__(b/c)"
    row = spark.createDataFrame([("junk", "\tyes")], "t string, a string")
    assert tuple(row.select(parse_ts_lenient(F.col("t")), decode_exact(F.col("a")), decode_trimmed(F.col("a"))).first()) == (None, 0, 1)
    with pytest.raises(Exception, match="unreadable form_timestamp: junk"):
        row.select(parse_ts_strict(F.col("t"))).collect()
