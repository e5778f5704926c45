"""Journal parsing on small hand-made files, odd ones included."""

from __future__ import annotations

from streakwise.sources.journal_text import parse_records

SEP = "-" * 20


def _parse(spark, files):
    df = spark.createDataFrame(files, "path string, content string")
    return sorted(
        (r.path, r.record_no, r.dialect, r.date_text, r.physics, r.wake_up, r.screen_control)
        for r in parse_records(df).collect()
    )


def test_both_dialects_and_odd_endings(spark):
    export = (
        "Date: 2024-01-02 07:00:00\nPhysics: Done\nAdditional Subject: nan\nExercise: Not done\n"
        f"Wake Up On Time: Done\nScreen Control:  Yes \n{SEP}\n"
    )
    checkin = (
        "Date: 2024-05-01\r\nPhysics: 1\r\nAdditional Subject: 0\r\nExercise: 1\r\n"
        "Wake on time: 0\r\nScreen control: 1\r\n" + SEP
    )
    got = _parse(spark, [("data/a.txt", export + checkin + "\n\n"), ("data/e.txt", "")])
    assert got == [
        ("data/a.txt", 1, "export", "2024-01-02 07:00:00", "Done", "Done", "Yes"),
        ("data/a.txt", 2, "checkin", "2024-05-01", "1", "0", "1"),
    ]


def test_missing_labels_and_last_separator(spark):
    # a record cut short: no answer lines at all, and no closing separator
    got = _parse(spark, [("data/b.txt", "Date: 2024-02-02\nNotes without a colon")])
    assert got == [("data/b.txt", 1, "export", "2024-02-02", None, None, None)]
