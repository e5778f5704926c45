"""The combined log keeps the day's latest entry and can be written again."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from streakwise.habits import HABITS
from streakwise.operators.combined import combined_log, combined_user_summary, write_combined_log


def test_latest_entry_of_a_day_counts(spark, scratch):
    answers = ", ".join(f"{h} string" for h in HABITS)
    form = spark.createDataFrame(
        [
            (1, "2024-01-01 09:00:00", "Ana", *["yes"] * 5),
            (2, "2024-01-02 09:00:00", "ana", *["Done"] * 5),
            (3, "2024-01-03 09:00:00", "ANA", *["no"] * 5),
            (4, "unreadable", "ana", *["yes"] * 5),
            (5, "2024-01-03 09:00:00", "N/A", *["yes"] * 5),
        ],
        f"row_no long, form_timestamp string, username string, {answers}",
    )
    nine = dt.datetime(2024, 1, 3, 9)
    checkins = spark.createDataFrame(
        [(7, "ana", nine.date(), nine, *"yyyyy"), (6, "ana", nine.date(), nine, *"nnnnn")],
        f"seq long, username string, log_date date, entered_at timestamp_ntz, {answers}",
    )
    path = os.path.join(scratch, uuid.uuid4().hex)
    for _ in range(2):
        write_combined_log(combined_log(form, checkins), path)
    log = spark.read.parquet(path)
    assert log.count() == 3
    assert [tuple(r) for r in combined_user_summary(log).collect()] == [("ana", 27, 9.0, 3, 1, 3, 3, 3)]


def test_summary_moves_the_log_once(spark):
    # Made-up log: a run of two days, a day without an answer to every habit, and a row without a name.
    rows = [("ana", 1, True, 1), ("ana", 2, False, 1), ("bo", 1, True, 0), ("bo", 4, None, 1), (None, 1, True, 1)]
    flags = ", ".join(f"{h} int" for h in HABITS)
    log = spark.createDataFrame(
        [(user, dt.date(2024, 1, day), checkin, *[flag] * 5) for user, day, checkin, flag in rows],
        f"username string, day date, checkin boolean, {flags}",
    )
    summary = combined_user_summary(log)
    assert sorted(map(tuple, summary.collect())) == [("ana", 18, 9.0, 2, 1, 2, 2, 2), ("bo", 9, 4.5, 2, 1, 1, 1, 1)]
    plan = combined_user_summary(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
