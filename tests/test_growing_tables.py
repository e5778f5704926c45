"""Jobs whose work and memory per task should not grow faster than their tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streakwise.habits import HABITS
from streakwise.operators import journals as jr
from streakwise.operators.forecast import weekly_features
from streakwise.sources import tables
from streakwise.sources.csv_files import load_form_files
from streakwise.sources.csv_text import csv_fields
from streakwise.streaming import checkin_stream, folders, form_streams

LINE = "-" * 20
FORM = (
    "row_no long, form_timestamp string, username string, physics string, additional_subject string, "
    "exercise string, wake_up string, screen_control string, notes string"
)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _form(spark, rows=200):
    # Made-up submissions, one a day; the last one comes twice.
    days = [dt.datetime(2024, 1, 1, 8) + dt.timedelta(days=min(n, rows - 2)) for n in range(rows)]
    return spark.createDataFrame([(n, str(day), "ana", *["Yes"] * 5, None) for n, day in enumerate(days)], FORM)


def _journals(spark, records=200):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=min(n, records - 2)) for n in range(records)]
    text = "".join(f"Date: {day}\nPhysics: 1\n{'x' * 70}\n{LINE}\n" for day in days)
    return spark.createDataFrame([("data/ana.txt", text)], "path string, content string")


def test_tasks_for_duplicate_records_follow_the_text(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_IN_TASK", 10, raising=False)
    found = jr.journal_duplicate_records(_journals(spark))
    assert found.rdd.getNumPartitions() >= 20
    assert [(r.first_record_no, r.copies) for r in found.collect()] == [(199, 2)]


def test_day_conflicts_parse_each_record_once(spark):
    # A condition on the parsed day would stand in a second filter, in front of the parsing.
    assert _plan(jr.journal_day_conflicts(_journals(spark))).count("Filter ") == 1


def test_form_files_look_their_columns_up_in_one_expression(spark):
    files = spark.createDataFrame([(1, "")], "file_no long, content string")
    assert _plan(load_form_files(files).where("username is not null")).count("array_position") == 1


@pytest.mark.parametrize(
    "record, fields",
    [("a,,b,", ["a", "", "b", ""]), (",", ["", ""]), ("a\r,b", ["a\r", "b"]), ('a,"b,""c"""', ["a", 'b,"c"'])],
)
def test_fields_with_and_without_quotes(spark, record, fields):
    assert spark.range(1).select(csv_fields(F.lit(record))).first()[0] == fields


def test_weekly_features_need_no_join(spark):
    checkins = spark.createDataFrame([("bo", dt.date(2024, 1, 3))], "username string, log_date date")
    assert "Join" not in _plan(weekly_features(_form(spark), checkins))


def test_league_stream_scores_a_batch_once(spark, scratch, monkeypatch):
    plans, base = [], f"{scratch}/league-once"

    def write(df, folder, epoch):
        plans.append(_plan(df))
        folders.write_epoch(df, folder, epoch)

    monkeypatch.setattr(form_streams, "write_epoch", write)
    _form(spark).write.parquet(f"{base}/in")
    stream = folders.arrivals(spark, f"{base}/in", _form(spark).schema, files_per_trigger=None)
    form_streams.start_calendar_league(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert plans and all("InMemoryRelation" in plan for plan in plans)


def test_checkin_batches_write_no_journal_text(spark, scratch):
    store = f"{scratch}/no-text"
    schema = (
        "seq long, batch_id long, username string, log_date date, entered_at timestamp_ntz, physics string, "
        "additional_subject string, exercise string, wake_up string, screen_control string"
    )
    for epoch in range(2):
        entry = (epoch, epoch, "ana", dt.date(2024, 1, 1 + epoch), dt.datetime(2024, 1, 2), *["y"] * 5)
        checkin_stream.apply_checkins(spark.createDataFrame([entry], schema), _journals(spark), store, epoch)
    texts = folders.read_epochs(spark, f"{store}/journals").where("content is not null")
    assert [r.epoch for r in texts.select("epoch").collect()] == [0]
    records = checkin_stream.stored_records(spark, store)
    assert records.count() == 200 and records.where("date_text < '2024-01-03'").count() == 2


def test_merge_keeps_no_count_for_each_user_and_block(spark):
    # Counts by user and block of rows would be as many as the rows of a long form.
    merged = jr.journal_export_merge(_journals(spark), _form(spark))
    large = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "count#" in large and "> 1048576" in large


def test_rebuild_finds_the_latest_checkins_without_sorting(spark):
    checkin = (1, 1, "ana", dt.date(2024, 1, 2), dt.datetime(2024, 1, 2), *["y"] * 5)
    schema = (
        "seq long, batch_id long, username string, log_date date, entered_at timestamp_ntz, physics string, "
        "additional_subject string, exercise string, wake_up string, screen_control string"
    )
    # Made-up submissions, one of them dated without a time.
    stamp = F.when(F.col("row_no") == 1, "2024-01-02").otherwise(F.col("form_timestamp"))
    form = _form(spark, 3).withColumn("form_timestamp", stamp)
    rebuilt = jr.journal_rebuild(_journals(spark, 3), form, spark.createDataFrame([checkin], schema))
    assert [(r.record_no, r.dialect, r.date_text) for r in rebuilt.orderBy("record_no").collect()] == [
        (1, "export", "2024-01-01"),
        (2, "export", "2024-01-01 08:00:00"),
        (3, "export", "2024-01-02 08:00:00"),
        (4, "checkin", "2024-01-02"),
    ]
    assert "SortAggregate" not in rebuilt._jdf.queryExecution().executedPlan().toString()


def test_rebuild_numbers_a_busy_journal_in_several_tasks(spark, monkeypatch):
    assert jr.REBUILD_BLOCK <= 1.1 * tables.ROWS_IN_TASK
    monkeypatch.setattr(jr, "REBUILD_BLOCK", 50)
    monkeypatch.setattr(tables, "ROWS_IN_TASK", 10)
    # Made-up entries: one account sends most rows, one row comes twice, and some names are missing.
    user = F.when(F.col("row_no") % 10 == 3, "bo").when(F.col("row_no") % 10 == 4, "N/A").otherwise(F.col("username"))
    form = _form(spark).withColumn("username", user)
    form = form.union(form.where("row_no = 3"))
    schema = "seq long, username string, log_date date, " + ", ".join(f"{h} string" for h in HABITS)
    day = dt.date(2024, 1, 2)
    checkins = spark.createDataFrame([(1, "ana", day, *"yyyyy"), (2, None, day, *"nnnnn"), (3, None, day, *"y" * 5)], schema)
    task = F.spark_partition_id().alias("task")
    rows = jr.journal_rebuild(_journals(spark, 3), form, checkins).select("*", task).collect()
    ana = sorted((r for r in rows if r.path == "data/ana.txt"), key=lambda r: r.record_no)
    stamps = [r.form_timestamp for r in form.where("username = 'ana'").orderBy("row_no").collect()]
    assert [r.date_text for r in ana] == ["2024-01-01", *stamps, "2024-01-02"]
    assert [r.record_no for r in ana] == list(range(1, len(stamps) + 3))
    assert sorted(r.record_no for r in rows if r.path == "data/bo.txt") == list(range(1, 22))
    assert [(r.record_no, r.physics) for r in rows if r.path is None] == [(1, "1")]
    assert len({r.task for r in ana if r.date_text in stamps}) > 1
