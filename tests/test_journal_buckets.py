"""Journals in buckets: few files, any user's name, and the records that were written."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import functions as F

from streakwise.operators.journals import journal_export, journal_scan
from streakwise.sources.journal_buckets import read_record_buckets, write_export_buckets, write_record_buckets
from streakwise.sources.tables import form_responses, journal_files


def test_journals_come_back(spark, small_dir, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    records = journal_scan(journal_files(spark, small_dir))
    write_record_buckets(records, folder)
    again = read_record_buckets(spark, folder)
    assert again.count() == records.count() and again.exceptAll(records).count() == 0
    files = [p for p in Path(folder).rglob("*.parquet")]
    assert len(files) <= 8 < records.select("path").distinct().count()


def test_one_user_is_found_by_bucket(spark, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    names = ["ana", "_x", "a/b", "Ana", "é", "."]
    rows = [(f"data/{name}.txt", n, "checkin", "2024-01-01", *"10101") for n in (2, 1) for name in names]
    columns = "path string, record_no long, dialect string, date_text string, physics string, " \
        "additional_subject string, exercise string, wake_up string, screen_control string"
    write_record_buckets(spark.createDataFrame(rows, columns), folder)
    for name in names:
        found = read_record_buckets(spark, folder, [name])
        assert [(r["username"], r["record_no"]) for r in found.orderBy("record_no").collect()] == [(name, 1), (name, 2)]
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [In(bucket" in plan or "EqualTo(bucket" in plan


def test_export_keeps_the_order_of_rows(spark, small_dir, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    export = journal_export(form_responses(spark, small_dir))
    write_export_buckets(export, folder)
    got = read_record_buckets(spark, folder).select(F.col("record_no").alias("row_no"), "username")
    assert got.exceptAll(export.select("row_no", "username")).count() == 0 and got.count() == export.count()
