"""Properties of the reports and journal jobs, and checks on their plans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from streakwise.operators import journals as jr
from streakwise.sources.journal_text import parse_records, record_text
from streakwise.sources.tables import checkin_entries, form_responses, journal_files


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _as_journals(records):
    """Records back to journal files: each record's text in record_no order."""
    sep = "-" * 20
    text = F.concat(record_text(records), F.lit("\n" + sep + "\n"))
    return (
        records.select("path", "record_no", text.alias("t"))
        .groupBy("path")
        .agg(F.array_sort(F.collect_list(F.struct("record_no", "t"))).alias("parts"))
        .select("path", F.array_join(F.transform("parts", lambda p: p["t"]), "").alias("content"))
    )


def test_repeating_the_checkin_upsert_changes_nothing(spark, data_root):
    data_dir = str(data_root / "odd")
    checkins = checkin_entries(spark, data_dir)
    once = jr.checkin_upsert(journal_files(spark, data_dir), checkins)
    twice = jr.checkin_upsert(_as_journals(once), checkins)
    assert _rows(once) == _rows(twice)


def test_export_then_scan_gives_the_same_records(spark, small_dir, scratch):
    form = form_responses(spark, small_dir)
    out = os.path.join(scratch, "export-roundtrip")
    jr.write_export(jr.journal_export(form), out, mode="errorifexists")
    files = (
        spark.read.text(out, wholetext=True)
        .select("username", F.input_file_name().alias("file"), F.col("value").alias("content"))
    )
    # a journal may be written as several part files; in name order they are the journal
    whole = files.groupBy("username").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("file", "content"))), lambda p: p["content"]),
            "",
        ).alias("content")
    ).select(F.concat(F.lit("data/"), "username", F.lit(".txt")).alias("path"), "content")
    scanned = parse_records(whole).select("path", "record_no", "date_text", "physics", "screen_control")
    merged = jr.journal_export_merge(
        spark.createDataFrame([], "path string, content string"), form
    ).select("path", "record_no", "date_text", "physics", "screen_control")
    assert _rows(scanned) == _rows(merged)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
