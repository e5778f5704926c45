"""Journals written by the library read back as the same records, also after a second run."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from streakwise.operators import journals as jr
from streakwise.sources.journal_folders import load_journals
from streakwise.sources.journal_text import parse_records, read_journal_folder, write_journals
from streakwise.sources.tables import form_responses
from streakwise.streaming.folders import write_epoch

NAMES = ["ana", "Ana", " space ", "007", "a/b", "_x", ".y", "50%", "é", "é", "a=b"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_appended_runs_keep_their_order(spark, scratch):
    out = os.path.join(scratch, uuid.uuid4().hex)
    # Made-up journals; the second record lacks its exercise line.
    text = "Date: 2024-01-0{0}\nPhysics: 1\nExercise: 0\nWake on time: 1\n" + "-" * 20 + "\n"
    text += "Date: 2024-01-0{0} 10:00:00\nPhysics: Yes\nWake Up On Time: x\n" + "-" * 20 + "\n"
    journals = [
        spark.createDataFrame([(f"data/{n}.txt", text.format(i)) for n in NAMES], "path string, content string")
        for i in (1, 2)
    ]
    write_journals(parse_records(journals[0]), out)
    write_journals(parse_records(journals[1]).repartition(3), out, mode="append")
    both = [(f"data/{n}.txt", text.format(1) + text.format(2)) for n in NAMES]
    want = jr.journal_scan(spark.createDataFrame(both, "path string, content string"))
    got = read_journal_folder(spark, out)
    assert got.columns == want.columns and _rows(got) == _rows(want)


def test_exported_twice_doubles_every_journal_in_order(spark, data_root, scratch):
    export = jr.journal_export(form_responses(spark, str(data_root / "odd")))
    out = os.path.join(scratch, uuid.uuid4().hex)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files per user
    try:
        jr.write_export(export, out)
        jr.write_export(export, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = export.groupBy("username").agg(F.count("*").alias("n"))
    records = read_journal_folder(spark, out).join(sizes, "username")
    values = ["date_text", "physics", "exercise"]
    first = records.where("record_no <= n").select("username", "record_no", *values)
    second = records.where("record_no > n").select("username", F.expr("record_no - n"), *values)
    assert _rows(first) == _rows(second) and first.count() == export.count()


def test_flat_folder_keeps_every_name(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    names = [*NAMES, "empty"]
    # Made-up journals with CRLF line ends and no last separator.
    texts = [(f"data/{n}.txt", "" if n == "empty" else f"Date: 2024-01-01\r\nPhysics: {i}\r\n") for i, n in enumerate(names)]
    for path, text in texts:
        os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
        with open(f"{folder}/{path}", "w", newline="") as file:
            file.write(text)
    got = load_journals(spark, f"file:{folder}")
    want = jr.journal_scan(spark.createDataFrame(texts, "path string, content string"))
    assert got.columns == want.columns and _rows(got) == _rows(want) and got.count() == len(NAMES)


def test_written_folder_loads_the_same_way(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    text = f"Date: 2024-01-01\nPhysics: 1\n{'-' * 20}\n"
    journals = spark.createDataFrame([(f"data/{n}.txt", text * 2) for n in NAMES], "path string, content string")
    write_journals(parse_records(journals), folder)
    assert _rows(load_journals(spark, folder)) == _rows(jr.journal_scan(journals))
