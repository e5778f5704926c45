"""Reading form exports from CSV files, odd ones included."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from streakwise.operators.errors import MissingColumnsError
from streakwise.operators.cleaning import na_token_cleanup
from streakwise.sources.csv_files import EmptySourceError, load_form_files, read_form_csv
from streakwise.sources.csv_lines import read_csv_records
from streakwise.sources.csv_text import csv_records, without_bom
from streakwise.sources.tables import form_csv_files, form_responses


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_missing_columns_are_all_named(spark, tmp_path):
    path = _write(str(tmp_path), "short.csv", "Timestamp,Username,Physics\n2024-01-01 07:00:00,a,Yes\n")
    with pytest.raises(MissingColumnsError) as err:
        read_form_csv(spark, path)
    assert err.value.missing == [
        "additional_subject", "exercise", "wake_up", "screen_control",
    ]


def test_empty_file_is_refused(spark, tmp_path):
    path = _write(str(tmp_path), "empty.csv", "")
    with pytest.raises(EmptySourceError):
        read_form_csv(spark, path)


def test_files_with_columns_in_other_orders(spark, tmp_path):
    """Columns are matched by name in each file; rows follow file names, then lines."""
    names = ["Timestamp", "Username", "Physics", "Additional Subject (Chemistry/Maths)", "Exercise",
             "Wake Up", "Screen Control"]
    for name, order in (("b.csv", names[::-1]), ("a.csv", [*names, "Score"])):
        lines = [",".join(order)] + [",".join(f"{name}{i} {c}" for c in order) for i in range(3)]
        _write(str(tmp_path), name, "\n".join(lines))
    for light in (False, True):
        rows = read_form_csv(spark, str(tmp_path), light=light).orderBy("row_no").collect()
        assert [r.username for r in rows] == [f"{f}{i} Username" for f in ("a.csv", "b.csv") for i in range(3)]
        assert {r.wake_up[7:] for r in rows} == {"Wake Up"} and rows[0].notes is None


@pytest.mark.parametrize("split_bytes", [9, 64, 1 << 20])
def test_records_of_split_files_are_those_of_whole_files(spark, tmp_path, split_bytes):
    """Made-up texts full of quotes, commas and line breaks, cut at any place."""
    draw = random.Random(1)
    parts = ["a", '"', '""', ",", "\n", "\r\n", "b,", '"x\ny"', ',"', "é"]
    for number in range(40):
        text = "".join(draw.choices(parts, k=draw.randint(0, 60)))
        _write(str(tmp_path), f"{number}.csv", ("\ufeff" if number % 5 == 0 else "") + text)
    whole = spark.read.text(str(tmp_path), wholetext=True).select(
        F.input_file_name(), F.posexplode(csv_records(without_bom(F.replace("value", F.lit("\r\n"), F.lit("\n")))))
    )
    want = {(os.path.basename(r[0]), r[1] + 1): r[2].rstrip("\n") for r in whole.collect()}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        records = read_csv_records(spark, str(tmp_path)).collect()
        heads = read_csv_records(spark, str(tmp_path), only_headers=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(os.path.basename(r["name"]), r["record_no"]): r["record"].rstrip("\n") for r in records}
    assert len(records) == len(got) > 150 and got == want
    assert {os.path.basename(r["name"]) for r in heads} == {name for name, _ in want}


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    header = "Timestamp,Username,Physics,Additional Subject (Chemistry/Maths),Exercise,Wake Up,Screen Control,Notes"
    rows = [f'1/{1 + i % 28}/2024 8:00:00,u{i},Yes,No,Yes,No,Yes,"line one\nline, two {i}"' for i in range(3000)]
    path = _write(str(tmp_path), "large.csv", "\n".join([header, *rows]))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        loaded = read_form_csv(spark, path).orderBy("row_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.username for r in loaded] == [f"u{i}" for i in range(3000)]
    assert loaded[30].form_timestamp == "2024-01-03 08:00:00"
    assert loaded[2999].notes == "line one\nline, two 2999"


def test_table_of_files_equals_the_newer_form_rows(spark, small_dir):
    loaded = load_form_files(form_csv_files(spark, small_dir))
    got = [tuple(r[2:]) for r in loaded.orderBy("file_no", "record_no").collect()]
    form = na_token_cleanup(form_responses(spark, small_dir)).orderBy("row_no").collect()
    assert got and got == [tuple(r[1:]) for r in form[-len(got) :]]


@pytest.mark.parametrize(
    "content, message",
    [("", "is empty"), ("Timestamp,Username\n", "lacks the columns"), (None, "more fields than its header")],
)
def test_faulty_files_stop_the_load(spark, content, message):
    header = "Timestamp,Username,Physics,Additional Subject (Chemistry/Maths),Exercise,Wake Up,Screen Control\n"
    content = header + "1,2,3,4,5,6,7,8\n" if content is None else content
    files = spark.createDataFrame([(12, content)], "file_no long, content string")
    with pytest.raises(Exception, match=f"form file 12 .*{message}"):
        load_form_files(files).collect()
