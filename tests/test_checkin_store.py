"""Check-in batches change stored journals once each, whatever stops between them."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from streakwise.streaming import checkin_stream, folders

SCHEMA = (
    "seq long, batch_id long, username string, log_date date, entered_at timestamp_ntz, "
    "physics string, additional_subject string, exercise string, wake_up string, screen_control string"
)
LINE = "-" * 20


def _entry(seq, batch, user, day, answer):
    date = dt.date(2024, 1, day)
    return (seq, batch, user, date, dt.datetime(2024, 1, day, 20), *[answer] * 5)


# Made-up deliveries: a rerun of a day, a copy, a late entry and a new user.
BATCHES = [
    [_entry(1, 1, "ana", 1, "y"), _entry(2, 1, "ana", 2, "n"), _entry(2, 1, "ana", 2, "n")],
    [_entry(5, 2, "ana", 1, "n"), _entry(6, 2, "Bo", 1, "y")],
    [_entry(4, 3, "ana", 1, "y"), _entry(3, 3, "ana", 3, "y"), _entry(2, 3, "ana", 2, "n")],
]
JOURNALS = [
    ("data/ana.txt", f"Date: 2024-01-01\nPhysics: 1\n{LINE}\nDate: 2024-01-09 08:00:00\nPhysics: Yes\n{LINE}\n"),
    ("data/idle.txt", f"Date: 2024-01-01\nPhysics: 0\n{LINE}"),
]
WANT = [
    ("data/Bo.txt", 1, "2024-01-01", "1"),
    ("data/ana.txt", 1, "2024-01-09 08:00:00", "Yes"),
    ("data/ana.txt", 2, "2024-01-02", "0"),
    ("data/ana.txt", 3, "2024-01-01", "0"),
    ("data/ana.txt", 4, "2024-01-03", "1"),
    ("data/idle.txt", 1, "2024-01-01", "0"),
]


@pytest.mark.parametrize("whole_every", [2, 16])
def test_stop_between_journals_and_commit(spark, scratch, monkeypatch, whole_every):
    monkeypatch.setattr(folders, "WHOLE_EVERY", whole_every)
    base = os.path.join(scratch, uuid.uuid4().hex)
    journals = spark.createDataFrame(JOURNALS, "path string, content string")

    def run():
        stream = folders.arrivals(spark, f"{base}/in", spark.createDataFrame([], SCHEMA).schema)
        checkin_stream.start_checkin_stream(stream, journals, f"{base}/store", f"{base}/checkpoint").awaitTermination()

    def stop(df, folder, epoch, write=checkin_stream.write_epoch):
        if folder.endswith("batches"):
            raise RuntimeError("stopped")
        write(df, folder, epoch)

    for batch in BATCHES:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        with monkeypatch.context() as patch:
            patch.setattr(checkin_stream, "write_epoch", stop)
            with pytest.raises(Exception, match="stopped"):
                run()
        run()
    got = checkin_stream.stored_records(spark, f"{base}/store")
    rows = got.select("path", "record_no", "date_text", "physics").collect()
    assert sorted(map(tuple, rows)) == WANT
    batches = checkin_stream.applied_batches(spark, f"{base}/store").collect()
    assert sorted(map(tuple, batches)) == [(1, 0), (2, 1), (3, 2)]


def test_a_batch_writes_only_the_journals_it_changes(spark, scratch):
    store = f"{scratch}/{uuid.uuid4().hex}"
    rows = [(f"data/u{n}.txt", f"Date: 2024-01-01\nPhysics: 1\n{LINE}\n") for n in range(2000)]
    journals = spark.createDataFrame(rows, "path string, content string")
    for epoch, users in enumerate([["u1"], ["u5", "new"], ["u5", "new"]]):
        batch = spark.createDataFrame([_entry(n, 1, user, 2, "y") for n, user in enumerate(users)], SCHEMA)
        checkin_stream.apply_checkins(batch, journals, store, epoch)
    written = folders.read_epochs(spark, f"{store}/journals").groupBy("epoch").count().collect()
    assert {r["epoch"]: r["count"] for r in written} == {0: 2000, 1: 2, 2: 2}
    records = checkin_stream.stored_records(spark, store).where("date_text = '2024-01-02'").collect()
    assert {r["path"]: r["record_no"] for r in records} == {"data/u1.txt": 2, "data/u5.txt": 2, "data/new.txt": 1}


def test_a_batch_is_gathered_once(spark, scratch, monkeypatch):
    store, plans = f"{scratch}/{uuid.uuid4().hex}", []

    def write(df, folder, epoch):
        plans.append((folder.rpartition("/")[2], df._jdf.queryExecution().optimizedPlan().toString()))
        folders.write_epoch(df, folder, epoch)

    monkeypatch.setattr(checkin_stream, "write_epoch", write)
    journals = spark.createDataFrame(JOURNALS, "path string, content string")
    # Made-up deliveries, with an empty one and an entry without a name.
    for epoch, batch in enumerate([BATCHES[0], [], [*BATCHES[1], _entry(7, 2, None, 1, "y")]]):
        checkin_stream.apply_checkins(spark.createDataFrame(batch, SCHEMA), journals, store, epoch)
    changes = [plan for name, plan in plans if name == "journals"]
    assert len(changes) == 3 and all("InMemoryRelation" in plan for plan in changes)
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    rows = checkin_stream.stored_records(spark, store).where("dialect = 'checkin' or path is null").collect()
    assert {(r.path, r.date_text, r.physics) for r in rows} == {
        ("data/ana.txt", "2024-01-02", "0"),
        ("data/ana.txt", "2024-01-01", "0"),
        ("data/Bo.txt", "2024-01-01", "1"),
        (None, "2024-01-01", "1"),
    }
