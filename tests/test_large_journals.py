"""Journals and streams whose work follows the data and not the number of users or files."""

from __future__ import annotations

import glob
import os
import uuid

from streakwise.operators import journals as jr
from streakwise.operators.league import league_history
from streakwise.sources.tables import form_responses
from streakwise.streaming.folders import arrivals, write_epoch
from streakwise.streaming.form_streams import current_league, start_calendar_league

AVAILABLE_NOW = {"availableNow": True}


def test_a_delivery_of_many_files_is_one_batch_of_the_league(spark, small_dir, scratch):
    base = os.path.join(scratch, uuid.uuid4().hex)
    form = form_responses(spark, small_dir)
    for part in (form.where("row_no % 2 = 0"), form.where("row_no % 2 = 1")):
        part.repartition(5).write.mode("append").parquet(f"{base}/in")
        stream = arrivals(spark, f"{base}/in", form.schema, files_per_trigger=None)
        start_calendar_league(stream, f"{base}/out", f"{base}/checkpoint", AVAILABLE_NOW).awaitTermination()
    assert len(glob.glob(f"{base}/out/epoch=*")) == 2
    want = league_history(form)
    got = current_league(spark, f"{base}/out").select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_compaction_shuffles_the_records_once(spark):
    # Made-up journal with one record three times, once with other white space.
    record = f"Date: 2024-01-01\nPhysics: 1\n{'-' * 20}\n"
    text = record + record.replace("01-01", "01-02") + record.replace("Physics: 1", "Physics:  1 ") + record
    journals = spark.createDataFrame([("data/a.txt", text)], "path string, content string")
    compacted = jr.journal_compaction(journals)
    rows = [(r.record_no, r.date_text) for r in compacted.orderBy("record_no").collect()]
    assert rows == [(1, "2024-01-01"), (2, "2024-01-02")]
    assert "Join" not in compacted._jdf.queryExecution().executedPlan().toString()
