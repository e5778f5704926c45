"""A table checked at load gives the league from the week's days alone."""

from __future__ import annotations

import os
import uuid

import pytest

from streakwise.operators.cleaning import write_checked_load
from streakwise.operators.league import checked_weekly_league, weekly_league
from streakwise.sources.tables import form_responses


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("as_of", ["2024-01-17 12:00:00", "2024-03-13 21:00:00"])
def test_league_reads_only_its_week(spark, data_root, scratch, folder, as_of):
    form, path = form_responses(spark, str(data_root / folder)), f"{scratch}/{uuid.uuid4().hex}"
    write_checked_load(form, path)
    league = checked_weekly_league(spark.read.parquet(path), as_of)
    assert league.collect() == weekly_league(form, as_of).collect()
    plan = league._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan


def test_junk_stops_the_load(spark, small_dir, scratch):
    form, path = form_responses(spark, small_dir).limit(5), f"{scratch}/{uuid.uuid4().hex}"
    junk = form.selectExpr("* except (form_timestamp)", "'1/15/2024 8:00:00' as form_timestamp")
    with pytest.raises(Exception, match="unreadable form_timestamp"):
        write_checked_load(junk.unionByName(form), path)
    assert not os.path.exists(path)
