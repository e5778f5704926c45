"""Reports over mostly single rows deal the rows out before they group them."""

from __future__ import annotations
from streakwise.operators.scoring import scored_form
from streakwise.operators.streaks import numbered_runs, qualifying_rows
from streakwise.sources.tables import form_responses


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_numbers_join_rows_to_one_table_only(spark, small_dir):
    runs = numbered_runs(qualifying_rows(scored_form(form_responses(spark, small_dir), weighted=True)))
    assert _plan(runs).split("Initial Plan")[-1].count("Join ") == 1
