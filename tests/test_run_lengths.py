"""Run lengths equal those of walking through each user's rows."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from streakwise.operators import streaks


def plain(rows):
    """Runs found by walking through the sorted days of each user."""
    runs = {}
    for user in {u for u, _ in rows}:
        number, before = 0, None
        for day in sorted(d for u, d in rows if u == user):
            number += before is None or (day - before).days != 1
            runs.setdefault((user, number), []).append(day)
            before = day
    return sorted((u, n, len(days), days[0], days[-1]) for (u, n), days in runs.items())


@pytest.mark.parametrize("at_once", [streaks.RUNS_AT_ONCE, 3])
def test_busy_days(spark, monkeypatch, at_once):
    monkeypatch.setattr(streaks, "RUNS_AT_ONCE", at_once)
    draw, start = random.Random(4), date(2024, 2, 20)
    rows = [
        (user, start + timedelta(days=day))
        for user in ("ana", "room", "Zoë")
        for day in range(20)
        for _ in range(draw.choice([0, 1, 1, 1, 2, 3, 4, 50]))
    ]
    table = spark.createDataFrame([(u, "mental", d) for u, d in rows], "username string, streak_group string, day date")
    got = streaks.run_lengths(table).select("username", "run_no", "run_length", "first_day", "last_day").collect()
    assert sorted(tuple(r) for r in got) == plain(rows)
    assert streaks.run_lengths(table.limit(0)).count() == 0
