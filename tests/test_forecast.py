"""The dropout forecast: features on hand-made rows, held-out accuracy on the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streakwise.operators.forecast import weekly_features
from streakwise.plans import forecast_jobs


def test_weekly_features_label_and_gaps(spark):
    # made-up users: "a" logs in weeks 1 and 3, "b" in week 1 by check-in only, "c" has NA text
    form = spark.createDataFrame(
        [
            (1, "2024-01-01 08:00:00", "a", "Yes", "Yes", "No", "Yes", "Yes"),
            (2, "2024-01-02 08:00:00", "a", "Done", None, None, None, None),
            (3, "2024-01-15 08:00:00", "a", "No", "No", "No", "No", "No"),
            (4, "2024-01-16 08:00:00", "N/A", "Yes", "Yes", "Yes", "Yes", "Yes"),
            (5, "junk", "a", "Yes", "Yes", "Yes", "Yes", "Yes"),
        ],
        "row_no long, form_timestamp string, username string, physics string, "
        "additional_subject string, exercise string, wake_up string, screen_control string",
    )
    checkins = spark.createDataFrame(
        [("b", dt.date(2024, 1, 3)), ("b", dt.date(2024, 1, 3))], "username string, log_date date"
    )
    rows = {
        (r.username, r.week_start.isoformat()): r
        for r in weekly_features(form, checkins).collect()
    }
    assert set(rows) == {
        ("a", "2024-01-01"), ("a", "2024-01-08"), ("a", "2024-01-15"),
        ("b", "2024-01-01"), ("b", "2024-01-08"), ("b", "2024-01-15"),
    }
    a1 = rows[("a", "2024-01-01")]
    assert (a1.active_days, a1.form_days, a1.checkin_days, a1.stops_next_week) == (2, 2, 0, 1)
    assert a1.mean_score == (8 + 2) / 2
    a2 = rows[("a", "2024-01-08")]
    assert (a2.active_days, a2.active_days_1, a2.weeks_since_active, a2.stops_next_week) == (0, 2, 1, 0)
    assert rows[("a", "2024-01-15")].stops_next_week is None
    assert rows[("b", "2024-01-01")].checkin_days == 1
    assert rows[("b", "2024-01-15")].days_to_date == 1


def test_forecast_beats_majority_on_held_out_weeks(spark, data_root):
    report = forecast_jobs.dropout_holdout(spark, str(data_root / "sf0.01"))
    assert report.test_rows > 100
    assert report.accuracy > report.majority_accuracy
    assert report.area_under_roc > 0.75


def test_forecast_one_row_per_user(spark, small_dir):
    out = forecast_jobs.habit_dropout_forecast(spark, small_dir)
    assert out.columns == [
        "username", "week_start", "active_days", "weeks_since_active",
        "dropout_probability", "will_stop",
    ]
    assert out.count() == out.select("username").distinct().count()
    assert out.where((F.col("dropout_probability") < 0) | (F.col("dropout_probability") > 1)).isEmpty()
