"""Forecast jobs over the form export and the check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakwise.operators import forecast
from streakwise.sources.tables import checkin_entries, form_responses


def habit_dropout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's chance of logging nothing in the week after the data ends."""
    return forecast.habit_dropout_forecast(
        form_responses(spark, data_dir), checkin_entries(spark, data_dir)
    )


def dropout_holdout(spark: SparkSession, data_dir: str) -> forecast.HoldoutReport:
    """Accuracy of the dropout forecast on held-out later weeks."""
    features = forecast.weekly_features(
        form_responses(spark, data_dir), checkin_entries(spark, data_dir)
    )
    return forecast.holdout_report(features)
