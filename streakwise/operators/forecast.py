"""Dropout forecast: will a user stop logging habits in the coming week?

Both sources count as logging: form submissions (named, with a readable
timestamp) and check-ins.  Each user gets one row per calendar week from
their first logged week to the last week of the data, with features known
at the end of that week:

* days logged in the week and in each of the three weeks before it;
* days with a form submission and days with a check-in in the week;
* the mean weighted form score of the week (0 when none);
* weeks since the first logged week, weeks since the last logged week,
  and days logged so far.

A week's label is whether the user logs nothing in the following week.
A logistic regression (Spark ML, trained by distributed gradient
aggregation) is fitted on every user-week whose following week lies inside
the data and whose user logged in the last four weeks; users silent for
longer count as already gone.  The forecast is the model applied to each
user's row of the last week in the data.

Every step is an aggregate or a window per user over at most one row per
week, so the work grows with users and weeks, and one busy account adds
rows only to the first, partially aggregated, per-day step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakwise.functions.scores import weighted_score
from streakwise.functions.text import na_to_null
from streakwise.functions.times import parse_ts_lenient, week_start
from streakwise.operators.ranking import materialize_once
from streakwise.operators.scoring import habit_flags

FEATURES: tuple[str, ...] = (
    "active_days",
    "active_days_1",
    "active_days_2",
    "active_days_3",
    "form_days",
    "checkin_days",
    "mean_score",
    "tenure_weeks",
    "weeks_since_active",
    "days_to_date",
)
RECENT_WEEKS = 4


def daily_activity_by_source(form: DataFrame, checkins: DataFrame) -> DataFrame:
    """One row per (username, day) logged, with form rows, score sum and a check-in flag."""
    flags = habit_flags("exact")
    submissions = form.select(
        na_to_null(F.col("username")).alias("username"),
        F.to_date(parse_ts_lenient(F.col("form_timestamp"))).alias("day"),
        weighted_score(flags).alias("score"),
        F.lit(1).alias("form_row"),
        F.lit(0).alias("checkin"),
    )
    entries = checkins.select(
        "username", F.col("log_date").alias("day"), F.lit(0).alias("score"), F.lit(0).alias("form_row"), F.lit(1).alias("checkin")
    )
    return (
        submissions.unionByName(entries)
        .where(F.col("username").isNotNull() & F.col("day").isNotNull())
        .groupBy("username", "day")
        .agg(F.sum("form_row").alias("form_rows"), F.sum("score").alias("score_sum"), F.max("checkin").alias("checkin"))
    )


def weekly_features(form: DataFrame, checkins: DataFrame) -> DataFrame:
    """One row per user and calendar week (first logged week to the data's last), with label.

    ``stops_next_week`` is 1 when the user logs nothing in the following
    week and null for the data's last week, whose next week is unknown.

    The logged weeks are computed once, dealt out by user, and kept: fitting
    and forecasting both start from them.  Weeks without a log follow from the
    gap to the user's next logged week, so nothing is joined.
    """
    days = daily_activity_by_source(form, checkins).withColumn(
        "week_start", week_start(F.col("day").cast("timestamp_ntz"))
    )
    logged = days.repartition("username").groupBy("username", "week_start").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.count_if(F.col("form_rows") > 0).alias("form_days"),
        F.count_if(F.col("checkin") > 0).alias("checkin_days"),
        (F.sum("score_sum") / F.greatest(F.sum("form_rows"), F.lit(1))).alias("mean_score"),
    )
    weeks = materialize_once(logged)
    last_week = F.lit(weeks.agg(F.max("week_start")).first()[0]).cast("date")
    w = Window.partitionBy("username").orderBy("week_start")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    spans = weeks.withColumns(
        {
            "first_week": F.min("week_start").over(running),
            "until": F.coalesce(F.date_sub(F.lead("week_start").over(w), 7), last_week),
        }
    )
    counted = ("active_days", "form_days", "checkin_days", "mean_score")
    filled = spans.select(
        "username",
        "first_week",
        last_week.alias("last_week"),
        F.posexplode(F.sequence("week_start", "until", F.expr("INTERVAL 7 DAYS"))).alias("silent_weeks", "week_start"),
        *counted,
    ).withColumns({c: F.when(F.col("silent_weeks") == 0, F.col(c)).otherwise(F.lit(0)) for c in counted})
    out = filled.select(
        "username",
        "week_start",
        "last_week",
        "active_days",
        *[
            F.coalesce(F.lag("active_days", k).over(w), F.lit(0)).alias(f"active_days_{k}")
            for k in (1, 2, 3)
        ],
        "form_days",
        "checkin_days",
        "mean_score",
        (F.datediff("week_start", "first_week") / 7).cast("int").alias("tenure_weeks"),
        F.col("silent_weeks").alias("weeks_since_active"),
        F.sum("active_days").over(running).alias("days_to_date"),
        F.when(
            F.col("week_start") < F.col("last_week"),
            (F.coalesce(F.lead("active_days", 1).over(w), F.lit(0)) == 0).cast("int"),
        ).alias("stops_next_week"),
    )
    return out.drop("last_week")


def _recent(df: DataFrame) -> DataFrame:
    return df.where(F.col("weeks_since_active") < RECENT_WEEKS)


def fit_dropout_model(training: DataFrame) -> PipelineModel:
    """Logistic regression on FEATURES against stops_next_week."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=50, regParam=0.01
    )
    data = training.withColumn("label", F.col("stops_next_week").cast("double"))
    return Pipeline(stages=[assembler, model]).fit(data)


def _probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn(
        "dropout_probability", vector_to_array(F.col("probability")).getItem(1)
    )


@dataclass(frozen=True)
class HoldoutReport:
    """Accuracy of the forecast on later weeks it was not trained on."""

    test_rows: int
    accuracy: float
    majority_accuracy: float
    area_under_roc: float


def holdout_report(features: DataFrame, test_weeks: int = 6) -> HoldoutReport:
    """Train on weeks before the last ``test_weeks`` labelled weeks, test on those."""
    labelled = _recent(features.where(F.col("stops_next_week").isNotNull()))
    cutoff = labelled.agg(
        F.date_sub(F.max("week_start"), 7 * (test_weeks - 1)).alias("c")
    ).first()["c"]
    train = labelled.where(F.col("week_start") < F.lit(cutoff))
    test = labelled.where(F.col("week_start") >= F.lit(cutoff))
    model = fit_dropout_model(train)
    scored = _probability(model.transform(test.withColumn("label", F.col("stops_next_week").cast("double"))))
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((F.col("dropout_probability") >= 0.5).cast("int") == F.col("stops_next_week")).cast("double")).alias("acc"),
        F.avg("stops_next_week").alias("rate"),
    ).first()
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)
    rate = float(stats["rate"])
    return HoldoutReport(
        test_rows=int(stats["n"]),
        accuracy=float(stats["acc"]),
        majority_accuracy=max(rate, 1.0 - rate),
        area_under_roc=float(auc),
    )


def habit_dropout_forecast(form: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per user: the chance of logging nothing in the week after the data's last week.

    Columns: username, week_start (the last week of the data, the one the
    features describe), active_days, weeks_since_active, dropout_probability
    and will_stop (probability at least one half).
    """
    features = weekly_features(form, checkins)
    model = fit_dropout_model(_recent(features.where(F.col("stops_next_week").isNotNull())))
    latest = features.where(F.col("stops_next_week").isNull())
    scored = _probability(model.transform(latest))
    return scored.select(
        "username",
        "week_start",
        F.col("active_days").cast("long").alias("active_days"),
        F.col("weeks_since_active").cast("long").alias("weeks_since_active"),
        "dropout_probability",
        (F.col("dropout_probability") >= 0.5).alias("will_stop"),
    )
