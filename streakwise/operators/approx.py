"""Approximate dashboards: distinct users, score quantiles, heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.functions.text import na_to_null
from streakwise.functions.times import parse_ts_lenient, week_start
from streakwise.operators.scoring import scored_form


def approx_weekly_active_users(form: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per calendar week, exact row count."""
    rows = form.select(
        parse_ts_lenient(F.col("form_timestamp")).alias("ts"),
        na_to_null(F.col("username")).alias("username"),
    ).where(F.col("ts").isNotNull() & F.col("username").isNotNull())
    return rows.groupBy(week_start(F.col("ts")).alias("week_start")).agg(
        F.approx_count_distinct("username", rsd).cast("double").alias("active_users"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_score_quantiles(form: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the weighted score per week.

    percentile_approx keeps a mergeable quantile summary per group, with a
    rank error of at most n / accuracy.
    """
    scored = scored_form(form, weighted=True).where(F.col("ts").isNotNull())
    q = F.percentile_approx("daily_score", [0.5, 0.9], accuracy)
    return (
        scored.groupBy(week_start(F.col("ts")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "week_start",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def approx_heavy_submitters(
    form: DataFrame, share: float = 0.01, tracked: int = 10_000
) -> DataFrame:
    """Usernames sending more than ``share`` of all named rows, with estimates.

    A frequent-items sketch of at most ``tracked`` names runs inside the
    aggregation, so what is shuffled stays small whatever the data size.  Its
    counts are off by less than 5 / ``tracked`` of all rows.  A name is
    reported from ``share`` less that error, which keeps every true heavy
    submitter.
    """
    error = 5 / tracked
    most = math.ceil(1 / (share - 2 * error))  # no more names can reach the reported share
    names = form.select(na_to_null(F.col("username")).alias("username")).where(
        F.col("username").isNotNull()
    )
    counted = names.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(username, {most}, {tracked})").alias("top")
    )
    return (
        counted.select("n", F.inline("top").alias("username", "rows_estimate"))
        .where(F.col("rows_estimate") > (share - error) * F.col("n"))
        .select("username", F.col("rows_estimate").cast("long").alias("rows_estimate"))
    )
