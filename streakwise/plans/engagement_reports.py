"""Reports on retention, habits that go together, rankings and the agreement of both logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakwise.functions.times import ISO_FORMAT
from streakwise.operators import combined, engagement, league
from streakwise.operators.summary import user_summary
from streakwise.operators.timestamps import with_iso_timestamps
from streakwise.plans.form_reports import DEFAULT_AS_OF
from streakwise.plans.sql_fragments import (
    CHECKIN_LATEST,
    HABITS,
    LEAGUE_ROWS,
    RUN_LENGTHS,
    WEIGHTED_ROWS,
    exact,
    na_null,
    round2,
    trimmed,
    ts_lenient,
    week_start_sql,
    yn,
)
from streakwise.sources.csv_files import load_form_files, row_number_of_record
from streakwise.sources.tables import checkin_entries, form_csv_files, form_responses


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each starting week still log in later weeks."""
    return engagement.cohort_retention(form_responses(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH weeks AS (SELECT DISTINCT username, {week_start_sql('ts')} AS week FROM ({WEIGHTED_ROWS})
               WHERE username IS NOT NULL AND ts IS NOT NULL),
     users AS (SELECT username, MIN(week) AS cohort_week FROM weeks GROUP BY username),
     sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM users GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, cohort_size,
       COUNT(*) AS active_users, COUNT(*) / cohort_size AS retention
FROM weeks JOIN users USING (username) JOIN sizes USING (cohort_week)
GROUP BY 1, 2, 3
"""


def habit_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How completing one habit relates to completing another on the same row."""
    return engagement.habit_associations(form_responses(spark, data_dir))


_LONG = " UNION ALL ".join(
    f"SELECT row_no, '{h}' AS habit, {exact(h)} AS done FROM form_responses" for h in HABITS
)
HABIT_ASSOCIATIONS_SQL = f"""
WITH answers AS ({_LONG})
SELECT a.habit, b.habit AS other, CAST(SUM(a.done) AS BIGINT) AS given_rows,
       CAST(SUM(a.done * b.done) AS BIGINT) AS both_rows,
       AVG(b.done) FILTER (WHERE a.done = 1) AS rate_with,
       AVG(b.done) FILTER (WHERE a.done = 0) AS rate_without
FROM answers a JOIN answers b ON a.row_no = b.row_no AND a.habit <> b.habit
GROUP BY a.habit, b.habit
"""


def checkin_form_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether check-ins and form rows of the same user and day agree."""
    return engagement.checkin_form_agreement(
        checkin_entries(spark, data_dir), form_responses(spark, data_dir)
    )


CHECKIN_FORM_AGREEMENT_SQL = f"""
WITH rows AS (
  SELECT *, CAST(ts AS DATE) AS day FROM (
    SELECT row_no, {na_null('username')} AS username, {ts_lenient()} AS ts,
           {', '.join(f'{trimmed(h)} AS {h}' for h in HABITS)} FROM form_responses)
  WHERE username IS NOT NULL AND ts IS NOT NULL),
latest AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY username, day ORDER BY ts DESC, row_no DESC) = 1),
entries AS (
  SELECT {na_null('username')} AS username, log_date AS day,
         {', '.join(f'{yn(h)} AS {h}' for h in HABITS)} FROM ({CHECKIN_LATEST}))
SELECT username, day, {', '.join(f'e.{h} = r.{h} AS {h}' for h in HABITS)},
       {' AND '.join(f'e.{h} = r.{h}' for h in HABITS)} AS agree
FROM entries e JOIN latest r USING (username, day)
"""


def league_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly positions and how far each user rose or fell."""
    return league.league_movement(form_responses(spark, data_dir))


LEAGUE_MOVEMENT_SQL = f"""
WITH totals AS (
  SELECT {week_start_sql('ts')} AS week_start, username, SUM(daily_score) AS total, COUNT(*) AS days
  FROM ({LEAGUE_ROWS}) WHERE ts IS NOT NULL AND username IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT week_start, username, row_number() OVER (
    PARTITION BY week_start ORDER BY total / days DESC, total DESC, username) AS position FROM totals)
SELECT r.week_start, r.username, r.position, p.position AS previous_position,
       p.position - r.position AS change
FROM ranked r LEFT JOIN ranked p ON p.username = r.username AND p.week_start = r.week_start - 7
"""


def streak_leaderboard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users ranked by their current streaks at ``as_of``."""
    return engagement.streak_leaderboard(form_responses(spark, data_dir), as_of)


# Only rows up to the instant count, so the runs are worked out from those.
_COUNTED = f"SELECT * FROM ({WEIGHTED_ROWS}) WHERE username IS NOT NULL AND ts <= TIMESTAMP '{DEFAULT_AS_OF}'"
STREAK_LEADERBOARD_SQL = f"""
WITH runs AS ({RUN_LENGTHS.replace(WEIGHTED_ROWS, _COUNTED)}),
last_runs AS (SELECT username, streak_group, MAX_BY(run_length, run_no) AS length, MAX(last_day) AS last_day
              FROM runs GROUP BY username, streak_group),
standings AS (
  SELECT g.streak_group, u.username, r.last_day,
         CASE WHEN r.last_day >= DATE '{DEFAULT_AS_OF[:10]}' - 1 THEN r.length ELSE 0 END AS streak
  FROM (SELECT DISTINCT username FROM ({_COUNTED})) u
  CROSS JOIN (VALUES ('academic'), ('physical'), ('mental')) g(streak_group)
  LEFT JOIN last_runs r ON r.username = u.username AND r.streak_group = g.streak_group)
SELECT streak_group, row_number() OVER (PARTITION BY streak_group ORDER BY streak DESC, username) AS position,
       username, CAST(streak AS BIGINT) AS streak, last_day
FROM standings
"""


def form_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form export read from its CSV files, each by its own header."""
    return load_form_files(form_csv_files(spark, data_dir))


def export_summary(records: DataFrame) -> DataFrame:
    """All-time summary per user over the records of form files (see ``load_form_files``).

    Each file's timestamps may be ISO text or month first; a file's first
    readable one tells which.
    """
    read = with_iso_timestamps(records, "file_no", "record_no", (ISO_FORMAT, "M/d/yyyy H:mm:ss"))
    return user_summary(read.withColumn("row_no", row_number_of_record()))


def combined_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time summary per user over form rows and check-ins together."""
    log = combined.combined_log(form_responses(spark, data_dir), checkin_entries(spark, data_dir))
    return combined.combined_user_summary(log)


def _latest_streak(condition: str) -> str:
    """Length of each user's latest run of consecutive days that meet a condition."""
    return f"""
SELECT username, COUNT(*) AS streak FROM (
  SELECT username, day - CAST(row_number() OVER (PARTITION BY username ORDER BY day) AS INTEGER) AS island
  FROM log WHERE {condition})
GROUP BY username, island QUALIFY row_number() OVER (PARTITION BY username ORDER BY island DESC) = 1
"""


COMBINED_USER_SUMMARY_SQL = f"""
WITH entries AS (
  SELECT lower(username) AS username, CAST(ts AS DATE) AS day, ts AS time, 0 AS checkin, row_no AS number,
         {', '.join(HABITS)} FROM ({WEIGHTED_ROWS}) WHERE username IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT lower({na_null('username')}), log_date, entered_at, 1, seq, {', '.join(yn(h) for h in HABITS)}
  FROM checkin_entries WHERE {na_null('username')} IS NOT NULL),
log AS (
  SELECT *, 2 * physics + 2 * additional_subject + exercise + 2 * wake_up + 2 * screen_control AS score
  FROM entries
  QUALIFY row_number() OVER (PARTITION BY username, day ORDER BY time DESC, checkin DESC, number DESC) = 1),
totals AS (SELECT username, CAST(SUM(score) AS BIGINT) AS total_score, COUNT(*) AS days_logged,
                  CAST(SUM(checkin) AS BIGINT) AS checkin_days FROM log GROUP BY username)
SELECT username, total_score, {round2('total_score / days_logged')} AS average_score, days_logged, checkin_days,
       COALESCE(a.streak, 0) AS academic_streak, COALESCE(p.streak, 0) AS physical_streak,
       COALESCE(m.streak, 0) AS mental_streak
FROM totals
LEFT JOIN ({_latest_streak('physics = 1 AND additional_subject = 1')}) a USING (username)
LEFT JOIN ({_latest_streak('exercise = 1')}) p USING (username)
LEFT JOIN ({_latest_streak('wake_up = 1 AND screen_control = 1')}) m USING (username)
"""
