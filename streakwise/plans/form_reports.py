"""Jobs over the form export: cleaning, scores, streaks, summary and leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.operators import cleaning, league, scoring, streaks, summary
from streakwise.plans.sql_fragments import (
    GAPS,
    LATEST,
    LEAGUE_ROWS,
    QUALIFYING,
    RUN_LENGTHS,
    RUNS,
    SUMMARY,
    WEIGHTED_ROWS,
    exact,
    na_null,
    round2,
    trimmed,
    ts_lenient,
    week_start_sql,
)
from streakwise.sources.tables import form_responses

DEFAULT_AS_OF = "2024-03-13 12:00:00"

# ---------------------------------------------------------------- cleaning


def na_token_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw form export with NA text turned into nulls."""
    return cleaning.na_token_cleanup(form_responses(spark, data_dir))


NA_TOKEN_CLEANUP_SQL = f"""
SELECT row_no, {na_null('form_timestamp')} AS form_timestamp, {na_null('username')} AS username,
       {na_null('physics')} AS physics, {na_null('additional_subject')} AS additional_subject,
       {na_null('exercise')} AS exercise, {na_null('wake_up')} AS wake_up,
       {na_null('screen_control')} AS screen_control, {na_null('notes')} AS notes
FROM form_responses
"""


def timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission timestamps read leniently: unreadable text is null."""
    return cleaning.timestamps_lenient(form_responses(spark, data_dir))


TIMESTAMP_LENIENT_SQL = f"SELECT row_no, {ts_lenient()} AS ts FROM form_responses"


def timestamp_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission timestamps read strictly: unreadable non-NA text fails the job."""
    return cleaning.timestamps_strict(form_responses(spark, data_dir))


TIMESTAMP_STRICT_SQL = TIMESTAMP_LENIENT_SQL


def form_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form export as a typed submissions table with problem codes."""
    return cleaning.typed_load(form_responses(spark, data_dir))


FORM_TYPED_LOAD_SQL = f"""
SELECT row_no, ts, CAST(ts AS DATE) AS log_date, username, physics, additional_subject, exercise,
       wake_up, screen_control, notes,
       CASE WHEN username IS NULL THEN 'missing username'
            WHEN ts IS NULL THEN 'bad timestamp' END AS problem
FROM (SELECT row_no, {ts_lenient()} AS ts, {na_null('username')} AS username,
             {na_null('physics')} AS physics, {na_null('additional_subject')} AS additional_subject,
             {na_null('exercise')} AS exercise, {na_null('wake_up')} AS wake_up,
             {na_null('screen_control')} AS screen_control, {na_null('notes')} AS notes
      FROM form_responses)
"""


def response_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows of the export, in export order (a top-n by row_no)."""
    return form_responses(spark, data_dir).orderBy("row_no").limit(n)


RESPONSE_PREVIEW_SQL = "SELECT * FROM form_responses ORDER BY row_no LIMIT 5"

# ---------------------------------------------------------------- scoring


def decode_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five answers decoded the summary way (exact, case-insensitive)."""
    return scoring.decode_answers(form_responses(spark, data_dir), "exact")


DECODE_EXACT_SQL = f"""
SELECT row_no, {exact('physics')} AS physics, {exact('additional_subject')} AS additional_subject,
       {exact('exercise')} AS exercise, {exact('wake_up')} AS wake_up,
       {exact('screen_control')} AS screen_control
FROM form_responses
"""


def decode_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five answers decoded the league way (trimmed, case-insensitive)."""
    return scoring.decode_answers(form_responses(spark, data_dir), "trimmed")


DECODE_TRIMMED_SQL = f"""
SELECT row_no, {trimmed('physics')} AS physics, {trimmed('additional_subject')} AS additional_subject,
       {trimmed('exercise')} AS exercise, {trimmed('wake_up')} AS wake_up,
       {trimmed('screen_control')} AS screen_control
FROM form_responses
"""


def score_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted daily score (0 to 9) per form row."""
    return scoring.score_rows(form_responses(spark, data_dir), weighted=True)


SCORE_WEIGHTED_SQL = f"SELECT row_no, daily_score FROM ({WEIGHTED_ROWS})"


def score_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted daily score (0 to 5) per form row."""
    return scoring.score_rows(form_responses(spark, data_dir), weighted=False)


SCORE_UNWEIGHTED_SQL = f"SELECT row_no, daily_score FROM ({LEAGUE_ROWS})"


def daily_score_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every form row with timestamp, username and weighted score."""
    return scoring.daily_score_listing(form_responses(spark, data_dir))


DAILY_SCORE_LISTING_SQL = f"SELECT row_no, ts, username, daily_score FROM ({WEIGHTED_ROWS})"

# ---------------------------------------------------------------- streaks


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scored_form(form_responses(spark, data_dir), weighted=True)


def streak_qualifying_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (form row, streak group) the row qualifies for."""
    return streaks.qualifying_rows(_scored(spark, data_dir))


STREAK_QUALIFYING_ROWS_SQL = f"SELECT row_no, username, streak_group, ts, day FROM ({QUALIFYING})"


def day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the previous qualifying row of the same user and group."""
    return streaks.day_gaps(streaks.qualifying_rows(_scored(spark, data_dir)))


DAY_GAPS_SQL = f"SELECT row_no, streak_group, username, day, gap FROM ({GAPS})"


def run_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run number of each qualifying row."""
    return streaks.run_numbers(streaks.qualifying_rows(_scored(spark, data_dir)))


RUN_NUMBERS_SQL = f"SELECT row_no, streak_group, username, run_no FROM ({RUNS})"


def run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and day range of every run."""
    return streaks.run_lengths(streaks.qualifying_rows(_scored(spark, data_dir)))


RUN_LENGTHS_SQL = RUN_LENGTHS


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest streak per user and group, long form."""
    return streaks.latest_run(_scored(spark, data_dir))


LATEST_RUN_SQL = f"SELECT username, streak_group, CAST(streak AS BIGINT) AS streak FROM ({LATEST})"


def academic_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest academic streak per user."""
    return streaks.streak_of(_scored(spark, data_dir), "academic")


def physical_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest physical streak per user."""
    return streaks.streak_of(_scored(spark, data_dir), "physical")


def mental_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest mental streak per user."""
    return streaks.streak_of(_scored(spark, data_dir), "mental")


def _one_group_sql(group: str) -> str:
    return (
        f"SELECT username, CAST(streak AS BIGINT) AS streak FROM ({LATEST}) "
        f"WHERE streak_group = '{group}'"
    )


ACADEMIC_STREAK_SQL = _one_group_sql("academic")
PHYSICAL_STREAK_SQL = _one_group_sql("physical")
MENTAL_STREAK_SQL = _one_group_sql("mental")

# ---------------------------------------------------------------- summary


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sum, mean and count of the weighted score."""
    return summary.user_totals(form_responses(spark, data_dir))


USER_TOTALS_SQL = f"""
SELECT username, CAST(SUM(daily_score) AS BIGINT) AS total_score,
       SUM(daily_score) / COUNT(*) AS average_score, COUNT(*) AS days_logged
FROM ({WEIGHTED_ROWS}) WHERE username IS NOT NULL GROUP BY username
"""


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time summary per user: totals, rounded average, latest streaks."""
    return summary.user_summary(form_responses(spark, data_dir))


USER_SUMMARY_SQL = f"SELECT * FROM ({SUMMARY}) ORDER BY average_score DESC, username"


def summary_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's position in the summary order."""
    return summary.summary_positions(summary.user_summary(form_responses(spark, data_dir), False))


SUMMARY_POSITIONS_SQL = f"""
SELECT username, average_score,
       CAST(row_number() OVER (ORDER BY average_score DESC, username) AS INTEGER) AS position
FROM ({SUMMARY})
"""


def average_score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: average score per user in summary order."""
    return summary.average_score_series(
        summary.user_summary(form_responses(spark, data_dir), False)
    )


AVERAGE_SCORE_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY average_score DESC, username) AS BIGINT) AS position,
       username, average_score
FROM ({SUMMARY})
"""


def streak_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: the three streaks per user in long form."""
    return streaks.streak_series(summary.user_summary(form_responses(spark, data_dir), False))


STREAK_SERIES_SQL = f"""
SELECT username, 'Academic' AS category, academic_streak AS streak_length FROM ({SUMMARY})
UNION ALL SELECT username, 'Physical', physical_streak FROM ({SUMMARY})
UNION ALL SELECT username, 'Mental', mental_streak FROM ({SUMMARY})
"""

# ---------------------------------------------------------------- leagues
# The reference SQL below fixes as_of at the default, 2024-03-13 12:00:00:
# anchored week 2024-03-11 12:00:00 .. 2024-03-17 12:00:00, calendar week
# 2024-03-11 00:00:00 .. 2024-03-18 00:00:00.

_ANCHORED = (
    "ts >= TIMESTAMP '2024-03-11 12:00:00' AND ts <= TIMESTAMP '2024-03-17 12:00:00'"
)
_CALENDAR = "ts >= TIMESTAMP '2024-03-11 00:00:00' AND ts < TIMESTAMP '2024-03-18 00:00:00'"


def week_filter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows inside the anchored week around ``as_of``."""
    return league.week_filter(form_responses(spark, data_dir), as_of)


WEEK_FILTER_SQL = f"SELECT row_no, ts FROM ({LEAGUE_ROWS}) WHERE {_ANCHORED}"


def empty_week_check(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether the anchored week around ``as_of`` has any rows."""
    return league.empty_week_check(form_responses(spark, data_dir), as_of)


EMPTY_WEEK_CHECK_SQL = f"""
SELECT TIMESTAMP '2024-03-11 12:00:00' AS week_start, TIMESTAMP '2024-03-17 12:00:00' AS week_end,
       COUNT(*) AS rows, COUNT(*) > 0 AS has_data
FROM ({LEAGUE_ROWS}) WHERE {_ANCHORED}
"""


def _league_sql(window: str, rounded: bool) -> str:
    avg = round2("SUM(daily_score) / COUNT(*)") if rounded else "SUM(daily_score) / COUNT(*)"
    order = (
        " ORDER BY SUM(daily_score) / COUNT(*) DESC, SUM(daily_score) DESC, username"
        if rounded
        else ""
    )
    return (
        f"SELECT username, CAST(SUM(daily_score) AS BIGINT) AS total_score, COUNT(*) AS days_logged, "
        f"{avg} AS average_score FROM ({LEAGUE_ROWS}) "
        f"WHERE {window} AND username IS NOT NULL GROUP BY username{order}"
    )


def weekly_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unrounded per-user totals of the anchored week."""
    return league.weekly_totals(form_responses(spark, data_dir), as_of)


WEEKLY_TOTALS_SQL = _league_sql(_ANCHORED, rounded=False)


def weekly_league(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """League table of the anchored week around ``as_of``."""
    return league.weekly_league(form_responses(spark, data_dir), as_of)


WEEKLY_LEAGUE_SQL = _league_sql(_ANCHORED, rounded=True)


def weekly_league_calendar(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """League table of the calendar week holding ``as_of``."""
    return league.weekly_league_calendar(form_responses(spark, data_dir), as_of)


WEEKLY_LEAGUE_CALENDAR_SQL = _league_sql(_CALENDAR, rounded=True)


def league_positions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Positions in the anchored weekly league."""
    return league.league_positions(form_responses(spark, data_dir), as_of)


LEAGUE_POSITIONS_SQL = f"""
SELECT username, total_score, {round2('average_score')} AS average_score,
       CAST(row_number() OVER (ORDER BY average_score DESC, total_score DESC, username) AS INTEGER)
         AS position
FROM ({_league_sql(_ANCHORED, rounded=False)})
"""


def league_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-week leagues for every week that has rows."""
    return league.league_history(form_responses(spark, data_dir))


LEAGUE_HISTORY_SQL = f"""
SELECT {week_start_sql('ts')} AS week_start, username, CAST(SUM(daily_score) AS BIGINT) AS total_score,
       COUNT(*) AS days_logged, {round2('SUM(daily_score) / COUNT(*)')} AS average_score
FROM ({LEAGUE_ROWS}) WHERE ts IS NOT NULL AND username IS NOT NULL
GROUP BY 1, 2
"""


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline report: the all-time user summary."""
    return user_summary(spark, data_dir)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "annotations")]
