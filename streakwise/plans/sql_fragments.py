"""SQL building blocks (DuckDB dialect) shared by the reference SQL constants."""

from __future__ import annotations

from streakwise.functions.text import NA_TOKENS

NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

# Unicode white space, as in streakwise.functions.text, in RE2 syntax.
WS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def na_null(col: str) -> str:
    return f"CASE WHEN {col} IN ({NA_LIST}) THEN NULL ELSE {col} END"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def ts_lenient(col: str = "form_timestamp") -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def exact(col: str) -> str:
    return f"CASE WHEN lower({col}) IN ('yes', 'done') THEN 1 ELSE 0 END"


def trimmed(col: str) -> str:
    return f"CASE WHEN lower({strip(col)}) IN ('yes', 'done') THEN 1 ELSE 0 END"


def yn(col: str) -> str:
    return f"CASE WHEN lower({col}) = 'y' THEN 1 ELSE 0 END"


def round2(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


HABITS = ("physics", "additional_subject", "exercise", "wake_up", "screen_control")

# Weighted-scored form rows: row_no, ts, username (NA null), flags, score.
WEIGHTED_ROWS = f"""
SELECT row_no, ts, username, physics, additional_subject, exercise, wake_up, screen_control,
       CAST(2 * physics + 2 * additional_subject + exercise + 2 * wake_up + 2 * screen_control AS INTEGER)
         AS daily_score
FROM (
  SELECT row_no, {ts_lenient()} AS ts, {na_null('username')} AS username,
         {exact('physics')} AS physics, {exact('additional_subject')} AS additional_subject,
         {exact('exercise')} AS exercise, {exact('wake_up')} AS wake_up,
         {exact('screen_control')} AS screen_control
  FROM form_responses)
"""

# League-scored form rows: trimmed decoding, weights 1.
LEAGUE_ROWS = f"""
SELECT row_no, ts, username,
       CAST(physics + additional_subject + exercise + wake_up + screen_control AS INTEGER) AS daily_score
FROM (
  SELECT row_no, {ts_lenient()} AS ts, {na_null('username')} AS username,
         {trimmed('physics')} AS physics, {trimmed('additional_subject')} AS additional_subject,
         {trimmed('exercise')} AS exercise, {trimmed('wake_up')} AS wake_up,
         {trimmed('screen_control')} AS screen_control
  FROM form_responses)
"""

# Qualifying rows per streak group, literal gaps-and-islands numbering.
QUALIFYING = f"""
SELECT row_no, username, streak_group, ts, CAST(ts AS DATE) AS day FROM (
  SELECT row_no, username, 'academic' AS streak_group, ts FROM ({WEIGHTED_ROWS})
    WHERE username IS NOT NULL AND ts IS NOT NULL AND physics = 1 AND additional_subject = 1
  UNION ALL
  SELECT row_no, username, 'physical', ts FROM ({WEIGHTED_ROWS})
    WHERE username IS NOT NULL AND ts IS NOT NULL AND exercise = 1
  UNION ALL
  SELECT row_no, username, 'mental', ts FROM ({WEIGHTED_ROWS})
    WHERE username IS NOT NULL AND ts IS NOT NULL AND wake_up = 1 AND screen_control = 1)
"""

GAPS = f"""
SELECT *, CAST(COALESCE(day - lag(day) OVER (PARTITION BY username, streak_group ORDER BY ts, row_no), 0)
          AS INTEGER) AS gap
FROM ({QUALIFYING})
"""

RUNS = f"""
SELECT *, CAST(SUM(CASE WHEN gap <> 1 THEN 1 ELSE 0 END) OVER (
            PARTITION BY username, streak_group ORDER BY ts, row_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_no
FROM ({GAPS})
"""

RUN_LENGTHS = f"""
SELECT username, streak_group, run_no, COUNT(*) AS run_length, MIN(day) AS first_day, MAX(day) AS last_day
FROM ({RUNS}) GROUP BY username, streak_group, run_no
"""

# Every (user, group) with its latest run length, 0 without qualifying rows.
LATEST = f"""
SELECT u.username, g.streak_group, COALESCE(r.run_length, 0) AS streak
FROM (SELECT DISTINCT username FROM ({WEIGHTED_ROWS}) WHERE username IS NOT NULL) u
CROSS JOIN (VALUES ('academic'), ('physical'), ('mental')) g(streak_group)
LEFT JOIN (
  SELECT username, streak_group, run_length FROM (
    SELECT *, row_number() OVER (PARTITION BY username, streak_group ORDER BY run_no DESC) AS rk
    FROM ({RUN_LENGTHS})) WHERE rk = 1) r
  ON r.username = u.username AND r.streak_group = g.streak_group
"""

SUMMARY = f"""
SELECT t.username, t.total_score, {round2('t.total_score / t.days_logged')} AS average_score,
       t.days_logged,
       CAST(a.streak AS BIGINT) AS academic_streak, CAST(p.streak AS BIGINT) AS physical_streak,
       CAST(m.streak AS BIGINT) AS mental_streak
FROM (SELECT username, CAST(SUM(daily_score) AS BIGINT) AS total_score, COUNT(*) AS days_logged
      FROM ({WEIGHTED_ROWS}) WHERE username IS NOT NULL GROUP BY username) t
JOIN ({LATEST}) a ON a.username = t.username AND a.streak_group = 'academic'
JOIN ({LATEST}) p ON p.username = t.username AND p.streak_group = 'physical'
JOIN ({LATEST}) m ON m.username = t.username AND m.streak_group = 'mental'
"""


def week_start_sql(ts: str) -> str:
    return f"CAST(date_trunc('week', {ts}) AS DATE)"

# Journal records parsed line by line: path, username, record_no, dialect,
# date_text, the five values and date_line (the stripped first line).
SEP = "-" * 20
JOURNAL_LINES = f"""
SELECT path, i AS line_no,
       regexp_replace(string_split(content, chr(10))[i], '\\r$', '') AS line
FROM journal_files, generate_series(1, len(string_split(content, chr(10)))) AS t(i)
"""
JOURNAL_MARKED = f"""
SELECT *, SUM(CASE WHEN starts_with(line, 'Date:') THEN 1 ELSE 0 END)
            OVER (PARTITION BY path ORDER BY line_no) AS rec
FROM ({JOURNAL_LINES})
"""
JOURNAL_BODY = f"""
SELECT path, rec, line_no, line,
       CASE WHEN position(': ' IN line) > 0 THEN substr(line, 1, position(': ' IN line) - 1) END AS label,
       CASE WHEN position(': ' IN line) > 0 THEN substr(line, position(': ' IN line) + 2) END AS value
FROM (
  SELECT *, COALESCE(SUM(CASE WHEN {strip('line')} = '{SEP}' THEN 1 ELSE 0 END) OVER (
              PARTITION BY path, rec ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS seps_before
  FROM ({JOURNAL_MARKED}) WHERE rec > 0)
WHERE seps_before = 0 AND {strip('line')} <> '{SEP}' AND {strip('line')} <> ''
"""
JOURNAL_RECORDS = f"""
SELECT path, regexp_replace(regexp_replace(path, '^data/', ''), '\\.txt$', '') AS username,
       CAST(rec AS BIGINT) AS record_no,
       CASE WHEN bool_or(label = 'Wake on time') THEN 'checkin' ELSE 'export' END AS dialect,
       {strip("arg_min(CASE WHEN label = 'Date' THEN value END, line_no)")} AS date_text,
       {strip("arg_min(value, line_no) FILTER (WHERE label = 'Physics')")} AS physics,
       {strip("arg_min(value, line_no) FILTER (WHERE label = 'Additional Subject')")} AS additional_subject,
       {strip("arg_min(value, line_no) FILTER (WHERE label = 'Exercise')")} AS exercise,
       {strip("arg_min(value, line_no) FILTER (WHERE label IN ('Wake Up On Time', 'Wake on time'))")} AS wake_up,
       {strip("arg_min(value, line_no) FILTER (WHERE label IN ('Screen Control', 'Screen control'))")}
         AS screen_control,
       {strip('arg_min(line, line_no)')} AS date_line
FROM ({JOURNAL_BODY})
GROUP BY path, rec
"""

# Check-ins: distinct entries, and the latest entry per (username, log_date).
CHECKIN_DISTINCT = "SELECT DISTINCT * FROM checkin_entries"
CHECKIN_LATEST = f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY username, log_date ORDER BY seq DESC) AS rk,
         COUNT(*) OVER (PARTITION BY username, log_date) AS entries
  FROM ({CHECKIN_DISTINCT}))
WHERE rk = 1
"""


def checkin_records(src: str) -> str:
    """Check-in entries of ``src`` as parsed records with their seq."""
    return f"""
SELECT 'data/' || username || '.txt' AS path, seq, 'checkin' AS dialect,
       strftime(log_date, '%Y-%m-%d') AS date_text,
       CAST({yn('physics')} AS VARCHAR) AS physics,
       CAST({yn('additional_subject')} AS VARCHAR) AS additional_subject,
       CAST({yn('exercise')} AS VARCHAR) AS exercise, CAST({yn('wake_up')} AS VARCHAR) AS wake_up,
       CAST({yn('screen_control')} AS VARCHAR) AS screen_control
FROM ({src})
"""


RECORD_COLS = "path, record_no, dialect, date_text, physics, additional_subject, exercise, wake_up, screen_control"


def append_numbered(existing: str, new: str, order: str) -> str:
    """``existing`` records followed per path by ``new`` ones in ``order``."""
    return f"""
SELECT {RECORD_COLS} FROM ({existing})
UNION ALL
SELECT n.path, CAST(COALESCE(s.size, 0) + row_number() OVER (PARTITION BY n.path ORDER BY n.{order}) AS BIGINT),
       n.dialect, n.date_text, n.physics, n.additional_subject, n.exercise, n.wake_up, n.screen_control
FROM ({new}) n LEFT JOIN (SELECT path, MAX(record_no) AS size FROM ({existing}) GROUP BY path) s
  ON s.path = n.path
"""


def upsert(records: str) -> str:
    """Apply the latest check-ins to parsed ``records`` (with date_line)."""
    new = checkin_records(CHECKIN_LATEST)
    kept = f"""
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY record_no) AS BIGINT) AS record_no,
       dialect, date_text, physics, additional_subject, exercise, wake_up, screen_control
FROM ({records}) r
WHERE NOT EXISTS (SELECT 1 FROM ({new}) n WHERE n.path = r.path AND 'Date: ' || n.date_text = r.date_line)
"""
    return append_numbered(kept, new, "seq")


# Form rows as export records: lower-cased username, 'nan' for NA text.
EXPORT_ROWS = f"""
SELECT row_no, lower(username) AS username, stamp, a, b, c, d, e FROM (
  SELECT row_no, {na_null('username')} AS username,
         COALESCE({na_null('form_timestamp')}, 'nan') AS stamp,
         COALESCE({na_null('physics')}, 'nan') AS a, COALESCE({na_null('additional_subject')}, 'nan') AS b,
         COALESCE({na_null('exercise')}, 'nan') AS c, COALESCE({na_null('wake_up')}, 'nan') AS d,
         COALESCE({na_null('screen_control')}, 'nan') AS e
  FROM form_responses)
WHERE username IS NOT NULL
"""
EXPORT_AS_RECORDS = f"""
SELECT 'data/' || username || '.txt' AS path, row_no, 'export' AS dialect, {strip('stamp')} AS date_text,
       {strip('a')} AS physics, {strip('b')} AS additional_subject, {strip('c')} AS exercise,
       {strip('d')} AS wake_up, {strip('e')} AS screen_control, {strip("'Date: ' || stamp")} AS date_line
FROM ({EXPORT_ROWS})
"""
MERGED = f"""
SELECT {RECORD_COLS}, date_line FROM ({JOURNAL_RECORDS})
UNION ALL
SELECT n.path, CAST(COALESCE(s.size, 0) + row_number() OVER (PARTITION BY n.path ORDER BY n.row_no) AS BIGINT),
       n.dialect, n.date_text, n.physics, n.additional_subject, n.exercise, n.wake_up, n.screen_control,
       n.date_line
FROM ({EXPORT_AS_RECORDS}) n
LEFT JOIN (SELECT path, MAX(record_no) AS size FROM ({JOURNAL_RECORDS}) GROUP BY path) s ON s.path = n.path
"""
