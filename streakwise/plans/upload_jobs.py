"""Jobs over the uploaded CSV exports: validation, headers, loading, summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakwise.habits import LONG_SUBJECT_NAME, REQUIRED_UPLOAD_COLUMNS, UPLOAD_HABIT_COLUMNS
from streakwise.operators import uploads as up
from streakwise.plans.sql_fragments import WS, exact, na_null, round2, ts_lenient
from streakwise.sources.tables import form_uploads


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or rejected, with reason, per uploaded file."""
    return up.validation(up.parse_uploads(form_uploads(spark, data_dir)))


def header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header field of each readable upload, normalised, with collisions."""
    return up.header_names(up.parse_uploads(form_uploads(spark, data_dir)))


def header_normalization_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header field normalised the light way (punctuation kept)."""
    return up.header_names(up.parse_uploads(form_uploads(spark, data_dir)), light=True)


def missing_habit_columns(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Habit headers absent per readable upload; strict mode fails naming them."""
    return up.missing_habit_columns(up.parse_uploads(form_uploads(spark, data_dir)), strict=strict)


def subject_column_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised header names per upload with the subject column shortened."""
    return up.renamed_columns(up.parse_uploads(form_uploads(spark, data_dir)))


def form_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions loaded from the accepted uploads' well-formed records."""
    return up.ingest(form_uploads(spark, data_dir)).loaded


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of accepted uploads set aside for a wrong field count."""
    return up.ingest(form_uploads(spark, data_dir)).quarantine


def upload_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time user summary over every accepted upload together."""
    return up.upload_user_summary(up.ingest(form_uploads(spark, data_dir)).loaded)


def _sql_list(names: tuple[str, ...]) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


# One CSV field and one record in RE2 syntax (leftmost-first, no
# backtracking blow-up, so plain greedy quantifiers).
_FIELD = r'(?:"(?:[^"]|"")*(?:"[^,\r\n]*|\z)|[^,\r\n]*)'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*)(?:\r\n|\n|\r|\z)"


def _normalised(col: str) -> str:
    stripped = f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"
    return f"regexp_replace(replace(lower({stripped}), ' ', '_'), '[()/]', '', 'g')"


def _light(col: str) -> str:
    stripped = f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"
    return f"replace(lower({stripped}), ' ', '_')"


# Fields of one record: a comma is put in front so every field match starts
# with one; a quoted field keeps its quoted text (doubled quotes made
# single) followed by whatever comes after the closing quote.
def _fields(rec: str) -> str:
    inner = "regexp_extract(x, '^\"((?:[^\"]|\"\")*)', 1)"
    value = f"replace({inner}, '\"\"', '\"') || substr(x, length({inner}) + 3)"
    raw = f"regexp_extract_all(',' || {rec}, ',({_FIELD})', 1)"
    return f"list_transform({raw}, lambda x: CASE WHEN starts_with(x, '\"') THEN {value} ELSE x END)"


PARSED_UPLOADS = f"""
SELECT file_id, file_name, state, records, raw_names,
       list_transform(raw_names, lambda n: {_normalised('n')}) AS names
FROM (
  SELECT *, CASE WHEN state IS NULL THEN {_fields('records[1]')} END AS raw_names
  FROM (
    SELECT file_id, file_name, state,
           CASE WHEN state IS NULL
                THEN list_filter(regexp_extract_all(body, '{_RECORD}', 1), lambda r: r <> '') END AS records
    FROM (
      SELECT file_id, file_name, body,
             CASE WHEN content IS NULL THEN 'unreadable'
                  WHEN regexp_full_match(body, '{WS}*') THEN 'empty' END AS state
      FROM (SELECT *, regexp_replace(content, '^\\x{{feff}}', '') AS body FROM form_uploads)
    )
  )
)
"""

_MISSING = f"list_filter({_sql_list(REQUIRED_UPLOAD_COLUMNS)}, lambda m: NOT list_contains(names, m))"

UPLOAD_VALIDATION_SQL = f"""
SELECT file_id, file_name,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       reason, missing, data_lines
FROM (
  SELECT file_id, file_name,
         CASE WHEN state IS NOT NULL THEN state
              WHEN len({_MISSING}) > 0 THEN 'missing columns' END AS reason,
         CASE WHEN state IS NULL THEN {_MISSING} END AS missing,
         CAST(len(records) - 1 AS BIGINT) AS data_lines
  FROM ({PARSED_UPLOADS})
)
"""

_HEADER_FIELDS = f"""
SELECT file_id, names, CAST(generate_subscripts(raw_names, 1) AS INTEGER) AS position,
       unnest(raw_names) AS raw_name
FROM ({PARSED_UPLOADS}) WHERE state IS NULL
"""

HEADER_NORMALIZATION_SQL = f"""
SELECT file_id, position, raw_name, name,
       len(list_filter(names, lambda n: n = name)) > 1 AS collides
FROM (SELECT *, {_normalised('raw_name')} AS name FROM ({_HEADER_FIELDS}))
"""

HEADER_NORMALIZATION_LIGHT_SQL = f"""
SELECT file_id, position, raw_name, {_light('raw_name')} AS name FROM ({_HEADER_FIELDS})
"""

MISSING_HABIT_COLUMNS_SQL = f"""
SELECT file_id, CAST(h.habit_no AS INTEGER) AS habit_no, h.habit
FROM ({PARSED_UPLOADS}) p,
     (SELECT * FROM (VALUES {", ".join(f"({i}, '{h}')" for i, h in enumerate(UPLOAD_HABIT_COLUMNS, 1))})
      t(habit_no, habit)) h
WHERE p.state IS NULL AND NOT list_contains(p.names, h.habit)
"""

SUBJECT_COLUMN_RENAME_SQL = f"""
SELECT file_id,
       list_transform(names, lambda n: CASE WHEN n = '{LONG_SUBJECT_NAME}' THEN 'additional_subject' ELSE n END)
         AS columns
FROM ({PARSED_UPLOADS}) WHERE state IS NULL
"""

_ACCEPTED_RECORDS = f"""
SELECT file_id, names, CAST(i - 1 AS INTEGER) AS record_no, rec, {_fields('rec')} AS fields
FROM (
  SELECT file_id, names, generate_subscripts(records, 1) AS i, unnest(records) AS rec
  FROM ({PARSED_UPLOADS}) WHERE state IS NULL AND len({_MISSING}) = 0
) WHERE i >= 2
"""


def _field(name: str) -> str:
    return na_null(f"fields[list_position(names, '{name}')]")


LOADED_UPLOADS = f"""
SELECT file_id, record_no,
       {ts_lenient(_field('timestamp'))} AS ts,
       {_field('username')} AS username,
       {_field('physics')} AS physics,
       {_field(LONG_SUBJECT_NAME)} AS additional_subject,
       {_field('exercise')} AS exercise,
       {_field('wake_up')} AS wake_up,
       {_field('screen_control')} AS screen_control
FROM ({_ACCEPTED_RECORDS}) WHERE len(fields) = len(names)
"""

FORM_UPLOAD_INGEST_SQL = LOADED_UPLOADS

UPLOAD_QUARANTINE_SQL = f"""
SELECT file_id, record_no, CAST(len(fields) AS INTEGER) AS field_count,
       CAST(len(names) AS INTEGER) AS expected, rec AS record
FROM ({_ACCEPTED_RECORDS}) WHERE len(fields) <> len(names)
"""

# The summary over loaded uploads, with streaks by the plain walk over each
# user's qualifying rows in ts order: a row continues the run only when its
# day is exactly one day after the previous row's day.
_SCORED_UPLOADS = f"""
SELECT username, ts, p, a, e, w, s,
       2 * p + 2 * a + e + 2 * w + 2 * s AS daily_score
FROM (
  SELECT username, ts, {exact('physics')} AS p, {exact('additional_subject')} AS a,
         {exact('exercise')} AS e, {exact('wake_up')} AS w, {exact('screen_control')} AS s
  FROM ({LOADED_UPLOADS})
) WHERE username IS NOT NULL
"""


UPLOAD_USER_SUMMARY_SQL = f"""
WITH sc AS ({_SCORED_UPLOADS}),
runs AS (
  SELECT username, grp, CAST(ts AS DATE) AS d,
         sum(CASE WHEN prev IS NOT NULL AND date_diff('day', prev, CAST(ts AS DATE)) = 1
                  THEN 0 ELSE 1 END)
           OVER (PARTITION BY username, grp ORDER BY ts, k ROWS UNBOUNDED PRECEDING) AS run
  FROM (
    SELECT *, lag(CAST(ts AS DATE)) OVER (PARTITION BY username, grp ORDER BY ts, k) AS prev
    FROM (
      SELECT username, ts, k, 'academic' AS grp FROM (SELECT *, row_number() OVER () AS k FROM sc)
        WHERE ts IS NOT NULL AND p = 1 AND a = 1
      UNION ALL
      SELECT username, ts, k, 'physical' FROM (SELECT *, row_number() OVER () AS k FROM sc)
        WHERE ts IS NOT NULL AND e = 1
      UNION ALL
      SELECT username, ts, k, 'mental' FROM (SELECT *, row_number() OVER () AS k FROM sc)
        WHERE ts IS NOT NULL AND w = 1 AND s = 1
    )
  )
),
latest AS (
  SELECT username, grp, count(*) AS streak
  FROM runs r
  WHERE run = (SELECT max(run) FROM runs r2 WHERE r2.username = r.username AND r2.grp = r.grp)
  GROUP BY username, grp
)
SELECT t.username, t.total_score,
       {round2('t.total_score / t.days_logged')} AS average_score,
       t.days_logged,
       coalesce((SELECT streak FROM latest l WHERE l.username = t.username AND grp = 'academic'), 0)
         AS academic_streak,
       coalesce((SELECT streak FROM latest l WHERE l.username = t.username AND grp = 'physical'), 0)
         AS physical_streak,
       coalesce((SELECT streak FROM latest l WHERE l.username = t.username AND grp = 'mental'), 0)
         AS mental_streak
FROM (SELECT username, CAST(sum(daily_score) AS BIGINT) AS total_score,
             count(*) AS days_logged FROM sc GROUP BY username) t
"""
