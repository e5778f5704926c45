"""Jobs over the per-user text journals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakwise.operators import journals as jr
from streakwise.plans.sql_fragments import (
    CHECKIN_DISTINCT,
    EXPORT_ROWS,
    JOURNAL_RECORDS,
    MERGED,
    RECORD_COLS,
    SEP,
    append_numbered,
    checkin_records,
    upsert,
)
from streakwise.sources.tables import checkin_entries, form_responses, journal_files


def journal_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every journal, both dialects."""
    return jr.journal_scan(journal_files(spark, data_dir))


JOURNAL_SCAN_SQL = f"""
SELECT path, username, record_no, dialect, date_text, physics, additional_subject, exercise, wake_up,
       screen_control
FROM ({JOURNAL_RECORDS})
"""


def already_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each check-in user's journal already mentions the check-in day."""
    return jr.already_logged(journal_files(spark, data_dir), checkin_entries(spark, data_dir))


ALREADY_LOGGED_SQL = """
SELECT k.username, k.log_date,
       EXISTS (SELECT 1 FROM journal_files j
               WHERE j.path = 'data/' || k.username || '.txt'
                 AND contains(j.content, 'Date: ' || strftime(k.log_date, '%Y-%m-%d'))) AS logged
FROM (SELECT DISTINCT username, log_date FROM checkin_entries) k
"""


def remove_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal records left after removing the check-in days."""
    return jr.remove_day(journal_files(spark, data_dir), checkin_entries(spark, data_dir))


REMOVE_DAY_SQL = f"""
SELECT path, record_no, dialect, date_text FROM ({JOURNAL_RECORDS}) r
WHERE NOT EXISTS (SELECT 1 FROM checkin_entries c
                  WHERE 'data/' || c.username || '.txt' = r.path
                    AND strftime(c.log_date, '%Y-%m-%d') = r.date_text)
"""


def journal_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journals with every distinct check-in appended, nothing replaced."""
    return jr.journal_append(journal_files(spark, data_dir), checkin_entries(spark, data_dir))


JOURNAL_APPEND_SQL = append_numbered(JOURNAL_RECORDS, checkin_records(CHECKIN_DISTINCT), "seq")


def checkin_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journals after the check-in batch: replace the day's record, then append."""
    return jr.checkin_upsert(journal_files(spark, data_dir), checkin_entries(spark, data_dir))


CHECKIN_UPSERT_SQL = upsert(JOURNAL_RECORDS)


def journal_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named form row as an export record of its lower-cased username."""
    return jr.journal_export(form_responses(spark, data_dir))


JOURNAL_EXPORT_SQL = f"""
SELECT row_no, username,
       'Date: ' || stamp || chr(10) || 'Physics: ' || a || chr(10) || 'Additional Subject: ' || b || chr(10)
       || 'Exercise: ' || c || chr(10) || 'Wake Up On Time: ' || d || chr(10) || 'Screen Control: ' || e
       || chr(10) || '{SEP}' || chr(10) AS record
FROM ({EXPORT_ROWS})
"""


def journal_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing journals with the whole form export appended."""
    return jr.journal_export_merge(journal_files(spark, data_dir), form_responses(spark, data_dir))


JOURNAL_EXPORT_MERGE_SQL = f"SELECT {RECORD_COLS} FROM ({MERGED})"


def journal_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journals brought up to date from the form export and the check-ins."""
    return jr.journal_rebuild(
        journal_files(spark, data_dir),
        form_responses(spark, data_dir),
        checkin_entries(spark, data_dir),
    )


JOURNAL_REBUILD_SQL = upsert(MERGED)


def journal_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of equal records inside one journal."""
    return jr.journal_duplicate_records(journal_files(spark, data_dir))


JOURNAL_DUPLICATE_RECORDS_SQL = f"""
SELECT path, MIN(record_no) AS first_record_no, COUNT(*) AS copies, dialect, date_text
FROM ({JOURNAL_RECORDS})
GROUP BY path, dialect, date_text, physics, additional_subject, exercise, wake_up, screen_control
HAVING COUNT(*) >= 2
"""


def journal_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journals without repeated records, renumbered in file order."""
    return jr.journal_compaction(journal_files(spark, data_dir))


JOURNAL_COMPACTION_SQL = f"""
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY record_no) AS BIGINT) AS record_no,
       dialect, date_text, physics, additional_subject, exercise, wake_up, screen_control
FROM (SELECT *, row_number() OVER (
        PARTITION BY path, dialect, date_text, physics, additional_subject, exercise, wake_up, screen_control
        ORDER BY record_no) AS copy_no
      FROM ({JOURNAL_RECORDS}))
WHERE copy_no = 1
"""


def journal_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days held in both dialects by one journal."""
    return jr.journal_day_conflicts(journal_files(spark, data_dir))


JOURNAL_DAY_CONFLICTS_SQL = f"""
SELECT path, day, COUNT(*) FILTER (WHERE dialect = 'export') AS export_records,
       COUNT(*) FILTER (WHERE dialect = 'checkin') AS checkin_records
FROM (SELECT path, dialect,
             CASE WHEN regexp_full_match(substr(date_text, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  THEN try_cast(substr(date_text, 1, 10) AS DATE) END AS day
      FROM ({JOURNAL_RECORDS}))
WHERE day IS NOT NULL
GROUP BY path, day
HAVING COUNT(*) FILTER (WHERE dialect = 'export') > 0 AND COUNT(*) FILTER (WHERE dialect = 'checkin') > 0
"""


def journal_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user summary computed from the journals, both dialects together."""
    return jr.journal_user_summary(journal_files(spark, data_dir))
