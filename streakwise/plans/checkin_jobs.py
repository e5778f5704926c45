"""Jobs over the daily check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakwise.operators import checkins as ck
from streakwise.plans.sql_fragments import CHECKIN_DISTINCT, CHECKIN_LATEST, SEP, yn
from streakwise.sources.tables import checkin_entries


def checkin_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct check-in entries with decoded 0/1 answers."""
    return ck.checkin_intake(checkin_entries(spark, data_dir))


CHECKIN_INTAKE_SQL = f"""
SELECT seq, username, log_date, {yn('physics')} AS physics, {yn('additional_subject')} AS additional_subject,
       {yn('exercise')} AS exercise, {yn('wake_up')} AS wake_up, {yn('screen_control')} AS screen_control
FROM ({CHECKIN_DISTINCT})
"""


def decode_yn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in answers decoded: only y or Y is 1."""
    return ck.decode_yn_answers(checkin_entries(spark, data_dir))


DECODE_YN_SQL = f"""
SELECT seq, {yn('physics')} AS physics, {yn('additional_subject')} AS additional_subject,
       {yn('exercise')} AS exercise, {yn('wake_up')} AS wake_up, {yn('screen_control')} AS screen_control
FROM ({CHECKIN_DISTINCT})
"""


def checkin_batch_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest entry per user and day, with the number of entries."""
    return ck.checkin_batch_latest(checkin_entries(spark, data_dir))


CHECKIN_BATCH_LATEST_SQL = f"""
SELECT username, log_date, seq, batch_id, entered_at, physics, additional_subject, exercise, wake_up,
       screen_control, entries
FROM ({CHECKIN_LATEST})
"""


def checkin_record_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest entry per user and day as check-in record text."""
    return ck.checkin_record_format(checkin_entries(spark, data_dir))


CHECKIN_RECORD_FORMAT_SQL = f"""
SELECT seq, 'data/' || username || '.txt' AS path, log_date,
       'Date: ' || strftime(log_date, '%Y-%m-%d') || chr(10)
       || 'Physics: ' || {yn('physics')} || chr(10)
       || 'Additional Subject: ' || {yn('additional_subject')} || chr(10)
       || 'Exercise: ' || {yn('exercise')} || chr(10)
       || 'Wake on time: ' || {yn('wake_up')} || chr(10)
       || 'Screen control: ' || {yn('screen_control')} || chr(10)
       || '{SEP}' || chr(10) AS record
FROM ({CHECKIN_LATEST})
"""
