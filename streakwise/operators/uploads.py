"""Uploaded CSV exports: validation, header normalisation and loading.

Each row of the uploads table is one whole CSV file.  Everything here is a
per-file, narrow step (parse, validate, explode to records), so the work
spreads over files without a shuffle; only the summary over loaded rows
aggregates.  A file is validated from its header before any of its records
is produced, and records come only from accepted files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakwise.functions.headers import normalise_header, normalise_header_light
from streakwise.functions.text import na_to_null, strip_unicode
from streakwise.functions.times import parse_ts_lenient
from streakwise.habits import (
    HABITS,
    LONG_SUBJECT_NAME,
    REQUIRED_UPLOAD_COLUMNS,
    UPLOAD_HABIT_COLUMNS,
)
from streakwise.operators.errors import MissingColumnsError
from streakwise.operators.scoring import habit_flags
from streakwise.functions.scores import weighted_score
from streakwise.operators.summary import summary_from_scored
from streakwise.sources.csv_text import csv_fields, csv_records, without_bom

UNREADABLE = "unreadable"
EMPTY = "empty"
MISSING_COLUMNS = "missing columns"

# Loaded column <- normalised header name.  The long second-subject header
# becomes the short habit name; the timestamp text becomes ts.
LOADED_FROM: dict[str, str] = {
    "ts": "timestamp",
    "username": "username",
    "physics": "physics",
    "additional_subject": LONG_SUBJECT_NAME,
    "exercise": "exercise",
    "wake_up": "wake_up",
    "screen_control": "screen_control",
}


def _names_lacking(names: Column, wanted: tuple[str, ...]) -> Column:
    return F.filter(F.array(*[F.lit(w) for w in wanted]), lambda w: ~F.array_contains(names, w))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload with its records and header.

    Columns: file_id, file_name, uploaded_at, state ('unreadable', 'empty' or
    null for a readable file), records (ARRAY<STRING>, header first), raw_names
    (header fields as written), names (normalised) and missing (required names
    absent from names, in the required order).  Null arrays for files that
    are unreadable or empty.
    """
    body = without_bom(F.col("content"))
    state = F.when(F.col("content").isNull(), F.lit(UNREADABLE)).when(
        strip_unicode(body) == F.lit(""), F.lit(EMPTY)
    )
    step = uploads.select(
        "file_id",
        "file_name",
        "uploaded_at",
        state.alias("state"),
        F.when(state.isNull(), csv_records(body)).alias("records"),
    )
    raw_names = csv_fields(F.try_element_at("records", F.lit(1)))
    step = step.withColumn("raw_names", raw_names)
    names = F.transform("raw_names", normalise_header)
    step = step.withColumn("names", names)
    missing = _names_lacking(F.col("names"), REQUIRED_UPLOAD_COLUMNS)
    return step.withColumn("missing", F.when(F.col("state").isNull(), missing))


def validation(parsed: DataFrame) -> DataFrame:
    """One row per upload: status accepted or rejected, reason, missing, data_lines.

    Checks run in order: unreadable (null content), empty (white space only
    once a byte-order mark is dropped), then missing columns.
    """
    reason = F.coalesce(
        F.col("state"), F.when(F.size("missing") > 0, F.lit(MISSING_COLUMNS))
    )
    return parsed.select(
        "file_id",
        "file_name",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        "missing",
        (F.array_size("records") - F.lit(1)).cast("long").alias("data_lines"),
    )


def rejections(parsed: DataFrame) -> DataFrame:
    """The rejection list: validation rows of rejected files."""
    return validation(parsed).where(F.col("status") == F.lit("rejected"))


def header_names(parsed: DataFrame, light: bool = False) -> DataFrame:
    """One row per header field of each readable upload.

    file_id, position (1..), raw_name, name, and for the full normalisation
    collides: another field of the same file has the same name.
    """
    normalise = normalise_header_light if light else normalise_header
    fields = parsed.where(F.col("state").isNull()).select(
        "file_id", "names", F.posexplode("raw_names").alias("pos", "raw_name")
    )
    out = fields.select(
        "file_id",
        (F.col("pos") + F.lit(1)).cast("int").alias("position"),
        "raw_name",
        normalise(F.col("raw_name")).alias("name"),
        "names",
    )
    if light:
        return out.drop("names")
    same = F.size(F.filter("names", lambda n: n == F.col("name")))
    return out.select("file_id", "position", "raw_name", "name", (same > F.lit(1)).alias("collides"))


def missing_habit_columns(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """One row per (file, habit) absent from a readable file's normalised header.

    habit_no numbers the five habit headers 1 to 5.  In strict mode the job
    fails, naming every absent habit header, when any file lacks one; the
    check collects at most five distinct names.
    """
    habits = F.array(
        *[
            F.struct(F.lit(i).alias("habit_no"), F.lit(h).alias("habit"))
            for i, h in enumerate(UPLOAD_HABIT_COLUMNS, start=1)
        ]
    )
    absent = F.filter(habits, lambda s: ~F.array_contains(F.col("names"), s["habit"]))
    missing = parsed.where(F.col("state").isNull()).select("file_id", F.inline(absent))
    if strict:
        names = [
            r["habit"]
            for r in missing.select("habit_no", "habit").distinct().orderBy("habit_no").collect()
        ]
        if names:
            raise MissingColumnsError(names, "uploaded files")
    return missing


def renamed_columns(parsed: DataFrame) -> DataFrame:
    """file_id and the normalised header names with the long subject name shortened."""
    rename = F.transform(
        "names",
        lambda n: F.when(n == F.lit(LONG_SUBJECT_NAME), F.lit("additional_subject")).otherwise(n),
    )
    return parsed.where(F.col("state").isNull()).select("file_id", rename.alias("columns"))


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Every data record of the accepted files with its fields.

    file_id, record_no (1.. after the header), record (raw text), fields,
    field_count, expected (header width) and the 1-based position in the
    header of each loaded column as ``at_<column>``.
    """
    accepted = parsed.where(F.col("state").isNull() & (F.size("missing") == F.lit(0)))
    at = {c: F.array_position("names", src).cast("int").alias(f"at_{c}") for c, src in LOADED_FROM.items()}
    records = accepted.select(
        "file_id",
        F.size("names").alias("expected"),
        *at.values(),
        F.posexplode("records").alias("pos", "record"),
    ).where(F.col("pos") >= F.lit(1))
    return records.select(
        "file_id",
        F.col("pos").cast("int").alias("record_no"),
        "record",
        csv_fields(F.col("record")).alias("fields"),
        "expected",
        *[f"at_{c}" for c in LOADED_FROM],
    ).withColumn("field_count", F.size("fields"))


def loaded_rows(records: DataFrame) -> DataFrame:
    """Records whose field count equals the header's, as submissions.

    NA text becomes null; ts is read as yyyy-MM-dd HH:mm:ss, else null.
    Columns: file_id, record_no, ts, username and the five habit answers.
    """
    good = records.where(F.col("field_count") == F.col("expected"))

    def field(c: str) -> Column:
        return na_to_null(F.try_element_at("fields", F.col(f"at_{c}")))

    return good.select(
        "file_id",
        "record_no",
        parse_ts_lenient(field("ts")).alias("ts"),
        field("username").alias("username"),
        *[field(h).alias(h) for h in HABITS],
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records of accepted files whose field count differs from the header's."""
    bad = records.where(F.col("field_count") != F.col("expected"))
    return bad.select("file_id", "record_no", "field_count", "expected", "record")


@dataclass
class UploadIngest:
    """The three outputs of loading uploads."""

    loaded: DataFrame
    quarantine: DataFrame
    rejections: DataFrame
    validation: DataFrame


def ingest(uploads: DataFrame) -> UploadIngest:
    """Validate every upload, then load the accepted files' well-formed records."""
    return ingest_parsed(parse_uploads(uploads))


def ingest_parsed(parsed: DataFrame) -> UploadIngest:
    """`ingest` on uploads already parsed by `parse_uploads`."""
    records = accepted_records(parsed)
    return UploadIngest(
        loaded=loaded_rows(records),
        quarantine=quarantined_records(records),
        rejections=rejections(parsed),
        validation=validation(parsed),
    )


def write_ingest(result: UploadIngest, out_dir: str, mode: str = "overwrite") -> None:
    """Write the rejection list, the quarantine and the loaded rows as Parquet tables.

    The rejection list is written first, so rejected files are reported
    before any accepted row lands.
    """
    base = out_dir.rstrip("/")
    result.rejections.write.mode(mode).parquet(f"{base}/rejections")
    result.quarantine.write.mode(mode).parquet(f"{base}/quarantine")
    result.loaded.write.mode(mode).parquet(f"{base}/loaded")


def scored_uploads(loaded: DataFrame) -> DataFrame:
    """Loaded rows scored the summary way (exact decoding, 2/2/1/2/2 weights)."""
    flags = habit_flags("exact")
    return loaded.select(
        "ts",
        "username",
        *[flags[h].alias(h) for h in HABITS],
        weighted_score(flags).alias("daily_score"),
    )


def upload_user_summary(loaded: DataFrame) -> DataFrame:
    """The all-time user summary over the loaded rows of every accepted upload."""
    return summary_from_scored(scored_uploads(loaded))
