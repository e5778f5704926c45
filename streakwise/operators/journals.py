"""Journal jobs: scanning, day lookups, check-in upserts, export and clean-up.

Journals are parsed into one row per record (``parse_records``).  A
journal's records all come from one file row, so work per journal is
bounded by the file; work that adds form rows to a journal may concern a
very busy user, and numbers those rows with ``number_after``, which
splits a large journal over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakwise.functions.decode import decode_exact, decode_yn
from streakwise.functions.records import export_record
from streakwise.functions.rounding import round_half_even
from streakwise.functions.scores import weighted_score
from streakwise.functions.text import na_to_null, strip_seldom, strip_unicode
from streakwise.functions.times import as_datetime, parse_ts_lenient
from streakwise.habits import HABITS
from streakwise.operators import checkins as ck
from streakwise.operators.ranking import LAST_ORDER, number_after
from streakwise.operators.streaks import user_streaks
from streakwise.sources.journal_text import (
    RECORD_COLUMNS,
    VALUE_COLUMNS,
    journal_path,
    journal_sizes,
    journal_username,
    parse_pieces,
    parse_records,
    piece_date_line,
    record_pieces,
    write_texts,
)
from streakwise.sources.tables import dealt_out, tasks_for

OUTPUT_COLUMNS: tuple[str, ...] = (
    "path",
    "record_no",
    "dialect",
    "date_text",
    *VALUE_COLUMNS,
)


def journal_scan(journals: DataFrame) -> DataFrame:
    """Every record of every journal file, both dialects."""
    return parse_records(journals).select(*RECORD_COLUMNS)


def already_logged(journals: DataFrame, checkins: DataFrame) -> DataFrame:
    """For each check-in (username, log_date): does its journal mention that date?

    A line containing ``Date: <yyyy-MM-dd>`` anywhere counts, so an export
    record with a time on that day counts too.  The dates each journal
    mentions are extracted per file, so only (path, date) pairs are shuffled.
    """
    keys = checkins.select("username", "log_date").distinct()
    mentioned = (
        journals.select(
            "path",
            F.explode(
                F.array_distinct(
                    F.regexp_extract_all("content", F.lit(r"Date: (\d{4}-\d{2}-\d{2})"), 1)
                )
            ).alias("date_text"),
        )
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    probe = keys.withColumn("path", journal_path(F.col("username"))).withColumn(
        "date_text", F.date_format("log_date", "yyyy-MM-dd")
    )
    return probe.join(mentioned, ["path", "date_text"], "left").select(
        "username", "log_date", F.coalesce(F.col("hit"), F.lit(False)).alias("logged")
    )


def daily_checkins(journals: DataFrame, entries: DataFrame, now=None) -> DataFrame:
    """What today's entries do to the journals, one row per user.

    ``entries`` carry no date and count for today (see ``entered_today``); a
    user's latest wins.  ``already_logged`` tells whether the journal mentions
    today, ``removed`` how many of its records the new one replaces.  Journals
    are searched where they lie, so only two short values of each are joined.
    """
    today = f"{as_datetime(now):%Y-%m-%d}"
    latest = ck.latest_entries(ck.entered_today(entries, now))

    def is_today(piece: Column) -> Column:
        return strip_unicode(F.get(F.split(F.regexp_extract(piece, r"^[^\n]*", 0), ": ", 2), F.lit(1))) == today

    held = journals.where(F.contains("content", F.lit(today))).select(
        "path",
        F.contains("content", F.lit(f"Date: {today}")).alias("already_logged"),
        F.size(F.filter(record_pieces(F.col("content")), is_today)).cast("long").alias("removed"),
    )
    return (
        latest.withColumn("path", journal_path(F.col("username")))
        .join(held, "path", "left")
        .select(
            "username",
            "log_date",
            "seq",
            *[decode_yn(F.col(h)).alias(h) for h in HABITS],
            F.coalesce("already_logged", F.lit(False)).alias("already_logged"),
            F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        )
    )


def remove_day(journals: DataFrame, checkins: DataFrame) -> DataFrame:
    """Journal records left after removing every record dated a check-in day."""
    days = checkins.select(
        journal_path(F.col("username")).alias("path"),
        F.date_format("log_date", "yyyy-MM-dd").alias("date_text"),
    ).distinct()
    records = parse_records(journals)
    return records.join(days, ["path", "date_text"], "left_anti").select(
        "path", "record_no", "dialect", "date_text"
    )


_FIELDS: tuple[str, ...] = ("dialect", "date_text", *VALUE_COLUMNS)


def _no_texts() -> Column:
    return F.array().cast("array<string>")


def _gather(new: DataFrame, order: list[str]) -> DataFrame:
    """Per path: the date lines new records replace, and the records in ``order``.

    A journal gets at most one winning check-in per day, so both lists are
    bounded by the days in the data.
    """
    return new.groupBy("path").agg(
        F.collect_set(F.concat(F.lit("Date: "), F.col("date_text"))).alias("_drop"),
        gathered_records(order).alias("_new"),
    )


def gathered_records(order: list[str]) -> Column:
    """Aggregate: the group's records as an array of structs in ``order``."""
    return F.array_sort(F.collect_list(F.struct(*order, *_FIELDS)))


def kept_pieces(content: Column, drop: Column) -> Column:
    """The record texts of a journal, less those whose date line is in ``drop``."""
    pieces = F.coalesce(record_pieces(content), _no_texts())
    dates = F.coalesce(drop, _no_texts())
    return F.filter(pieces, lambda p: ~F.array_contains(dates, piece_date_line(p)))


def records_in_row(rows: DataFrame) -> DataFrame:
    """Numbered records of journals held as ``path``, ``pieces`` and ``entries``.

    ``pieces`` are record texts, parsed here; ``entries`` are parsed records
    that follow them (see ``gathered_records``).  Each record's number is its
    position in the row, so nothing is shuffled.
    """
    entries_type = rows.schema["entries"].dataType
    items = F.concat(
        F.transform(
            "pieces",
            lambda p: F.struct(p.alias("piece"), F.lit(None).cast(entries_type.elementType).alias("entry")),
        ),
        F.transform(
            F.coalesce(F.col("entries"), F.array().cast(entries_type)),
            lambda n: F.struct(F.lit(None).cast("string").alias("piece"), n.alias("entry")),
        ),
    )
    flat = rows.select("path", F.posexplode(items).alias("pos", "item")).select(
        "path", "pos", F.col("item.piece").alias("piece"), F.col("item.entry").alias("entry")
    )
    parsed = parse_pieces(flat, carry=("path", "pos", "entry"))
    is_new = F.col("entry").isNotNull()
    return parsed.select(
        "path",
        (F.col("pos") + 1).cast("long").alias("record_no"),
        *[F.when(is_new, F.col(f"entry.{c}")).otherwise(F.col(c)).alias(c) for c in _FIELDS],
    )


def with_incoming(journals: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every journal with the columns of its row in ``incoming``, and a row for each path without a file.

    The journals stay on one side of a left join, so while the batch is small
    enough for Spark to broadcast, no journal's text is shuffled; a large
    batch is joined by shuffling.  Paths without a file are found by path alone.
    """
    known = journals.select("path", "content").join(incoming, "path", "left")
    fresh = incoming.join(journals.select("path"), "path", "left_anti")
    return known.unionByName(fresh, allowMissingColumns=True)


def upsert_in_row(journals: DataFrame, new: DataFrame, order: list[str]) -> DataFrame:
    """Journals with ``new`` check-in records applied inside each journal's own row.

    ``new`` holds check-in records (path, dialect, date_text, the five
    values and the ``order`` columns), one per journal and day.  They are
    gathered per path and joined to the journal file's row.  Every record
    whose stripped date line equals ``Date: <date_text>`` of a new record is
    dropped; the new records follow in ``order``.  Paths with new records but
    no file start empty.
    """
    joined = with_incoming(journals, _gather(new, order))
    return records_in_row(
        joined.select("path", kept_pieces(F.col("content"), F.col("_drop")).alias("pieces"), F.col("_new").alias("entries"))
    )


def journal_append(journals: DataFrame, checkins: DataFrame) -> DataFrame:
    """Existing records, then one check-in record per distinct entry in seq order.

    However many check-ins one journal gets, they are numbered in blocks
    (``number_after``) after the records it has.
    """
    existing = parse_records(journals).select(*OUTPUT_COLUMNS)
    new = number_after(
        ck.checkin_as_records(ck.distinct_entries(checkins)),
        ["path"],
        "seq",
        base=journal_sizes(journals),
        rows=checkins.count(),
        name="record_no",
    )
    return existing.unionByName(new.select(*OUTPUT_COLUMNS))


def checkin_upsert(journals: DataFrame, checkins: DataFrame) -> DataFrame:
    """Journals after applying the batch: the latest entry per user and day wins.

    Idempotent: a second run removes the records the first one appended and
    appends the same records in the same order.
    """
    return upsert_in_row(journals, ck.checkin_as_records(ck.latest_entries(checkins)), ["seq"])


def export_rows(form: DataFrame) -> DataFrame:
    """Form rows with a username, as export records of the lower-cased username."""
    user = na_to_null(F.col("username"))
    answers = [na_to_null(F.col(h)) for h in HABITS]
    stamp = na_to_null(F.col("form_timestamp"))
    return form.where(user.isNotNull()).select(
        "row_no",
        F.lower(user).alias("username"),
        export_record(stamp, answers).alias("record"),
        F.coalesce(stamp, F.lit("nan")).alias("_stamp"),
        *[F.coalesce(a, F.lit("nan")).alias(f"_{h}") for a, h in zip(answers, HABITS)],
    )


def export_quarantine(form: DataFrame) -> DataFrame:
    """Form rows the export cannot place: their username is missing."""
    return form.where(na_to_null(F.col("username")).isNull())


def journal_export(form: DataFrame) -> DataFrame:
    """row_no, lower-cased username and the export record text of every named row."""
    return export_rows(form).select("row_no", "username", "record")


def write_export(
    export: DataFrame, out_dir: str, mode: str = "append", quarantine: DataFrame | None = None,
    quarantine_dir: str | None = None,
) -> None:
    """Write one text journal per username, records in row_no order.

    Append mode (the default) adds to journals already there, so running the
    export twice doubles every record; pass mode='overwrite' to replace.

    Records of a later run follow those of earlier ones (see ``write_texts``).
    """
    text = F.regexp_replace("record", r"\n\z", "").alias("value")
    write_texts(export.select("username", F.col("row_no").alias("record_no"), text), out_dir, mode)
    if quarantine is not None and quarantine_dir is not None:
        quarantine.write.mode(mode).parquet(quarantine_dir)


def _export_as_records(form: DataFrame) -> DataFrame:
    """Export rows as parsed records, values as a reader of the text sees them."""
    rows = export_rows(form)
    return rows.select(
        journal_path(F.col("username")).alias("path"),
        "row_no",
        F.lit("export").alias("dialect"),
        strip_seldom(F.col("_stamp")).alias("date_text"),
        *[strip_seldom(F.col(f"_{h}")).alias(h) for h in HABITS],
        strip_unicode(F.concat(F.lit("Date: "), F.col("_stamp"))).alias("date_line"),
    )


def journal_export_merge(journals: DataFrame, form: DataFrame) -> DataFrame:
    """Existing journals with the form export appended, in row_no order.

    Existing records are numbered inside their file's row.  A busy user's
    export records are numbered with ``number_after`` starting after the
    journal's record count, so no task holds a whole large journal.
    """
    existing = parse_records(journals).select(*OUTPUT_COLUMNS)
    new = number_after(
        _export_as_records(form),
        ["path"],
        "row_no",
        base=journal_sizes(journals),
        rows=form.count(),
        name="record_no",
    )
    return existing.unionByName(new.select(*OUTPUT_COLUMNS))


def _export_kept(form: DataFrame, days: DataFrame) -> DataFrame:
    """Export records less those whose whole date line is one of ``days`` (path, date_line).

    A day holds no colon, so records with a time stay without being looked up.
    """
    timed = F.coalesce(F.contains("form_timestamp", F.lit(":")), F.lit(False))
    untimed = _export_as_records(form.where(~timed)).join(days, ["path", "date_line"], "left_anti")
    return _export_as_records(form.where(timed)).unionByName(untimed.select("path", "row_no", *_FIELDS, "date_line"))


# A busy account's records are numbered in blocks no longer than the rows that a task has anyway.
REBUILD_BLOCK = 1 << 18


def journal_rebuild(journals: DataFrame, form: DataFrame, checkins: DataFrame) -> DataFrame:
    """Export merge, then the check-in upsert, as if applied in that order.

    Per journal: the existing records, then the export records in row_no
    order, less every record dated a day a check-in replaces; then the
    latest check-in of each replaced day in seq order.  Existing records are
    parsed and numbered inside the journal's row; export records (maybe very
    many for one account) and check-ins, at most one a day, are numbered
    together by ``number_after``, starting after the journal's kept records.
    """
    new = ck.latest_records(checkins)
    days = new.select("path", F.concat(F.lit("Date: "), F.col("date_text")).alias("date_line"))
    replaced = days.groupBy("path").agg(F.collect_set("date_line").alias("_drop"))
    # Texts pack well: without a number of tasks, a few would parse them all.
    texts = journals.select("path", "content").repartition(tasks_for(journals, _record_count(journals)), "path")
    kept = texts.join(replaced, "path", "left").select(
        "path", kept_pieces(F.col("content"), F.col("_drop")).alias("pieces")
    )
    parsed = parse_pieces(kept.select("path", F.posexplode("pieces").alias("pos", "piece")), carry=("path", "pos"))
    existing = parsed.withColumn("record_no", (F.col("pos") + 1).cast("long"))
    export = _export_kept(form, days).withColumnRenamed("row_no", "_ord")
    tail = export.select("path", "_ord", *_FIELDS).unionByName(
        new.select("path", (F.lit(LAST_ORDER) + F.col("seq")).alias("_ord"), *_FIELDS)
    )
    numbered = number_after(
        tail,
        ["path"],
        "_ord",
        base=kept.select("path", F.size("pieces").cast("long").alias("_base")),
        rows=form.count() + checkins.count(),
        name="record_no",
        counted=export,
        block_size=REBUILD_BLOCK,
    )
    return existing.select(*OUTPUT_COLUMNS).unionByName(numbered.select(*OUTPUT_COLUMNS))


_RECORD_KEY = ("dialect", "date_text", *VALUE_COLUMNS)


RECORD_LENGTH = 100  # characters; most records are a little longer


def _record_count(journals: DataFrame) -> int:
    """About how many records the journals hold, by the length of their texts."""
    return (journals.agg(F.sum(F.length("content"))).first()[0] or 0) // RECORD_LENGTH


def _dealt_records(journals: DataFrame, *keys: str) -> DataFrame:
    """Every record, dealt out by ``keys`` before anything is grouped.

    Most records differ, so grouping them where they are read shrinks nothing
    and holds all records of a file split in memory.
    """
    return dealt_out(parse_records(journals).select(*OUTPUT_COLUMNS), _record_count(journals), *keys)


def journal_duplicate_records(journals: DataFrame) -> DataFrame:
    """Sets of two or more equal records inside one journal."""
    return (
        _dealt_records(journals, "path", "date_text").groupBy("path", *_RECORD_KEY)
        .agg(F.min("record_no").alias("first_record_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("path", "first_record_no", "copies", "dialect", "date_text")
    )


def journal_compaction(journals: DataFrame) -> DataFrame:
    """Journals without repeated records, first copy kept, renumbered in file order.

    Applying it to its own output changes nothing.
    """
    kept = _dealt_records(journals, "path").groupBy("path", *_RECORD_KEY).agg(F.min("record_no").alias("record_no"))
    renumbered = kept.withColumn(
        "record_no",
        F.row_number().over(Window.partitionBy("path").orderBy("record_no")).cast("long"),
    )
    return renumbered.select(*OUTPUT_COLUMNS)


def journal_day_conflicts(journals: DataFrame) -> DataFrame:
    """Days a journal holds in both dialects, with the record counts of each.

    Records without a day are left out by the counts: a condition on the rows
    would be moved in front of the parsing, and every record parsed twice.
    """
    records = parse_records(journals)
    head = F.substring("date_text", 1, 10)
    day = F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}\z"), head.try_cast("date"))
    counted = (
        records.select("path", "dialect", day.alias("day"))
        .groupBy("path", "day")
        .agg(
            F.count_if(F.col("day").isNotNull() & (F.col("dialect") == "export")).alias("export_records"),
            F.count_if(F.col("day").isNotNull() & (F.col("dialect") == "checkin")).alias("checkin_records"),
        )
    )
    return counted.where((F.col("export_records") > 0) & (F.col("checkin_records") > 0))


def journal_user_summary(journals: DataFrame) -> DataFrame:
    """The all-time user summary computed from the journals, both dialects together.

    Export records carry raw form answers (decoded the summary way) and the
    raw timestamp; check-in records carry 0/1 values and an ISO date, read
    as that day at midnight.  Scores, totals and streaks then follow the
    form summary exactly, with the journal's user as the username.
    """
    records = parse_records(journals)
    is_checkin = F.col("dialect") == "checkin"
    flags = {
        h: F.when(is_checkin, F.when(F.col(h) == "1", F.lit(1)).otherwise(F.lit(0))).otherwise(
            decode_exact(F.col(h))
        )
        for h in HABITS
    }
    day_only = F.when(
        F.col("date_text").rlike(r"^\d{4}-\d{2}-\d{2}\z"),
        F.col("date_text").try_cast("date").cast("timestamp_ntz"),
    )
    ts = F.when(is_checkin, day_only).otherwise(parse_ts_lenient(F.col("date_text")))
    scored = records.select(
        "username",
        ts.alias("ts"),
        *[flags[h].alias(h) for h in HABITS],
        weighted_score(flags).alias("daily_score"),
    )
    wide = user_streaks(scored)
    return wide.select(
        "username",
        "total_score",
        round_half_even(F.col("total_score") / F.col("days_logged")).alias("average_score"),
        "days_logged",
        "academic_streak",
        "physical_streak",
        "mental_streak",
    ).orderBy(F.desc("average_score"), "username")


__all__ = [
    "already_logged",
    "checkin_upsert",
    "daily_checkins",
    "export_quarantine",
    "journal_append",
    "journal_compaction",
    "journal_day_conflicts",
    "journal_duplicate_records",
    "journal_export",
    "journal_export_merge",
    "journal_rebuild",
    "journal_scan",
    "journal_user_summary",
    "journal_username",
    "remove_day",
    "upsert_in_row",
    "write_export",
]
