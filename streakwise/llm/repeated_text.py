"""Removing long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import staging

SPAN = 400  # bytes of the shortest repeat that is removed
GRAM = 128  # bytes hashed to choose anchors; a power of two
REACH = SPAN - GRAM  # how far an anchor may lie behind the start of a window
PART = 4096  # excerpts with one anchor text that a task compares at once
HOT_KEYS = 1000  # surroundings with over one in so many of the repeated rows are spread
SPREAD = 64  # tasks that the rows of one such surrounding go to
_BASE = np.uint64(0x9E3779B97F4A7C15)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text, and the first and last window start that chooses each.

    Every window of ``SPAN`` bytes chooses the start of its smallest
    ``GRAM``-byte hash, the rightmost of equals.  The choice depends on the
    window alone, so equal windows have their anchor at the same place.
    """
    hashes, power, length = data.astype("u8") + np.uint64(1), _BASE, 1
    with np.errstate(over="ignore"):
        while length < GRAM:
            hashes = hashes[:-length] * power + hashes[length:]
            power, length = power * power, 2 * length
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), 0, -1, dtype="u8")
    width, wanted = 1, REACH + 1
    while 2 * width <= wanted:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    if width < wanted:
        keys = np.minimum(keys[: width - wanted], keys[wanted - width :])
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    places = len(hashes) - (keys[first] & np.uint64(0xFFFFFFFF)).astype("i8")
    return places, first, np.append(first[1:], len(keys)) - 1


CELLS = "core long, hull long, id long, digest long, first long, last long"
EXCERPTS = "core long, part int, parts int, id long, digest long, first long, excerpt binary"
FOUND = "window long, settled boolean, id long, digest long, first long, last long"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per anchor: its bytes, all bytes that its windows can reach, and its windows."""
    from xxhash import xxh3_64_intdigest as digest

    for batch in batches:
        rows = []
        for id_, text_digest, text in batch[["id", "digest", "text"]].itertuples(index=False):
            raw = text.encode()
            if len(raw) < SPAN:
                continue
            for place, first, last in zip(*(a.tolist() for a in anchors(np.frombuffer(raw, "u1"))), strict=True):
                core = digest(raw[place : place + GRAM])
                hull = digest(raw[max(0, place - REACH) : place + SPAN])
                rows.append((core - (1 << 63), hull - (1 << 63), id_, text_digest, first, last))
        yield pd.DataFrame(np.array(rows, "i8").reshape(-1, 6), columns=_names(CELLS))


def _excerpts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes that the wanted windows of each text cover."""
    for batch in batches:
        rows = []
        for id_, digest, text, wanted in batch[["id", "digest", "text", "wanted"]].itertuples(index=False):
            raw = text.encode()
            for w in wanted:
                part = hash((id_, digest)) % w["parts"]
                excerpt = raw[w["first"] : w["last"] + SPAN]
                rows.append((w["core"], part, w["parts"], id_, digest, w["first"], excerpt))
        yield pd.DataFrame(rows, columns=_names(EXCERPTS))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows that occur twice among the excerpts, as runs of starts; the others of split groups stay open."""
    from xxhash import xxh3_64_intdigest as digest

    excerpts = rows["excerpt"].tolist()
    counts = np.array([len(e) - SPAN + 1 for e in excerpts])
    hashes = np.fromiter(
        (digest(e[at : at + SPAN]) for e in excerpts for at in range(len(e) - SPAN + 1)), "u8", counts.sum()
    )
    _, first_seen, inverse, seen = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(rows)), counts)
    start = rows["first"].to_numpy()[owner] + np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    repeated = np.flatnonzero(seen[inverse] > 1)
    breaks = np.flatnonzero((np.diff(repeated) != 1) | (np.diff(owner[repeated]) != 0)) + 1
    heads = repeated[np.concatenate([[0], breaks])] if len(repeated) else repeated
    tails = repeated[np.concatenate([breaks - 1, [len(repeated) - 1]])] if len(repeated) else repeated
    open_ = first_seen[(rows["parts"].to_numpy() > 1)[owner[first_seen]]]
    at = np.concatenate([heads, open_])
    frame = rows[["id", "digest"]].iloc[owner[at]].reset_index(drop=True)
    frame["window"] = hashes[at].view("i8")
    frame["settled"] = np.arange(len(at)) < len(heads)
    frame["first"] = start[at]
    frame["last"] = np.concatenate([start[tails], start[open_]])
    return frame[_names(FOUND)]


def _compare_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare whole groups; rows arrive sorted, and the last group of a batch may go on in the next."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        core, part = batch["core"].to_numpy(), batch["part"].to_numpy()
        same = (core == core[-1]) & (part == part[-1])
        if rest and not (same.all() and rest[0]["core"].iloc[0] == core[-1] and rest[0]["part"].iloc[0] == part[-1]):
            yield _compare(pd.concat([*rest, batch[~same]]))
            rest = []
        elif not rest and not same.all():
            yield _compare(batch[~same])
        rest.append(batch[same])
    if rest:
        yield _compare(pd.concat(rest))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch["text"], batch["runs"], strict=True):
            raw = text.encode()
            kept, at, spans = [], 0, 0
            for first, last in sorted(divmod(run, 1 << 32) for run in ([] if runs is None else runs.tolist())):
                if first > at or not spans:
                    kept.append(raw[at:first])
                    spans += 1
                at = max(at, last + SPAN)
            kept.append(raw[at:])
            left = b"".join(kept)
            rows.append((len(raw), len(raw) - len(left), spans, left))
        result = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        yield pd.concat([batch.drop(columns=["text", "runs"]), result], axis=1)


def _repeated(cells: DataFrame, surroundings: DataFrame) -> DataFrame:
    """The cells whose surroundings are among the given ones, with rows of common ones spread over tasks."""
    total = surroundings.agg(F.sum("copies")).first()[0] or 0
    hot = F.col("copies") > total / HOT_KEYS  # holds for fewer than HOT_KEYS rows
    short_list = surroundings.where(hot).select("core", "hull", F.lit(True).alias("hot"))
    deal = F.when(F.col("hot"), F.pmod(F.xxhash64("id", "digest", "first"), F.lit(SPREAD))).otherwise(0)
    dealt = cells.join(F.broadcast(short_list), ["core", "hull"], "left").withColumn("deal", deal)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.when(hot, SPREAD - 1).otherwise(0).cast("long"))).alias("deal")
    return dealt.join(surroundings.select("core", "hull", every), ["core", "hull", "deal"], "left_semi")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left of each text.

    Removes every byte that lies in a string of ``SPAN`` bytes which starts
    anywhere else too, in the same text or another.  Strings are judged on
    the input and never run from one text into the next.  Null texts are
    empty; repeated rows repeat each other's text; other columns are ignored.

    Each window of ``SPAN`` bytes belongs to an anchor that its content
    chooses.  Counting anchors by the bytes around them settles most windows:
    where all bytes in reach are equal the windows repeat, and where no other
    text has the anchor they do not.  For what is left, one excerpt of each
    different surrounding goes to a task per anchor text, which compares the
    windows themselves.  Anchor texts with many surroundings are dealt to
    several tasks, and what those leave open is counted across them.
    """
    texts = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("digest", F.xxhash64("text"))
    cells = texts.select("id", "digest", "text").mapInPandas(_cells, CELLS)
    surroundings = cells.groupBy("core", "hull").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "digest", "first", "last")).alias("one")
    )
    equal = _repeated(cells, staging.staged(surroundings.where("copies > 1").select("core", "hull", "copies")))
    mixed = surroundings.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    wanted = (
        surroundings.join(mixed.select("core", F.ceil(F.col("n") / PART).cast("int").alias("parts")), "core")
        .groupBy("one.id", "one.digest")
        .agg(F.collect_list(F.struct("core", "parts", "one.first", "one.last")).alias("wanted"))
    )
    own = texts.select("id", "digest", "text", "doc_id")
    excerpts = own.join(wanted, ["id", "digest"]).mapInPandas(_excerpts, EXCERPTS)
    compared = (
        excerpts.repartition("core", "part")
        .sortWithinPartitions("core", "part")
        .mapInPandas(_compare_groups, FOUND)
    )
    # A window has at most one open row from each part.
    key = F.when(~F.col("settled"), F.col("window")).otherwise(F.xxhash64("id", "first"))
    across = (
        compared.groupBy("settled", key.alias("window"))
        .agg(F.collect_list(F.struct("id", "digest", "first", "last")).alias("rows"))
        .where("settled or size(rows) > 1")
        .select(F.inline("rows"))
    )
    runs = (
        equal.select("id", "digest", "first", "last")
        .union(across)
        .groupBy("id", "digest")
        .agg(F.collect_set(F.shiftleft("first", 32) + F.col("last")).alias("runs"))
    )
    return (
        own.join(runs, ["id", "digest"], "left")
        .select("doc_id", "text", "runs")
        .mapInPandas(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once long repeated strings are removed.

    ``text`` holds the bytes left; where a cut parts a character, its stray
    bytes become replacement characters.  The digest is that of the bytes.
    """
    left = without_repeats(staging.documents(spark, data_dir))
    return left.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
