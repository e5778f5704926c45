"""Winnowed document fingerprints with match positions."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import staging

# Any passage of GRAM + WINDOW - 1 characters that two texts share puts at
# least one common hash in both fingerprints.
GRAM = 16  # a power of two
WINDOW = 32  # a power of two, at most 256 so that gaps fit in one byte
PICK = np.dtype([("gap", "u1"), ("hash", "<u4")])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(points: np.ndarray) -> np.ndarray:
    """32-bit rolling hashes of all runs of ``GRAM`` characters; one of the whole if it is shorter."""
    hashes, power, length = points.astype("u8") + np.uint64(1), _BASE, 1
    while length < GRAM and len(hashes) > length:
        hashes = hashes[:-length] * power + hashes[length:]
        power, length = power * power, 2 * length
    if length < GRAM:  # a short text: fold what is left into one hash
        value = np.uint64(len(points))
        for h in hashes:
            value = value * _BASE + h
        hashes = np.array([value], "u8")
    hashes ^= hashes >> np.uint64(31)
    return (hashes * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)


def winnow(text: str) -> np.ndarray:
    """The fingerprint of a text: its picks in order, each a hash and the gap to the pick before.

    Every window of ``WINDOW`` gram hashes picks its smallest one, the
    rightmost of equals.  The first gap is the position of the first pick.
    Texts shorter than a gram have one hash; an empty text has no picks.
    """
    with np.errstate(over="ignore"):
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if not len(points):
            return np.empty(0, PICK)
        hashes = _gram_hashes(points)
    # The low half counts down, so the smallest key is the rightmost smallest hash.
    keys = (hashes << np.uint64(32)) | np.arange(len(hashes), 0, -1, dtype="u8")
    width = 1
    while width < WINDOW and len(keys) > width:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    if width < WINDOW:
        keys = keys.min(keepdims=True)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    places = len(hashes) - (keys & np.uint64(0xFFFFFFFF)).astype("i8")
    picks = np.empty(len(keys), PICK)
    picks["gap"] = np.diff(places, prepend=0)
    picks["hash"] = keys >> np.uint64(32)
    return picks


def encode(picks: np.ndarray) -> str:
    """A fingerprint as text: base64 of five bytes per pick, the gap and the hash."""
    return base64.b64encode(picks.tobytes()).decode()


def decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of an encoded fingerprint."""
    picks = np.frombuffer(base64.b64decode(fingerprint), PICK)
    return np.cumsum(picks["gap"], dtype="i8"), picks["hash"]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of both fingerprints that they have in common; 1 for two empty ones."""
    x, y = np.unique(a["hash"]), np.unique(b["hash"])
    if not len(x) + len(y):
        return 1.0
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common / (len(x) + len(y) - common)


def splice(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pair each row of a block with the one behind it; rows arrive in order."""
    held = None
    for batch in batches:
        rows = []
        for block, borrowed, doc_id, text in batch.itertuples(index=False):
            text = text or ""
            picks = winnow(text)
            if held is not None and held[0] == block and not held[1]:
                _, _, its_id, its_text, its_picks = held
                edited = splice(its_text, text)
                changed = winnow(edited)
                rows.append(
                    (
                        None if pd.isna(its_id) else int(its_id),
                        len(its_text),
                        hashlib.sha256(edited.encode()).hexdigest(),
                        encode(its_picks),
                        encode(changed),
                        likeness(its_picks, changed),
                        likeness(its_picks, picks),
                    )
                )
            held = (block, borrowed, doc_id, text, picks)
        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in COMPARED.split(", ")])
        yield frame.astype({"doc_id": "Int64"})


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edit of it, and compare both and the next text.

    The next document is the one behind it by ascending ``doc_id`` (nulls
    first, equal ids by text); the last is followed by the first.  The edit
    replaces the last half of a text by the start of the next one.  Null
    texts are empty; other columns are ignored.

    Ids are cut into ranges at quantiles, so each range is one sorted run
    that a task streams through, holding one text at a time.  The text that
    opens a range is also sent to the range before it, which needs it as the
    last text's neighbour.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = [i / ranges for i in range(1, ranges)]
    first, nulls, cuts = texts.agg(
        F.min("doc_id"), F.count_if(F.col("doc_id").isNull()), F.percentile_approx("doc_id", at, 100 * ranges)
    ).first()
    # Every cut is an id of the table: the first one of its range.
    starts = np.unique(np.array([c for c in cuts or [] if c > first], "i8"))

    @F.pandas_udf("block int, opens boolean")
    def locate(doc_id: pd.Series) -> pd.DataFrame:
        ids = doc_id.to_numpy("i8")
        block = np.searchsorted(starts, ids, side="right")
        opens = np.isin(ids, starts)
        return pd.DataFrame({"block": block.astype("i4"), "opens": opens})

    leads = F.col("doc_id").isNull() if nulls else F.col("doc_id") == first

    def place(block, borrowed: bool):
        return F.struct(block.alias("block"), F.lit(borrowed).alias("borrowed"))

    inside = F.col("_in.block")
    places = F.array(
        place(inside, False),
        F.when(leads, place(F.lit(len(starts)), True)).when(
            F.col("_in.opens"), place(inside - 1, True)
        ),
    )
    dealt = (
        texts.withColumn("_in", locate(F.coalesce("doc_id", F.lit(first or 0))))
        .withColumn("_at", F.explode(F.array_compact(places)))
        .select("_at.*", "doc_id", "text")
    )
    return (
        dealt.repartition("block")
        .sortWithinPartitions("block", "borrowed", F.col("doc_id").asc_nulls_first(), "text")
        .mapInPandas(_compare, COMPARED)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited copy and with its neighbour."""
    return compare_with_edits(staging.documents(spark, data_dir))
