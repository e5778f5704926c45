"""Near-duplicate documents by SimHash, found through per-segment bit counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import staging
from streakwise.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
CHUNK = 1 << 16  # hashes whose bits are counted at once
PARTS = ((0, 10), (10, 20), (20, 32))  # first and end bit of the parts of a 32-bit half


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash over the word shingles of a text, repeats included.

    Letters A to Z count as lower case and words end at ASCII white space.  A
    text with fewer words than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = min(shingle_words, len(words)) - 1
    starts = [0, *(ends + 1)[: len(words) - last - 1].tolist()]
    ones, total = np.zeros(64, "i8"), len(starts)
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[last:].tolist(), strict=True)),
        "<u8",
        total,
    )
    for at in range(0, total, CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column as a signed long; null counts as empty."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or "", shingle_words) for t in texts], dtype="u8").astype("i8")

    return run(text)


def grid_points(code: Column, part: int) -> Column:
    """Grid cells of a 32-bit half for pairs that agree in one of its three ``PARTS``.

    The half is cut into 16 segments of two bits.  Subtracting its own high
    bits leaves each segment's number of ones, 0 to 2, in place.  Segments of
    the part keep their exact bits; the others give the cell of their counts
    and those at Manhattan distance 1, with one count more or less.
    """
    start, end = PARTS[part]
    exact = ((1 << end) - 1) ^ ((1 << start) - 1)
    counts = code - F.shiftright(code, 1).bitwiseAND(F.lit(0x55555555 & ~exact))
    around = [counts]
    for segment in {*range(0, 32, 2)} - {*range(start, end, 2)}:
        one = F.shiftright(counts, segment).bitwiseAND(F.lit(3))
        step = F.lit(1 << segment)
        around += [F.when(one < 2, counts + step), F.when(one > 0, counts - step)]
    return F.array_compact(F.array(*around))


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of bits in which signed fingerprints differ."""
    return np.bitwise_count((a ^ b).view("u8"))  # of a signed number it would count the absolute value


def _cell_links(max_bits: int):
    """Link the fingerprints of each cell; rows arrive sorted by half and cell."""

    def links(values: np.ndarray) -> list[tuple[int, int]]:
        """A spanning forest of the true links: each fingerprint is reached once."""
        found: list[tuple[int, int]] = []
        queue: list[int] = []
        left = values
        while len(left):
            if not queue:
                queue, left = [left[0]], left[1:]
            row = queue.pop()
            near = differing(left, row) <= max_bits
            if near.any():
                reached = left[near]
                found += [(row, other) for other in reached]
                queue += list(reached)
                left = left[~near]
        return found

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = np.empty((0, 2), "i8")
        for batch in batches:
            rows = np.concatenate([rest, batch[["cell", "fp"]].to_numpy("i8")])
            if not len(rows):
                continue
            starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[0, 0] - 1))
            rest = rows[starts[-1] :]  # the last cell may go on in the next batch
            yield frame(rows[: starts[-1]], starts)
        if len(rest):
            yield frame(rest, np.array([0, len(rest)]))

    def frame(rows: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        sizes = np.diff(starts)
        pairs = starts[:-1][sizes == 2]
        a, b = rows[pairs, 1], rows[pairs + 1, 1]
        near = differing(a, b) <= max_bits
        for at in np.flatnonzero(sizes > 2):
            found += links(rows[starts[at] : starts[at + 1], 1])
        more = np.array(found, "i8").reshape(-1, 2)
        return pd.DataFrame(
            {"a": np.concatenate([a[near], more[:, 0]]), "b": np.concatenate([b[near], more[:, 1]])}
        )

    return run


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all distinct ``fp`` within ``max_bits`` (at most 4) differing bits.

    The number of ones in each two-bit segment never differs by more than the
    bits do.  Of two fingerprints within four bits, one 32-bit half is within
    two, and of the three parts of that half one is equal.  So in at least one
    of the six grids, which keep one part's exact bits, the cells around both
    fingerprints' counts meet.  Inside a cell every pair is compared exactly,
    but only links that reach a new fingerprint are returned, so large groups
    stay small.
    """
    if max_bits > 4:
        raise ValueError("cells around both halves only guarantee links of up to 4 bits")
    halves = (F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fp", 32))
    grids = [
        F.struct(F.lit(3 * h + part).alias("grid"), grid_points(half, part).alias("points"))
        for h, half in enumerate(halves)
        for part in range(3)
    ]
    cells = (
        fingerprints.select("fp", F.inline(F.array(*grids)))
        .select("fp", "grid", F.explode("points").alias("point"))
        .select("fp", (F.col("point") * 6 + F.col("grid")).alias("cell"))
    )
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell", "fp")
        .mapInPandas(_cell_links(max_bits), "a long, b long")
        .distinct()
    )


def near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; the component is the smallest ``doc_id`` reachable.  Null and
    wordless texts share fingerprint zero and are linked like any others.
    Repeated rows stay repeated.  Equal fingerprints are searched once,
    however many documents have them.
    """
    marked = staging.staged(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = components(links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(named, "root").select("fp", "component_id")
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies(staging.documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
