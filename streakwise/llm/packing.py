"""Best-fit decreasing packing of tokenised documents into fixed-length sequences."""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import staging

SEQUENCE_TOKENS = 2048
SEPARATOR = 0  # id that ends every document
END_OF_TEXT = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = 10_000
LONG_SPACE = regex.compile(rf"\s{{{LONG_RUN},}}")


class Encoder:
    """Byte-pair encoder of a rank file (one base64 token and its rank a line)."""

    def __init__(self, rank_file: str) -> None:
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words, self.spaces = (
            tiktoken.Encoding("packing", pat_str=split, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
            for split in (SPLIT, r"\s+")
        )

    def encode(self, text: str) -> np.ndarray:
        """Token ids; marks of a text's end count as themselves.

        The split pattern looks back over white space, which fails for very
        long runs of it.  Those are encoded by themselves, save for the last
        character, which belongs to what follows.
        """
        if len(text) < LONG_RUN:
            return self.words.encode_to_numpy(text, allowed_special="all")
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(tuple(END_OF_TEXT), end):
                end -= 1
            parts.append(self.words.encode_to_numpy(text[at : run.start()], allowed_special="all"))
            parts.append(self.spaces.encode_to_numpy(text[run.start() : end]))
            at = end
        parts.append(self.words.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts)


@lru_cache(maxsize=2)
def encoder(rank_file: str) -> Encoder:
    """The rank file's encoder, built once in each worker."""
    return Encoder(rank_file)


def _pieces(rank_file: str, size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(rank_file).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                tokens = encode(text or "")
                ids = np.append(tokens, SEPARATOR).astype("<u4")
                start, end = 0, len(ids) % size or min(size, len(ids))
                piece = 0
                while start < len(ids):
                    crc = zlib.crc32(ids[start:end].tobytes())
                    rows.append((doc_id, piece, start, end - start, crc))
                    start, end, piece = end, end + size, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


class Placement(NamedTuple):
    """Where pieces ``first``, ``first + 1``, ... of one length go."""

    length: int
    first: int  # number of the first piece, among those of its length
    sequence: int  # sequence that takes it
    each: int  # pieces put in each sequence, one behind the other
    offset: int  # place of the first of them


class OpenCapacities:
    """Segment tree over remaining capacities: the tightest open one in logarithmic time."""

    def __init__(self, largest: int) -> None:
        self.leaves = 1 << largest.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, needed: int) -> int | None:
        """The smallest open capacity of at least ``needed``."""
        node = needed + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], size: int) -> list[Placement]:
    """Pack ``counts[length]`` pieces of each length into sequences of ``size``, longest first.

    Pieces of one length are alike, and so are sequences with the same room
    left; runs of both are placed in one step.  The result is that of placing
    each piece in turn, with at most ``size`` lengths and a few thousand runs
    however many pieces there are.
    """
    placements: list[Placement] = []
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first, count)
    tree = OpenCapacities(size)
    used = 0
    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            room = tree.tightest(length)
            if room is None:
                room = size
                fresh = -(-(total - placed) // (size // length))
                runs[room].append((used, fresh))
                used += fresh
                tree.set(room, True)
            first, count = runs[room].pop()
            each = room // length
            full = min(count, (total - placed) // each)
            if full:
                placements.append(Placement(length, placed, first, each, size - room))
                placed += full * each
                _leave(runs, tree, room - each * length, first, full)
            if full < count and placed < total:  # fewer pieces are left than one sequence takes
                rest = total - placed
                placements.append(Placement(length, placed, first + full, rest, size - room))
                placed = total
                _leave(runs, tree, room - rest * length, first + full, 1)
                full += 1
            if full < count:
                runs[room].append((first + full, count - full))
            if not runs[room]:
                tree.set(room, False)
    return placements


def _leave(runs, tree: OpenCapacities, room: int, first: int, count: int) -> None:
    if room:
        runs[room].append((first, count))
        tree.set(room, True)


def pack(docs: DataFrame, rank_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with the sequence and the offset that each one gets.

    A document is its token ids and a closing separator; a null text is
    empty.  Documents longer than ``size`` are cut into pieces of ``size``
    from the end, so only the first piece may be shorter.  Repeated rows are
    packed as documents of their own.  Columns besides ``doc_id`` and
    ``text`` are ignored.

    The driver sees one count per length, at most ``size`` numbers, and plans
    with them; each piece then finds its place by its number among the pieces
    of its length.
    """
    pieces = staging.staged(
        docs.select("doc_id", "text").mapInPandas(
            _pieces(rank_file, size),
            "doc_id long, piece int, start long, length long, ids_crc32 long",
        )
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(best_fit_decreasing(counts, size)), "i8").reshape(-1, 5)
    number_bits = 48
    keys = (plan[:, 0] << number_bits) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy("i8") << number_bits) + number.to_numpy("i8")
        at = plan[np.searchsorted(keys, key, side="right") - 1]
        ahead = number.to_numpy("i8") - at[:, 1]
        return pd.DataFrame(
            {
                "sequence_id": at[:, 2] + ahead // at[:, 3],
                "offset": at[:, 4] + ahead % at[:, 3] * at[:, 0],
            }
        )

    numbered = staging.with_running_total(
        pieces.withColumn("_one", F.lit(1)), "length", "_one", ["doc_id", "piece"], "_number"
    )
    placed = numbered.withColumn("_place", place("length", "_number"))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(staging.documents(spark, data_dir), ranks)
