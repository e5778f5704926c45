"""Token ids of whole texts by byte-pair merges in linear time, and texts from token ids.

For vocabularies of words with an end-of-word mark, whose rules drop white space.
"""

from __future__ import annotations

import gc
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import staging

WORD_END = "\0"  # stands for the vocabulary's end-of-word mark, as one character
REMEMBERED = 1 << 17  # encoded words and checked pairs that a worker remembers
LONG = 256  # words of a text that holds longer ones, which hardly repeat, aren't remembered
NONE = -1

# Outside these blocks (Latin, Greek, Cyrillic, punctuation) the tokenizer
# library and Python may follow different versions of Unicode.
USUAL = [*map(chr, [*range(0x558), *range(0x2000, 0x2070)])]
UNUSUAL = re.compile(r"[^\x00-\u0557\u2000-\u206f]")

# Vocabularies spell each byte as one visible letter: itself, or the next free one from U+0100.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
LETTERS = {byte: 0x100 + n for n, byte in enumerate(sorted({*range(256)} - {*VISIBLE}))}


class Merges:
    """Exact byte-pair encoding without merging: longest tokens first, checked pair by pair.

    A sequence of tokens is the one that merging gives exactly if merging
    leaves every two neighbours apart.  So the encoder takes the longest token
    at each place, a shorter one if the pair before it would merge across the
    border, and steps back where no token is left.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], mark: str) -> None:
        def plain(token: str) -> str:
            return token.removesuffix(mark) + WORD_END if token.endswith(mark) else token

        ids = {plain(token): number for token, number in vocabulary.items()}
        size = max(ids.values()) + 1
        self.rank = [NONE] * size  # of the merge that makes a token; single characters have none
        self.parts = [(NONE, NONE)] * size
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair = ids[plain(left)], ids[plain(right)]
            made = ids[plain(left) + plain(right)]
            self.merged[pair] = rank
            self.rank[made], self.parts[made] = rank, pair
        self.apart = lru_cache(maxsize=REMEMBERED)(self.stay_apart)

        # Tokens that merging never leaves whole can't be part of a result.
        whole = [True] * size
        for token in sorted(ids.values(), key=self.rank.__getitem__):
            if self.rank[token] != NONE:
                left, right = self.parts[token]
                whole[token] = whole[left] and whole[right] and self.stay_apart(left, right, self.rank[token])
        found = {token: number for token, number in ids.items() if whole[number]}
        self.length = [0] * size
        self.shorter = [NONE] * size  # the longest other token that a token begins with
        self.tokens = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, number in found.items():
            self.tokens.add_word(token, number)
            self.length[number] = len(token)
            heads = (found.get(token[:end]) for end in range(len(token) - 1, 0, -1))
            self.shorter[number] = next((head for head in heads if head is not None), NONE)
        self.tokens.make_automaton()
        self.reach = max(self.length)

    def stay_apart(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether no merge (of a rank below ``before``) joins two neighbouring tokens across their border.

        Walks back through the merges that made both tokens, the latest
        first, and looks at the two parts that face each other in between.
        """
        until = len(self.merged) if before is None else before
        while True:
            if self.merged.get((left, right), until) < until:
                return False
            if self.rank[left] > self.rank[right]:
                until, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] != NONE:
                # Of equal pairs the leftmost merges first, which is the one across the border.
                until, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True

    def longest(self, word: str, at: int) -> int:
        """The longest token that starts at a place; none where the rest is no token."""
        for last, token in self.tokens.iter_long(word[at : at + self.reach]):
            return token if last + 1 == self.length[token] else NONE
        return NONE

    def encode(self, word: str) -> bytes:
        """Token ids of one word, which ends with ``WORD_END``, as little-endian 32-bit integers."""
        length, shorter, apart, size = self.length, self.shorter, self.apart, len(word)
        ends, result = zip(*self.tokens.iter_long(word), strict=True)
        if ends[-1] == size - 1 and all(map(apart, result, result[1:])):
            return struct.pack(f"<{len(result)}I", *result)
        ahead = dict(zip((0, *(end + 1 for end in ends)), result, strict=False))
        result = []
        closed = {size - 1}  # places from which the end can't be reached; no token is just an end mark
        at, token, before = 0, ahead.get(0, NONE), NONE
        while at < size:
            while token != NONE:
                end = at + length[token]
                if end not in closed and (before == NONE or apart(before, token)):
                    break
                token = shorter[token]
            if token != NONE:
                result.append(token)
                at, before = end, token
                token = ahead[at] if at in ahead else self.longest(word, at)
            else:
                closed.add(at)
                back = result.pop()
                at, token, before = at - length[back], shorter[back], result[-1] if result else NONE
        return struct.pack(f"<{len(result)}I", *result)


def usual_pattern(pattern: str) -> re.Pattern:
    """The pattern with the usual letters, numbers and white space written out, which is faster to search."""
    for group in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(group, "".join(regex.findall(group, "".join(USUAL))))
    return re.compile(pattern)


class Encoder:
    """Encodes whole texts with a tokenizer file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.rules = Tokenizer.from_file(path)  # for its normaliser and splitter
        model, visible = rules["model"], "".join(map(chr, range(33, 127)))
        mark = model.get("end_of_word_suffix")
        if not mark or self.rules.normalizer.normalize_str(visible) != visible.lower():
            raise ValueError(f"{path}: this encoder needs an end-of-word mark and lower-cased words")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = Merges(model["vocab"], merges, mark)
        splits = rules["pre_tokenizer"]["pretokenizers"]
        self.words = usual_pattern(next(s["pattern"]["Regex"] for s in splits if s["type"] == "Split"))
        self.added = {token["content"]: token["id"] for token in rules["added_tokens"]}
        self.marks = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        self.known_word = lru_cache(maxsize=REMEMBERED)(self.word)
        self.known_chunk = lru_cache(maxsize=REMEMBERED)(self.chunk)

    def word(self, word: str) -> bytes:
        """Ids of a word as written."""
        return self.merges.encode(word.encode().decode("latin-1").translate(LETTERS) + WORD_END)

    def chunk(self, chunk: bytes) -> bytes:
        """Ids of any text without white space or added tokens, split by the library."""
        normal = self.rules.normalizer.normalize_str(chunk.decode())
        words = self.rules.pre_tokenizer.pre_tokenize_str(normal)
        return b"".join([self.merges.encode(word + WORD_END) for word, _ in words])

    def plain(self, text: str) -> Iterator[bytes]:
        """Ids of the words of a text without added tokens."""
        if text.isascii() or not UNUSUAL.search(text):
            # The library lowers letter by letter, so it knows no final sigma.
            lower = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            parts, known, new = self.words.findall(lower), self.known_word, self.word
        else:
            parts, known, new = text.encode().split(), self.known_chunk, self.chunk
        return map(known if max(map(len, parts), default=0) <= LONG else new, parts)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; added tokens inside a text count as themselves."""
        ids, at = [], 0
        for mark in self.marks.finditer(text):
            ids += self.plain(text[at : mark.start()])
            ids.append(struct.pack("<I", self.added[mark[0]]))
            at = mark.end()
        ids += self.plain(text[at:])
        return b"".join(ids)


class Decoder:
    """All tokens of a tokenizer file in one buffer, a space behind each, and where each starts."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        names = {number: token for token, number in rules["model"]["vocab"].items()}
        names |= {token["id"]: token["content"] for token in rules["added_tokens"]}
        spelled = [f"{names.get(number, '')} ".encode() for number in range(max(names) + 1)]
        self.letters = np.frombuffer(b"".join(spelled), "u1")
        self.starts = np.cumsum([0, *map(len, spelled)])

    def decode(self, ids: bytes) -> str:
        """The tokens' own spelling, a space between two."""
        numbers = np.frombuffer(ids, "<u4")
        starts, ends = self.starts[numbers], self.starts[numbers + 1]
        lengths = ends - starts
        shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        return self.letters[shift + np.arange(len(shift))].tobytes()[:-1].decode()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The tokenizer file's tables, built once in each worker."""
    tables = Encoder(path)
    gc.freeze()  # they stay, so garbage collection need not walk through them again and again
    return tables


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """The tokenizer file's spellings, read once in each worker."""
    return Decoder(path)


def token_ids(text: Column, path: str) -> Column:
    """Ids of each text as little-endian unsigned 32-bit integers in one binary value; none for a null text.

    Equal to what the tokenizer file's own library gives without begin and
    end tokens, truncation and padding.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_text = encoder(path).encode
        for batch in batches:
            yield batch.map(encode_text)

    return encode(F.coalesce(text, F.lit("")))


def text_of(ids: Column, path: str) -> Column:
    """The text that ids from ``token_ids`` decode to, special tokens included; empty for null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode_ids = decoder(path).decode
        for batch in batches:
            yield batch.map(decode_ids)

    return decode(F.coalesce(ids, F.lit(b"")))


def round_trip(text: Column, path: str) -> Column:
    """``ids`` of each text as from ``token_ids``, and ``decoded`` as from ``text_of``, in one pass."""

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode_text, decode_ids = encoder(path).encode, decoder(path).decode
        for batch in batches:
            ids = batch.map(encode_text)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(decode_ids)})

    return both(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids`` and ``n_tokens``; columns of these names are replaced, all rows stay."""
    encoded = docs.withColumn("ids", token_ids(F.col("text"), path))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = staging.documents(spark, data_dir)
    return docs.select("doc_id", round_trip(F.col("text"), path).alias("found")).select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )
