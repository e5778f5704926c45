"""Every token is packed once, in order, into sequences without gaps."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from made_text import prose
from streakwise.llm.packing import best_fit_decreasing, encoder, pack

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def plain_best_fit(lengths, size):
    """Each piece in turn, longest first, into the fullest sequence that has room."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(size - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_runs_give_the_result_of_single_steps(seed):
    draw = random.Random(seed)
    size = draw.choice([1, 7, 20, 64])
    lengths = [draw.randint(1, size) for _ in range(draw.randint(0, 120))]
    filled, numbers = defaultdict(list), defaultdict(list)
    plan = sorted(best_fit_decreasing(Counter(lengths), size))
    for i, p in enumerate(plan):
        following = plan[i + 1] if i + 1 < len(plan) and plan[i + 1].length == p.length else None
        last = following.first if following else lengths.count(p.length)
        for number in range(p.first, last):
            ahead = number - p.first
            filled[p.sequence + ahead // p.each].append((p.offset + ahead % p.each * p.length, p.length))
            numbers[p.length].append(number)
    assert all(sorted(n) == list(range(lengths.count(k))) for k, n in numbers.items())
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
    rooms = sorted(size - sum(length for _, length in places) for places in filled.values())
    assert rooms == plain_best_fit(lengths, size)


def test_encoder_equals_the_tokenizer(tokenizer):
    draw = random.Random(3)
    alphabet = "ab \n\t\r\x0b\x1c\x85  　​'sSt1٤½éé中\U0001f600.-_<|>"
    odd = ["".join(draw.choices(alphabet, k=40)) for _ in range(3000)] + ["a <|endoftext|> b", "a" * 5000]
    odd += ["a" + " " * 1_000_000 + "b", " \n" * 9_000, "a" + "\t" * 20_000 + "<|endoftext|>" + " " * 20_000 + "\u3000é"]
    encode = encoder(RANKS).encode
    want = [e.ids for e in tokenizer.encode_batch(odd, add_special_tokens=False)]
    assert [encode(t).tolist() for t in odd] == want


def test_round_trip(texts, tokenizer):
    size = 64
    rows = [(i, prose(i, 5 * i)) for i in range(40)] + [(40, None), (41, ""), (3, prose(3, 15)), (42, prose(9, 9000))]
    rows += [(43, "a" + " " * 100_000 + "b")]
    docs = texts([(*r, "x") for r in rows], ", length string")
    pieces = pack(docs, RANKS, size).toPandas()
    sequences = pieces.sort_values(["sequence_id", "offset"])
    ends = sequences.groupby("sequence_id")["length"].cumsum()
    assert (ends - sequences["length"] == sequences["offset"]).all() and ends.max() <= size
    want = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            want[doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert Counter(map(tuple, pieces[columns].to_numpy().tolist())) == want


def test_empty_table(texts):
    assert pack(texts([]), RANKS).count() == 0
