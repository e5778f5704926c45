"""Components equal those of comparing every pair of fingerprints."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from made_text import prose
from streakwise.llm.components import components
from streakwise.llm.near_copies import links, near_copies, simhash


def plain_simhash(text: str) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_simhash():
    odd = ["", " \n", "One", "one TWO", "a b c d", "ÉtÉ  x Y", prose(1, 500), "same " * 3000]
    assert [simhash(t) for t in odd] == [plain_simhash(t) for t in odd]


def test_links_join_what_all_pairs_join(spark):
    draw = random.Random(5)
    values = set()
    for _ in range(60):  # groups whose members drift apart bit by bit
        value = draw.getrandbits(64)
        for _ in range(draw.choice([1, 3, 40])):
            values.add(value)
            for _ in range(draw.randint(1, 5)):
                value ^= 1 << draw.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = links(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in found)
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert roots(signed, found) == roots(signed, pairs)


def test_long_chains_end_at_their_smallest_node(spark):
    chain = list(range(-200, 200))
    random.Random(2).shuffle(chain)
    rows = [*zip(chain, chain[1:], strict=False), (900, 901), (901, 900), (7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {n: -200 for n in chain} | {900: 900, 901: 900}


def test_documents(texts):
    text = prose(3, 400)
    rows = [(9, text), (4, text + " end"), (4, text + " end"), (8, prose(4, 300)), (2, None), (1, ""), (7, " ")]
    got = near_copies(texts([(*r, 0) for r in rows], ", fp int")).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["component_id"]) for r in got] == [
        (1, 1), (2, 1), (4, 4), (4, 4), (7, 1), (8, 8), (9, 4)
    ]
    assert near_copies(texts([])).where(F.lit(True)).count() == 0
