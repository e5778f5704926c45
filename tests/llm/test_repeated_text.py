"""Removed bytes equal those found by counting every long string."""

from __future__ import annotations

from collections import Counter

import pytest

from made_text import prose
from streakwise.llm import repeated_text
from streakwise.llm.repeated_text import SPAN, without_repeats


def plain(texts):
    """Kept bytes of each text by counting all strings of ``SPAN`` bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + SPAN] for b in raw for i in range(len(b) - SPAN + 1))
    kept = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - SPAN + 1):
            if seen[b[i : i + SPAN]] > 1:
                gone[i : i + SPAN] = b"\x01" * SPAN
        kept.append((bytes(c for c, g in zip(b, gone, strict=True) if not g), bytes(gone).replace(b"\x00", b" ").split()))
    return [(len(b), len(b) - len(k), len(s), k) for b, (k, s) in zip(raw, kept, strict=True)]


def odd_texts():
    shared, long_ = prose(1, 90), prose(2, 400)
    edited = long_.replace(long_[900:903], "é", 1)
    return [
        None,
        "",
        "short",
        long_,
        long_,
        edited,
        long_[700:1500],
        *(f"{prose(10 + i, 40)} {shared} {prose(50 + i, 40)}" for i in range(12)),
        *(f"{prose(90 + i, 40)} {shared[:SPAN - 1]}| {prose(130 + i, 40)}" for i in range(3)),
        "a" * 1300,
        "ab" * 500 + "c" + "ab" * 300,
        prose(3, 100) + prose(4, 100) + prose(3, 100),
    ]


@pytest.mark.parametrize("part", [repeated_text.PART, 3])
def test_equals_counting_every_string(texts, monkeypatch, part):
    monkeypatch.setattr(repeated_text, "PART", part)  # 3: also groups that are dealt to several tasks
    rows = odd_texts()
    got = without_repeats(texts([(i, t, "x") for i, t in enumerate(rows)], ", kept string")).orderBy("doc_id")
    want = plain(rows)
    for row, expected in zip(got.collect(), want, strict=True):
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == expected, row["doc_id"]


def test_repeated_rows_and_empty_table(texts):
    rows = [(1, prose(1, 200))] * 2 + [(None, prose(2, 200))]
    got = without_repeats(texts(rows)).orderBy("doc_id").collect()
    assert [r["n_removed"] == r["n_bytes"] for r in got] == [False, True, True]
    assert without_repeats(texts([])).count() == 0
