"""Fingerprints keep their match guarantee and compare neighbours across ranges."""

from __future__ import annotations

import hashlib

from made_text import prose
from streakwise.llm.fingerprints import GRAM, WINDOW, compare_with_edits, decode, encode, splice, winnow


def test_shared_passages_share_a_hash_at_the_same_place():
    passage = prose(1, 40)[: GRAM + WINDOW - 1]
    for seed in range(50):
        before, after = prose(seed, seed + 1), prose(seed + 100, 60)
        positions, hashes = decode(encode(winnow(before + passage + after)))
        others, more = decode(encode(winnow(after + passage + before)))
        shared = {
            (p - len(before), h) for p, h in zip(positions.tolist(), hashes.tolist(), strict=True)
        } & {(p - len(after), h) for p, h in zip(others.tolist(), more.tolist(), strict=True)}
        assert any(0 <= at <= len(passage) - GRAM for at, _ in shared)


def test_equal_hashes_pick_the_rightmost():
    positions, _ = decode(encode(winnow("a" * 200)))
    assert positions.tolist() == list(range(WINDOW - 1, 200 - GRAM + 1))


def test_neighbours_and_edits(texts):
    rows = [(3 * i, prose(i % 60, 10 + i % 80)) for i in range(400)] + [(None, "no id"), (5, None), (6, ""), (7, "x")]
    got = {r["doc_id"]: r for r in compare_with_edits(texts(rows).repartition(5)).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert len(got) == len({r[0] for r in rows})
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        if doc_id == 6:
            continue  # two rows have this id
        text, following = text or "", following or ""
        edited = splice(text, following)
        row = got[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == encode(winnow(text))
        assert row["edited_fingerprint"] == encode(winnow(edited))
        assert 0 <= row["near_next"] <= 1 and 0 <= row["near_edited"] <= 1


def test_single_row_and_empty_table(texts):
    (row,) = compare_with_edits(texts([(4, "abcdef")])).collect()
    assert row["near_next"] == 1.0 and row["edited_sha256"] == hashlib.sha256(b"abcabc").hexdigest()
    assert compare_with_edits(texts([])).count() == 0
