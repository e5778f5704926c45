"""License notices are found in whole texts, also with small changes."""

from __future__ import annotations

from made_text import prose
from streakwise.llm.license_scan import NOTICES, bands_needed, scan


def test_every_notice_is_found_anywhere(texts):
    rows = [
        (i, f"{prose(i, 50 * i)}\n{notice.upper()}! {prose(i + 50, 30)}") for i, notice in enumerate(NOTICES.values())
    ]
    got = {r["doc_id"]: r for r in scan(texts(rows)).collect()}
    assert [got[i]["license"] for i in range(len(NOTICES))] == list(NOTICES)
    assert all(r["containment"] == 1 for r in got.values())


def test_long_notices_may_differ_a_little(texts):
    words = NOTICES["MIT permission"].split()
    added = " ".join([*words[:-2], "any", *words[-2:]])
    cut = " ".join(words[:12])
    got = scan(texts([(1, f"{prose(1, 77)} {added}"), (2, cut), (3, prose(2, 3000))])).collect()
    assert [(r["doc_id"], r["license"]) for r in got] == [(1, "MIT permission")]
    assert 0.8 <= got[0]["containment"] < 1


def test_odd_rows(texts):
    mit = NOTICES["MIT"]
    rows = [(1, None, 1), (2, "", 1), (3, mit, 1), (3, mit, 1), (None, mit, 1), (4, f"{mit}. " * 2000, 1)]
    got = scan(texts(rows, ", license int")).collect()
    assert {r["doc_id"] for r in got} == {3, None, 4} and len(got) == 3
    assert scan(texts([])).count() == 0
    assert bands_needed(1.0, 0.5) == 1 and bands_needed() == 8


def test_short_notices_are_found_word_for_word(texts):
    rows = [
        (1, f"{prose(1, 40)} (c) Someone. All rights\nreserved. {prose(2, 9)}"),
        (2, "SPDX-License-Identifier: MIT"),
        (3, "all rights are reserved, overall rights reserved"),
        (4, "All rights reserved. " * 3),
    ]
    got = sorted((r["doc_id"], r["license"], r["containment"], r["word"]) for r in scan(texts(rows)).collect())
    assert got == [(1, "All rights reserved", 1, 42), (2, "MIT SPDX", 1, 0), (4, "All rights reserved", 1, 0)]
    assert scan(texts(rows), {"short": "rights reserved", "none": "?"}).count() == 3
