"""Vector search finds at least nine tenths of the true neighbours, with exact scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from streakwise.llm import vector_search
from streakwise.llm.vector_search import search

SCHEMA = "vec_id long, vector array<float>"


def ask(spark, rows, k=20):
    found = search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k).collect()
    near = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        near.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(near[r["query_id"]])
    return near


def test_recall_with_unequal_lengths(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 100)
    draw = np.random.default_rng(1)
    table = (draw.standard_normal((3000, 48)) * draw.uniform(0.5, 2, (3000, 1))).astype("f4").astype("f8")
    near = ask(spark, [(i, v.tolist()) for i, v in enumerate(table)])
    hits = []
    for q in range(0, 3000, 20):
        scores = table @ table[q]
        scores[q] = -np.inf
        hits.append(len({v for v, _ in near[q]} & set(np.argsort(-scores)[:20].tolist())) / 20)
        assert all(abs(s - scores[v]) < 1e-9 for v, s in near[q])
    assert np.mean(hits) >= 0.9


def test_equal_vectors_and_unusable_ones(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0]]
    rows = [(i, [3.0, 4.0]) for i in range(100)] + [(100, [1.0, 0.0])] + [(120 + 20 * i, v) for i, v in enumerate(odd)]
    near = ask(spark, [*rows, *rows[:3]])
    assert set(near) == {0, 20, 40, 60, 80, 100}
    assert near[0] == [(i, 25.0) for i in range(1, 21)]
    assert near[20] == [(i, 25.0) for i in range(20)]
    assert near[100] == [(i, 3.0) for i in range(20)]


def test_small_and_empty_tables(spark):
    assert ask(spark, [(0, [1.0]), (1, [2.0]), (2, [-1.0])]) == {0: [(1, 2.0), (2, -1.0)]}
    assert ask(spark, [(0, [1.0])]) == {}
    assert ask(spark, []) == {}


def test_one_long_vector_hides_no_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 100)
    table = np.random.default_rng(2).standard_normal((2000, 48))
    table[7] *= 100
    near = ask(spark, [(i, v.tolist()) for i, v in enumerate(table.astype("f4").astype("f8"))])
    hits = []
    for q in range(0, 2000, 20):
        scores = table @ table[q]
        scores[q] = -np.inf
        hits.append(len({v for v, _ in near[q]} & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("block", [4, 4096])
def test_few_unrelated_vectors_are_all_found(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    near = ask(spark, [(i, row.tolist()) for i, row in enumerate(np.eye(64)[:21])])
    assert near == {q: [(i, 0.0) for i in range(21) if i != q] for q in (0, 20)}


def test_equal_scores_go_to_the_smallest_ids(spark):
    bits = (np.arange(1, 1001)[:, None] >> np.arange(10)) & 1
    table = np.hstack([np.ones((1000, 1)), bits])
    table[0] = [1] + [0] * 10  # scores one with every row
    order = np.random.default_rng(3).permutation(1000)
    near = ask(spark, [(int(i), table[i].tolist()) for i in order])
    assert near[0] == [(i, 1.0) for i in range(1, 21)]
    for q in range(0, 1000, 100):
        scores = table @ table[q]
        want = [i for i in np.lexsort((np.arange(1000), -scores)) if i != q][:20]
        assert near[q] == [(i, scores[i]) for i in want]
