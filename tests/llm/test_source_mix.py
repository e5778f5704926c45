"""Mixes meet their targets, repeat as little as possible and agree when run again."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from streakwise.llm.source_mix import mix, mix_by_source, route, share_targets, word_count


def test_what_full_sources_leave_is_shared_again():
    sizes = {"a": 100, "b": 1000, "c": 1000}
    assert share_targets(sizes, {"a": 3, "b": 1, "c": 2}, 1500, 2) == pytest.approx(
        {"a": 200, "b": 1300 / 3, "c": 2600 / 3}
    )
    assert share_targets({"a": 1}, {"a": 1}, 10, 2) == {"a": 2}
    assert share_targets({}, {}, 0, 2) == {}


def test_overlapping_sources_repeat_only_what_they_must():
    capacity = {("a",): 100, ("a", "b"): 100, ("b",): 10}
    flows = route(capacity, {"a": 100, "b": 110})
    assert flows == {("a",): {"a": 100}, ("a", "b"): {"b": 100}, ("b",): {"b": 10}}
    flows = route(capacity, {"a": 150, "b": 110})  # 260 words wanted, 210 there
    assert sum(flows["a",].values()) + sum(flows["a", "b"].values()) + sum(flows["b",].values()) == 260
    assert all(sum(f.values()) <= 2 * capacity[p] for p, f in flows.items())
    assert route({("a",): 5}, {"a": 50}) == {("a",): {"a": 10}}


def test_mix_meets_targets_and_agrees_again(spark):
    names = ["b", "a", None, "é", "big"]
    rows = [(i, names[i % 5] if i % 3 else "big", (i * 37) % 90, "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string").drop("target")
    mixed = mix_by_source(docs)
    got = mixed.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("n")
    )
    rows = got.collect()
    assert len(rows) == 5
    assert all(abs(r["taken"] - r["target"]) <= 1 and r["target"] <= 2 * r["n"] for r in rows)
    assert sum(r["target"] for r in rows) == pytest.approx(1.5 * sum(r["n"] for r in rows))
    assert mixed.where("taken > 2 * size or taken < 0").count() == 0
    again = mix_by_source(docs.repartition(7))
    assert mixed.select("doc_id", "taken").exceptAll(again.select("doc_id", "taken")).count() == 0


def test_repeated_and_missing_ids_agree_again(spark):
    rows = [(i % 7 or None, "ab"[i % 2], (i * 37) % 90) for i in range(4000)]
    runs = []
    for parts in (1, 5):
        docs = spark.createDataFrame(rows[::parts] + [r for i, r in enumerate(rows) if i % parts], "doc_id long, source string, size long")
        runs.append(mix_by_source(docs.repartition(parts)).select("doc_id", "source", "size", "taken"))
    assert runs[0].exceptAll(runs[1]).count() == 0 and runs[0].agg(F.sum("taken")).first()[0] > 0


@pytest.mark.parametrize("seed", range(40))
def test_flow_is_the_cheapest(seed):
    """Every way to share a few words among two sources, compared by words given and then by cost."""
    draw = random.Random(seed)
    patterns = [("a",), ("b",), ("a", "b")]
    capacity = {p: draw.randint(0, 3) for p in patterns}
    quotas = {"a": draw.randint(0, 5), "b": draw.randint(0, 5)}

    def cost(used: dict) -> int:
        """Words used for the second time cost one each, as the first use is free."""
        return sum(max(0, used[p] - capacity[p]) for p in patterns)

    ways = []
    for a, b, to_a, to_b in itertools.product(range(7), repeat=4):
        used = {("a",): a, ("b",): b, ("a", "b"): to_a + to_b}
        if all(used[p] <= 2 * capacity[p] for p in patterns) and a + to_a <= quotas["a"] and b + to_b <= quotas["b"]:
            ways.append((-sum(used.values()), cost(used)))
    flows = route(capacity, quotas)
    used = {p: sum(flows[p].values()) for p in patterns}
    assert (-sum(used.values()), cost(used)) == min(ways)


def test_documents_in_several_sources(spark):
    rows = [(i, 10, s) for i, s in enumerate([["a"], ["a", "b"], ["b", "a"], ["b"], [], None] * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    mixed = mix(docs, {"a": 700, "b": 900})
    assert mixed.count() == 300
    assert mixed.agg(F.sum("taken")).first()[0] == 1600
    assert mixed.where("size(coalesce(sources, array())) = 0 and taken > 0").count() == 0


def test_empty_table_and_word_counts(spark, texts):
    assert mix_by_source(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0
    docs = texts([(0, None), (1, ""), (2, " a b\tc\n"), (3, "x" * 100_000)])
    assert [r[0] for r in docs.orderBy("doc_id").select(word_count(F.col("text"))).collect()] == [0, 0, 2, 1]
