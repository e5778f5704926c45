"""Ranked search equals SQL that scores every document for every item."""

from __future__ import annotations

import random

import duckdb
import pytest

from sql_compare import same_rows
from streakwise.llm import ranked_search as search


def compare(found, con) -> int:
    rows, want = found.collect(), con.execute(search.BENCHMARK_SEARCH_SQL)
    problem = same_rows(rows, found.columns, want.fetchall(), [d[0] for d in want.description], tol=0)
    assert not problem, problem
    return len(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_equals_sql_on_tables(spark, data_root, folder):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{folder}/{table}.parquet')")
    assert compare(search.benchmark_search(spark, f"{data_root}/{folder}"), con) > 100


@pytest.mark.parametrize("item_bytes, cells", [(1 << 20, 1 << 22), (40, 1)])
def test_equals_sql_on_made_up_rows(spark, monkeypatch, item_bytes, cells):
    """Many equal bags, repeated and missing ids, nulls; also in small blocks."""
    monkeypatch.setattr(search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(search, "CELLS", cells)
    draw = random.Random(2)
    words = ["Sun", "sun", "été", "x1", "of", "of", "of", "moon", "rare"]
    text = lambda most: draw.choice([" ", "-", "\n"]).join(draw.choices(words, k=draw.randint(0, most)))
    docs = [(draw.choice([None, *range(150)]), text(6)) for _ in range(300)]
    docs += [(7, None), (None, None), (8, "sun " * 30_000), (1 << 60, "moon"), ((1 << 60) + 1, "moon")]
    items = [(n, text(5)) for n in range(12)] + [(3, "sun sun"), (3, "sun sun"), (90, None), (91, "absent")]
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", docs)
    con.execute("CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", items)
    found = search.best_documents(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int"),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int"),
    )
    assert compare(found, con) > 100


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a text")], "item_id long, text string")
    assert search.best_documents(docs, items).count() == 0
    assert search.best_documents(items.toDF("doc_id", "text"), items.limit(0)).count() == 0
