"""The source audit equals SQL that lays out every term for every source."""

from __future__ import annotations

import random

import duckdb
import pytest

from sql_compare import same_rows
from streakwise.llm import source_divergence as audit


def compare(docs, con) -> int:
    """Rows of the audit, which must equal those of the SQL over the view ``documents``."""
    found = audit.divergence(docs)
    rows, want = found.collect(), con.execute(audit.SOURCE_DIVERGENCE_SQL)
    problem = same_rows(rows, found.columns, want.fetchall(), [d[0] for d in want.description], tol=0)
    assert not problem, problem
    return len(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_equals_sql_on_tables(spark, data_root, folder):
    con = duckdb.connect()
    path = f"{data_root}/{folder}/documents.parquet"
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    assert compare(spark.read.parquet(path), con) > 100


@pytest.mark.parametrize("slice_bytes", [1, 200, 1 << 23])
def test_equals_sql_on_made_up_rows(spark, monkeypatch, slice_bytes):
    """Long words with equal beginnings, neighbours without a space between, nulls and repeated rows."""
    monkeypatch.setattr(audit, "SLICE_BYTES", slice_bytes)
    draw = random.Random(4)
    words = ["a", "A", "é", "abcdefgh", "abcdefghi", "Abcdefghabcdefgh", "abcdefghabcdefgi", "ÉÉ", "x" * 40, "naïve"]
    rows = [
        (n % 90, draw.choice(["en", "de", None]), draw.choice(["s", "t", "", None]),
         "".join(draw.choice(words) + draw.choice([" ", "1", "\n"]) for _ in range(draw.randint(0, 12))).strip())
        for n in range(200)
    ]
    rows += [(1, "fr", "only", None), (2, "fr", "other", ""), (3, "it", "one", "a b c"), (None, None, None, None)]
    schema = "doc_id long, lang string, source string, text string"
    docs = spark.createDataFrame(rows, schema)
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, lang VARCHAR, source VARCHAR, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", rows)
    assert compare(docs.withColumnsRenamed({"doc_id": "term"}), con) > 20


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert audit.divergence(empty).count() == 0
