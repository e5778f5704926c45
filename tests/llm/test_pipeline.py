"""Each stage acts on what the stage before it kept."""

from __future__ import annotations

import pytest

import corpus_pipeline
from made_text import prose


def test_stages(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    # The credential is made up for the test.
    secret = "token = 0123456789abcdef0123"
    kept = [(i, prose(i, 80) + (f" {secret} end" if i % 4 == 0 else ""), "en", f"s{i % 3}", 1) for i in range(60)]
    gone = [(100, None, "en", "s0", 1), (101, "123", None, None, 1), (102, prose(1, 80), "en", "s1", 1)]
    docs = spark.createDataFrame(kept + gone, schema)
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language id"](spark, docs, "")
    assert known.columns == docs.columns and known.count() == 61
    single = stages["near copies"](spark, known, "")
    assert single.columns == docs.columns and single.count() == 60
    clean = stages["secrets"](spark, single, "")
    assert clean.where("text like '%0123%'").count() == 0
    assert clean.where("text like '%[secret] end'").count() == 15
    mixed = stages["source mix"](spark, clean, "")
    assert mixed.columns == docs.columns
    assert 1.3 * 60 < mixed.count() < 1.7 * 60
    assert stages["packing"](spark, mixed, "").count() == mixed.count()


def test_whole_run(spark, tmp_path):
    """From raw documents to sequences: junk and copies go, secrets too, and every label is filled."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    german = lambda i: " ".join(w + "ß" for w in prose(i, 80).split())
    rows = [(i, prose(i, 80), "en" if i % 5 else None, "s", 1) for i in range(40)]
    rows += [(100 + i, german(i), "de" if i % 5 else None, "s", 1) for i in range(40)]
    # The credential is made up for the test.
    rows += [(200, None, None, "s", 1), (201, prose(3, 80), "en", "s", 1), (202, "password = 0123456789abcdef0123", "en", "s", 1)]
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    named = dict(corpus_pipeline.STAGES)["language id"](spark, docs, "").where("doc_id % 5 = 0 and doc_id < 200")
    assert {r["doc_id"]: r["lang"] for r in named.collect()} == {
        i: "en" if i < 100 else "de" for i in [*range(0, 40, 5), *range(100, 140, 5)]
    }
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) <= {r[0] for r in rows} - {200, 201}
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert len(packed) == pytest.approx(1.5 * 81, abs=2)  # each use of a document is a piece


def test_repeated_and_missing_ids(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, uses string, col string"
    texts = [prose(i, 60) for i in range(4)]
    ids = [(1, 0), (1, 0), (1, 1), (2, 1), (None, 2), (None, 2), (3, 2), (None, 3)]
    docs = spark.createDataFrame([(i, texts[t], "en", None, 1, "u", "c") for i, t in ids], schema)
    stages = dict(corpus_pipeline.STAGES)
    single = stages["near copies"](spark, docs, "")
    assert single.columns == docs.columns
    kept = {(r["doc_id"], r["text"]) for r in single.collect()}
    assert kept == {(1, texts[0]), (1, texts[1]), (3, texts[2]), (None, texts[3])} and single.count() == 4
    mixed = stages["source mix"](spark, single, "")
    assert mixed.columns == docs.columns and mixed.count() == 6  # one and a half times four
    assert stages["source mix"](spark, docs.limit(0), "").count() == 0


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "\u00e9", None), (3, None, None), (4, "123 !", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = dict(corpus_pipeline.STAGES)["language id"](spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2}
