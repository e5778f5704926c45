"""Token counts equal the tokenizer's own, and the cache is filled once."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from made_text import prose
from streakwise.llm.token_counts import count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None,
    "",
    " \n\t ",
    "  Two\n\n words\t",
    "Two words",
    "an <|endoftext|> inside",
    "an <|ENDOFTEXT|> inside",
    "café café     x\u0085y",
    "\U0001f600 12345 it's",
    prose(1, 30_000),
]


def test_counts_equal_the_tokenizer(texts, scratch):
    docs = texts([(i, t, 7) for i, t in enumerate([*ODD, *ODD])], ", n_tokens int")
    got = count_tokens(docs, VOCABULARY, f"{scratch}/{uuid.uuid4().hex}").collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = {
        i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
        for i, t in enumerate([*ODD, *ODD])
    }
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in got} == want


def test_only_new_texts_are_added_to_the_cache(spark, texts, scratch):
    cache = f"{scratch}/{uuid.uuid4().hex}"
    count_tokens(texts([(1, "one text"), (2, "one  text")]), VOCABULARY, cache).collect()
    assert spark.read.parquet(cache).count() == 1
    again = count_tokens(texts([(1, "one text"), (3, "another")]), VOCABULARY, cache)
    assert again.where(F.col("n_tokens") > 0).count() == 2
    assert spark.read.parquet(cache).count() == 2


def test_white_space_counts_where_the_tokenizer_keeps_it(texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = ["a b", "a          b", "a\n\n\tb", " a b"]
    got = count_tokens(texts(list(enumerate(rows))), path, f"{scratch}/{uuid.uuid4().hex}").collect()
    want = {i: len(Tokenizer.from_file(path).encode(text).ids) for i, text in enumerate(rows)}
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want


def test_empty_table(texts, scratch):
    got = count_tokens(texts([]), VOCABULARY, f"{scratch}/{uuid.uuid4().hex}")
    assert got.columns == ["doc_id", "n_bytes", "n_tokens"] and got.count() == 0
