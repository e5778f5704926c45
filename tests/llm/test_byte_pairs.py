"""Token ids and decoded texts equal those of the tokenizer file's own library."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from made_text import prose
from streakwise.llm.byte_pairs import Merges, encode_documents, round_trip, text_of

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LETTERS = "aaabeilnorst'sre dz0 <|>é́ΩßΣİ한\U0001f600\x1c\x85　"
ODD = [
    None,
    "",
    " \n\t ",
    "an <|endoftext|><|startoftext|> inside, an <|ENDOFTEXT|> too",
    "café café     x\u0085y it's",
    "x" + " " * 100_000 + "y",
    "a" * 100_001,
    "ab" * 50_000,
    prose(1, 30_000),
]


def random_texts(count: int) -> list[str]:
    """Texts of few different letters, so that merges compete."""
    draw = random.Random(5)
    few = lambda: draw.sample("abcdefghijklmnopqrstuvwxyz", draw.randint(1, 4))
    return ["".join(draw.choices(draw.choice([LETTERS, few()]), k=draw.randint(1, 60))) for _ in range(count)]


def test_ids_and_texts_equal_the_library(texts):
    rows = [*ODD, *ODD, *random_texts(4_000)]
    docs = texts([(i, t, 7) for i, t in enumerate(rows)], ", ids int")
    encoded = encode_documents(docs, VOCABULARY).withColumns(
        {"decoded": text_of(F.col("ids"), VOCABULARY), "both": round_trip(F.col("text"), VOCABULARY)}
    )
    got = {r["doc_id"]: r for r in encoded.collect()}
    assert all((r["ids"], r["decoded"]) == tuple(r["both"]) for r in got.values())
    library = Tokenizer.from_file(VOCABULARY)
    for number, text in enumerate(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[number]["ids"], "<u4").tolist() == ids
        assert got[number]["n_tokens"] == len(ids)
        assert got[number]["decoded"] == library.decode(ids, skip_special_tokens=False)


def merged(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Plain byte-pair merging: always the earliest merge, and of equal ones the leftmost."""
    parts = [*word[:-1], word[-1] + "."]
    while pairs := [(merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]:
        _, at = min(pairs)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def test_made_up_merges_equal_plain_merging():
    draw = random.Random(3)
    for _ in range(60):
        tokens, merges = [*"abc", "a.", "b.", "c."], []
        for _ in range(12):
            left, right = draw.choice(tokens), draw.choice(tokens)
            if not left.endswith(".") and left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        encode = Merges({token: i for i, token in enumerate(tokens)}, merges, ".").encode
        for _ in range(50):
            word = "".join(draw.choices("abc", k=draw.randint(1, 12)))
            got = np.frombuffer(encode(word + "\0"), "<u4")
            assert [tokens[i] for i in got] == merged(word, merges), (word, merges)


def test_empty_table(texts):
    assert encode_documents(texts([]), VOCABULARY).count() == 0
