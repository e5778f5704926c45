"""Ranked lexical search: the best documents for each of a set of search texts."""

from __future__ import annotations

import heapq
import math
import struct
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.llm import staging

RESULTS = 20
ITEM_BYTES = 1 << 20  # search texts handled in one pass; tasks get no more of them than this
CELLS = 1 << 22  # numbers in a table of terms by classes that is scored at once

# Letters and digits stay, capitals as small letters; other ASCII characters part terms.
FOLDED = bytes(
    code if code >= 0x80 or chr(code).isalnum() else ord(" ") for code in bytes(range(256)).lower()
)


def terms(text: str) -> list[bytes]:
    """All terms of a text, in order: runs of ASCII letters and digits and of any other characters."""
    return text.encode().translate(FOLDED).split()


def _bags(vocabulary: dict[bytes, int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch["text"]:
                found = terms(text)
                counts = Counter(map(vocabulary.get, found))
                counts.pop(None, None)
                sizes.append(len(found))
                bags.append(struct.pack(f"<{2 * len(counts)}I", *chain.from_iterable(sorted(counts.items()))))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": sizes, "bag": bags})

    return run


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and (term, count) pairs of packed bags."""
    values = bags.to_pylist()
    pairs = np.frombuffer(b"".join(values), "<u4").reshape(-1, 2).astype("i8")
    return np.repeat(np.arange(len(values)), [len(v) // 8 for v in values]), pairs


def _holders(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, "i8")
        for batch in batches:
            total += np.bincount(_pairs(batch["bag"])[1][:, 0], minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "documents"])

    return run


def _best(items: Sequence[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, results: int):
    """Score classes for all items and give the best documents of the task's classes.

    ``items`` holds the terms of each item and how often it has them.
    """
    width = max(1, CELLS // max(1, len(weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in items]  # (-score, without id, id, all ids) of classes
        for batch in batches:
            for at in range(0, batch.num_rows, width):
                part = batch.slice(at, width)
                row, pairs = _pairs(part["bag"])
                term, count = pairs.T
                value = 1_000_000_000 * count // (1000 * count + 12 * part["m"].to_numpy()[row])
                table = np.zeros((len(weights), part.num_rows), "i8")
                table[term, row] = weights[term] * value
                for kept, (own, times) in zip(best, items, strict=True):
                    scores = times @ table[own]
                    least = -kept[-1][0] if len(kept) == results else 1
                    if len(scores) > results:
                        least = max(least, np.partition(scores, -results)[-results])
                    found = np.flatnonzero(scores >= least)
                    if len(found):
                        ids = part["ids"].take(pa.array(found)).to_pylist()
                        new = [(-int(scores[i]), x[0] is None, x[0] or 0, x) for i, x in zip(found, ids)]
                        kept[:] = heapq.nsmallest(results, chain(kept, new), key=lambda c: c[:3])
        rows = []
        for item, kept in enumerate(best):
            members = ((score, i is None, i or 0) for score, _, _, ids in kept for i in ids)
            rows += [(item, None if no_id else i, -score) for score, no_id, i in heapq.nsmallest(results, members)]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))],
            names=["item", "doc_id", "score"],
        )

    return run


def _search(docs: DataFrame, items: list, results: int) -> DataFrame:
    """The best documents for items whose texts fit in each task."""
    spark = docs.sparkSession
    counts = [Counter(terms(item["text"])) for item in items]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*counts)))}
    bags = staging.staged(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
            _bags(vocabulary), "doc_id long, size long, bag binary"
        )
    )
    total, words = bags.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), "i8")
    held = bags.select("bag").mapInArrow(_holders(len(vocabulary)), "term long, documents long")
    for term, documents in held.groupBy("term").agg(F.sum("documents")).collect():
        holders[term] = documents
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holders.tolist()], "i8")

    # Documents with equal counts and equal m score alike.  The digest brings
    # them together, and the counts themselves decide.
    alike = ["digest", "bag", "m"]
    length = F.expr(f"75 + 25 * cast(size as decimal(20, 0)) * {total} div {max(words, 1)}")
    classes = (
        bags.where(F.octet_length("bag") > 0)
        .withColumn("m", length)
        .withColumn("digest", F.xxhash64("bag", "m"))
        .withColumn("place", F.row_number().over(Window.partitionBy(alike).orderBy(F.asc_nulls_last("doc_id"))))
        .where(F.col("place") <= results)  # no item can have more of them
        .groupBy(alike)
        .agg(F.sort_array(F.collect_list(F.struct("place", "doc_id"))).alias("members"))
        .select("bag", "m", F.col("members.doc_id").alias("ids"))
    )
    queries = [
        (np.array([vocabulary[t] for t in count], "i8"), np.array(list(count.values()), "i8")) for count in counts
    ]
    found = classes.mapInArrow(_best(queries, weights, results), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(n, item["item_id"]) for n, item in enumerate(items)], "item int, item_id long")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= results)
        .join(names, "item")
        .select("item_id", "rank", "doc_id", "score")
    )


def best_documents(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for each search text.

    A document scores for each term of the item that it holds: more for rare
    terms and for repeated ones, less the longer it is.  Documents that hold
    an item's terms equally often and are about equally long score alike, so
    each such class is scored once and then opened in the order of ids.

    Null texts hold no term.  Repeated documents count each; a repeated item
    with the same id and text is one item.  Documents without an id come last
    among equal scores.  Items without results have no row.  Other columns
    are ignored.

    Search texts are taken in blocks of about ``ITEM_BYTES``, each a pass over
    all documents, so what tasks are sent stays bounded however many there are.
    """
    items = items.select("item_id", "text").where(F.length("text") > 0).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / ITEM_BYTES))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        part = _search(docs, items.where(block == number).collect(), results)
        found = part if found is None else found.union(part)
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each text of the ``benchmark`` table."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return best_documents(staging.documents(spark, data_dir), items)


# The same result with every document scored for every item that shares a term.
BENCHMARK_SEARCH_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS number, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
size AS (SELECT count(*) AS total, sum(len(terms)) AS words FROM docs WHERE len(terms) > 0),
uses AS (
    SELECT number, doc_id, term, len(terms) AS n, count(*) AS tf
    FROM (SELECT *, unnest(terms) AS term FROM docs) GROUP BY number, doc_id, term, n
),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(total) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM uses, size GROUP BY term
),
items AS (
    SELECT item_id, text, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
),
scored AS (
    SELECT item_id, text, number, doc_id,
           sum(w * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * total // words))))::BIGINT AS score
    FROM items JOIN uses USING (term) JOIN weights USING (term), size
    GROUP BY item_id, text, number, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""
