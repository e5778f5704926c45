"""How the wording of each source differs from that of its language's other sources."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.llm import staging

SLICE_BYTES = 1 << 23  # text sorted at once; a longer document is sorted alone
KEY_BYTES = 8  # letters compared in one pass
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000  # shares are whole numbers of billionths


def sort_pointers(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Number the runs of equal words, given where words start and end and a first division into runs.

    A multikey quicksort by eight letters at a time: each pass sorts the
    pointers of every run by their next letters, and only words with letters
    left take part in the next pass.  ``letters`` must be padded by eight.
    """
    run, numbered = run.astype("i8"), int(run.max(initial=0)) + 1
    windows = np.lib.stride_tricks.sliding_window_view(letters, KEY_BYTES)
    left, at = np.arange(len(starts)), starts
    while len(left):
        beyond = np.maximum(KEY_BYTES - (ends[left] - at), 0).astype("u8") * 8  # bits behind the word's end
        key = windows[at].view(">u8").ravel().astype("u8")
        key = np.where(beyond < 64, key >> beyond << beyond, 0)
        order = np.lexsort((key, run[left]))
        key, own = key[order], run[left[order]]
        new = np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]))
        run[left[order]] = numbered + np.cumsum(new)
        numbered += len(left) + 1
        more = ends[left] - at >= KEY_BYTES
        left, at = left[more], at[more] + KEY_BYTES
    return run


def word_runs(text: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each group's distinct words in the documents that ``bounds`` cut ``text`` into.

    Gives the words' letters in one buffer, where each ends in it, its group,
    the documents that hold it, and how often they do.
    """
    letters = np.append(text, np.zeros(KEY_BYTES, "u1"))
    letters += ((letters >= ord("A")) & (letters <= ord("Z"))).view("u1") * np.uint8(32)
    inside = (letters >= 0x80) | ((letters >= ord("a")) & (letters <= ord("z")))
    # A word starts at a letter behind none, or where its document starts.
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = bounds[(bounds > 0) & (bounds < len(text))]
    starts[borders], ends[borders - 1] = inside[borders], inside[borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1

    document = np.searchsorted(bounds, starts, side="right") - 1
    run = sort_pointers(letters, starts, ends, group[document])
    order = np.argsort(run, kind="stable")  # a run's documents stay in order
    run, document = run[order], document[order]
    changes = np.append(np.zeros(0, bool) if len(run) == 0 else True, run[1:] != run[:-1])
    first = np.flatnonzero(changes)
    again = np.append(False, (run[1:] == run[:-1]) & (document[1:] == document[:-1]))
    uses = np.diff(first, append=len(run))
    documents = uses - np.diff(np.append(0, np.cumsum(again))[np.append(first, len(run))])
    begin, length = starts[order[first]], (ends - starts)[order[first]]
    places = np.cumsum(length)
    words = letters[np.repeat(begin - places + length, length) + np.arange(length.sum())]
    return words, places, group[document[first]], documents, uses


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        sources = max(1, len(source.dictionary))
        group = lang.indices.to_numpy().astype("i8") * sources + source.indices.to_numpy()
        text = batch["text"].cast(pa.large_binary())
        _, offsets, letters = text.buffers()
        bounds = np.frombuffer(offsets, "i8")[text.offset : text.offset + len(text) + 1]
        letters = np.frombuffer(letters or b"", "u1")
        at = 0
        while at < len(text):  # whole documents, as many as fit in a slice
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1)
            own = bounds[at : end + 1]
            words, places, which, documents, uses = word_runs(
                letters[own[0] : own[-1]], own - own[0], group[at:end]
            )
            terms = pa.LargeStringArray.from_buffers(
                len(places), pa.py_buffer(np.append(0, places).astype("i8")), pa.py_buffer(words)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(which // sources)),
                    source.dictionary.take(pa.array(which % sources)),
                    terms.cast(pa.string()),
                    pa.array(documents, pa.int64()),
                    pa.array(uses, pa.int64()),
                ],
                names=["lang", "source", "term", "documents", "uses"],
            )
            at = end


def term_uses(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``documents`` that hold it there and its ``uses``.

    A term is a run of ASCII letters, taken as lower case, and characters
    beyond ASCII.  Words are never copied or shuffled one by one: each task
    sorts pointers to where they start in its texts and hands on one row for
    each run of equal ones.  Nulls count as empty text.
    """
    filled = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    runs = filled.mapInArrow(_runs, "lang string, source string, term string, documents long, uses long")
    return runs.groupBy("lang", "source", "term").agg(
        F.sum("documents").alias("documents"), F.sum("uses").alias("uses")
    )


def _share(uses: str, total: str, terms: str) -> Column:
    """A term's share in billionths, as if each term had been used once more; exact for any count."""
    return F.expr(f"1 + {SCALE} * cast({uses} + 1 as decimal(20, 0)) div ({total} + {terms})")


def _excess(own: str, other: str) -> Column:
    """How far one share lies from another, in proportion to the other."""
    return F.expr(f"({own} - {other}) * ({own} - {other}) div {other}")


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the wording of every source with its language.

    Terms in fewer than ``least_documents`` documents of a language are left
    out.  Rows of part ``pair`` give a source's distance from each other
    source of the language, summed over all terms; rows of part ``term`` give
    the ``top`` terms that a source uses more than its language does.  Both
    are ranked, the largest value first.  Null languages and sources count as
    empty text, repeated rows as documents of their own, and other columns
    are ignored.

    A pair's sum takes every term as unused by both and then corrects it for
    the terms that either uses, so terms are joined only where both use them.
    """
    spark = docs.sparkSession
    everywhere = Window.partitionBy("lang", "term")  # a row for each source
    used = staging.staged(
        term_uses(docs)
        .withColumn("all_documents", F.sum("documents").over(everywhere))
        .withColumn("all_uses", F.sum("uses").over(everywhere))
        .where(F.col("all_documents") >= least_documents)
        .select("lang", "source", "term", "uses", "all_uses")
    )
    terms = used.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("uses").alias("all_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    groups = staging.staged(
        sources.join(terms, "lang", "left")
        .join(totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "all_total", "total"])
        .withColumn("unused", F.when(F.col("terms") > 0, _share("0", "total", "terms")))
    )
    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share("uses", "total", "terms"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = (
        shares.withColumn("general", _share("all_uses", "all_total", "terms"))
        .where("share > general")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                _excess("share", "general").alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top)
    )

    def side(table: DataFrame, name: str) -> DataFrame:
        """``table`` with its own columns marked by the side of a pair that they describe."""
        own = [c for c in table.columns if c not in ("lang", "term")]
        return table.withColumnsRenamed({c: f"{name}_{c}" for c in own})

    uses = shares.select("lang", "source", "term", "share", "unused")
    both = (
        side(uses, "a")
        .join(side(uses, "b"), ["lang", "term"])
        .where("a_source != b_source")
        .withColumn(
            "value",
            _excess("a_share", "b_share")
            - _excess("a_share", "b_unused")
            - _excess("a_unused", "b_share")
            + _excess("a_unused", "b_unused"),
        )
        .select("lang", "a_source", "b_source", "value")
    )
    pairs = side(groups.select("lang", "source", "unused", "terms"), "a").join(
        side(groups.select("lang", "source", "unused"), "b"), "lang"
    ).where("a_source != b_source")
    # Terms of one source with the same share differ from the other's unused ones alike.
    alike = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("number"))
    change = lambda own, other: F.col("number") * (_excess(own, other) - _excess("a_unused", "b_unused"))
    from_a = pairs.join(side(alike, "a").withColumnRenamed("a_number", "number"), ["lang", "a_source"])
    from_b = pairs.join(side(alike, "b").withColumnRenamed("b_number", "number"), ["lang", "b_source"])
    parts = [
        both,
        pairs.withColumn("value", F.coalesce(F.col("a_terms") * _excess("a_unused", "b_unused"), F.lit(0))),
        from_a.withColumn("value", change("a_share", "b_unused")),
        from_b.withColumn("value", change("a_unused", "b_share")),
    ]
    columns = ["lang", "a_source", "b_source", "value"]
    summed = spark.createDataFrame([], both.schema)
    for part in parts:
        summed = summed.union(part.select(columns))
    distant = (
        summed.groupBy("lang", F.col("a_source").alias("source"), F.col("b_source").alias("item"))
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", F.row_number().over(ranked))
    )
    return distant.union(typical)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's wording differs from its language, over all documents."""
    return divergence(staging.documents(spark, data_dir))


# The same result with every term of a language laid out for every source.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
words AS (SELECT number, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT number) >= 3),
size AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source, false AS whole FROM docs UNION ALL SELECT DISTINCT lang, '', true FROM docs),
uses AS (
    SELECT lang, source, false AS whole, term, count(*) AS n FROM words GROUP BY ALL
    UNION ALL SELECT lang, '', true, term, count(*) FROM words GROUP BY ALL
),
filled AS (
    SELECT g.lang, g.source, g.whole, k.term, coalesce(u.n, 0) AS n
    FROM groups g JOIN kept k ON k.lang = g.lang
    LEFT JOIN uses u ON u.lang = g.lang AND u.source = g.source AND u.whole = g.whole AND u.term = k.term
),
shares AS (
    SELECT f.*, (1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER (PARTITION BY f.lang, source, whole) + v))::HUGEINT AS p
    FROM filled f JOIN size s ON s.lang = f.lang
),
pair AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source AND NOT a.whole AND NOT b.whole
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS other, sum((x.p - y.p) * (x.p - y.p) // y.p) AS value
        FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND NOT x.whole AND NOT y.whole
        GROUP BY ALL
    ) d ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
),
term AS (
    SELECT x.lang, x.source, 'term' AS part, x.term AS item, (x.p - y.p) * (x.p - y.p) // y.p AS value
    FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND NOT x.whole AND y.whole
    WHERE x.n > 0 AND x.p > y.p
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM (SELECT * FROM pair UNION ALL SELECT * FROM term)
QUALIFY part = 'pair' OR rank <= 200
"""
