"""The corpus pipeline: from raw documents to packed training sequences.

Each stage gets all documents that the stage before it kept, as a table with
the columns of ``documents``, and its result is written before the next stage
reads it.  A document is told by its id and text together, so null and
repeated ids are no trouble; other columns pass through.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import language_id, near_copies, packing, secret_scan, source_mix, staging


def identity() -> Column:
    """A document's id and text digest; documents without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("digest"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and name the language of the others.

    Null texts and texts without a letter go.  A document that names no
    language gets the predicted one; without any label to learn from, there
    is none to give.
    """
    model = language_id.fit(docs)
    # These are the documents that get a language.  A filter on the prediction would run it twice.
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if model is None:
        return lettered
    found = language_id.identify(lettered, model)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id, once if its row repeats."""
    copies = near_copies.near_copies(docs.select(identity().alias("doc_id"), "text"))
    kept = copies.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key")).distinct()
    single = docs.withColumn("_key", identity()).join(kept, "_key", "left_semi").dropDuplicates(["_key"])
    return single.select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight: documents go, stay, or come twice."""
    sized = staging.staged(
        docs.select(identity().alias("doc_id"), "source", source_mix.word_count(F.col("text")).alias("size"))
    )
    taken = source_mix.mix_by_source(sized).where("taken > 0")
    # The last document of a source is taken in part; it stays if at least half is.
    uses = F.round(F.col("taken") / F.col("size")).cast("int")
    # Repeated rows share a key; each comes as often as the one used most.
    copies = taken.groupBy(F.col("doc_id").alias("_key")).agg(F.max(uses).alias("_uses")).where("_uses > 0")
    used = docs.withColumn("_key", identity()).join(copies, "_key")
    return used.withColumn("_use", F.explode(F.sequence(F.lit(1), "_uses"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token pieces of all documents in training sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(docs, ranks)


STAGES = [
    ("language id", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; stage results go to the shared folder."""
    docs = staging.documents(spark, sf_dir)
    folder = f"{staging.shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
