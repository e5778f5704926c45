"""Token counts of whole texts, kept in a cache of content digests."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import staging

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"
ENCODE_ROWS = 256  # texts given to the tokenizer at once


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(tokenizer_path: str) -> bool:
    """Whether texts that differ only in white space between words have equal tokens."""
    encode = _tokenizer(tokenizer_path).encode
    spaced, plain = (encode(text, add_special_tokens=False).ids for text in (" a \n\t b\r ", "a b"))
    return spaced == plain


def content_digest(text: Column, collapse: bool = True) -> Column:
    """SHA-256 of the text, with ``collapse`` of its words with one space between them.

    For vocabularies whose own normaliser drops white space, so that texts
    that differ only there share one entry.
    """
    if collapse:
        text = F.trim(F.regexp_replace(text, r"[ \t\n\r]+", " "))
    return F.unhex(F.sha2(text, 256))


def _encode(tokenizer_path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            counts: list[int] = []
            texts = batch["text"].tolist()
            for at in range(0, len(texts), ENCODE_ROWS):
                part = texts[at : at + ENCODE_ROWS]
                counts += map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": counts})

    return run


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """Stored counts of one tokenizer version, one row per digest; none where no cache exists yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    # A repeated append leaves equal rows; the minimum reads them as one.
    return (
        stored.where(F.col("tokenizer") == tokenizer)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``docs`` (its ``text`` left out) with ``n_bytes`` and ``n_tokens``.

    Texts are looked up in the cache at ``cache_path`` by the digest of their
    content (normalised where the tokenizer drops white space) and the digest
    of the tokenizer file.  Only distinct
    texts that the cache lacks are encoded, and their counts are appended to
    it.  A null text counts as empty (no bytes, no tokens); repeated rows
    stay repeated; other columns pass through, and columns named like the
    results are replaced.  Special strings inside a text are read as the
    tokenizer does by default.
    """
    version = hashlib.sha256(Path(tokenizer_path).read_bytes()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    digest = content_digest(F.col("text"), drops_white_space(tokenizer_path))
    keyed = docs.withColumn("text", text).withColumn("_digest", digest)
    spark = docs.sparkSession
    misses = (
        keyed.select(F.col("_digest").alias("digest"), "text")
        .join(read_cache(spark, cache_path, version), "digest", "left_anti")
        .dropDuplicates(["digest"])
    )
    (
        misses.mapInPandas(_encode(tokenizer_path), "digest binary, n_tokens long")
        .withColumn("tokenizer", F.lit(version))
        .select("digest", "tokenizer", "n_tokens")
        .write.mode("append")
        .parquet(cache_path)
    )
    counts = read_cache(spark, cache_path, version).withColumnRenamed("digest", "_digest")
    return (
        keyed.withColumn("n_bytes", F.octet_length("text").cast("long"))
        .drop("text", "n_tokens")
        .join(counts, "_digest", "left")
        .drop("_digest")
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None, limit: int = 2048
) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens.

    Without ``cache_path`` the run fills a new cache in the shared folder.
    """
    docs = staging.documents(spark, data_dir).select("doc_id", "text")
    cache = cache_path or f"{staging.shared_folder(spark)}/token-counts-{uuid.uuid4().hex}"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(docs, vocabulary, cache).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
