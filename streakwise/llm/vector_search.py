"""Nearest neighbours by inner product with cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.llm import staging

NEIGHBOURS = 20
TABLES = 16  # hash tables; each assigns a vector to one signed axis
PROBES = 12  # axes that a query looks up in each table
BLOCK = 4096  # vectors that one task scores at once
PAIRS = 8192  # products summed side by side
SEED = 7
UNHASHED = -1  # the bucket of rows that every query meets


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths; the width is a power of two."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    return rows.reshape(count, width) / np.sqrt(width)


def nearest_axes(units: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each unit vector after the table's pseudo-rotation.

    A pseudo-rotation flips random signs and applies the Hadamard transform,
    three times over.  Axis ``i`` is numbered ``i`` and its opposite ``width + i``.
    """
    width = 1 << int(units.shape[1] - 1).bit_length()
    turned = np.pad(units, ((0, 0), (0, width - units.shape[1])))
    draw = np.random.default_rng([SEED, table])
    for _ in range(3):
        turned = hadamard(turned * draw.choice([-1.0, 1.0], width))
    both = np.hstack([turned, -turned])
    count = min(count, both.shape[1])
    return np.argpartition(-both, count - 1, axis=1)[:, :count]


def lift(vectors: np.ndarray, asked: bool) -> np.ndarray:
    """Unit vectors whose angles order a query's inner products.

    Candidates, of length one at most, get one more coordinate that fills
    their length up to one; queries are scaled to length one and have zero
    there.
    """
    squares = (vectors * vectors).sum(axis=1)
    if asked:
        return np.column_stack([vectors / np.sqrt(squares)[:, None], np.zeros(len(vectors))])
    return np.column_stack([vectors, np.sqrt(np.maximum(1 - squares, 0))])


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), "f8").reshape(len(vectors), -1)


def buckets(vector: Column, asked: bool, probes: int) -> Column:
    """Array of ``table << 32 | axis`` for each table and probe."""

    @F.pandas_udf("array<long>")
    def run(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        units = lift(_matrix(vectors), asked)
        found = [(t << 32) | nearest_axes(units, t, probes).astype("i8") for t in range(TABLES)]
        return pd.Series(list(np.hstack(found)))

    return run(vector)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best rows of each query, ties by key; products are summed alike whatever the block."""
    table, keys = _matrix(rows["vector"]), rows["key"].to_numpy()
    last = len(table) - min(k, len(table))
    # Twice the most by which rounding can part two sums of the same products.
    rounding = 4 * table.shape[1] * np.finfo("f8").eps * np.linalg.norm(table, axis=1).max()
    for at in range(0, len(queries), 256):
        part = queries.iloc[at : at + 256]
        asked = _matrix(part["vector"])
        rough = asked @ table.T
        least = np.partition(rough, last, axis=1)[:, last] - rounding * np.linalg.norm(asked, axis=1)
        query, row = np.nonzero(rough >= least[:, None])
        scores = np.concatenate(
            [
                (asked[query[i : i + PAIRS]] * table[row[i : i + PAIRS]]).sum(axis=1)
                for i in range(0, len(row), PAIRS)
            ]
        )
        order = np.lexsort((keys[row], -scores, query))
        place = np.arange(len(order)) - np.searchsorted(query, query)  # ``query`` ascends
        order = order[place < k]
        yield pd.DataFrame(
            {"query": part["key"].to_numpy()[query[order]], "key": keys[row[order]], "score": scores[order]}
        )


def _blocks(df: DataFrame, name: str) -> DataFrame:
    """Number of blocks of at most about ``BLOCK`` rows that each bucket needs."""
    return df.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))


def search(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows found for each query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector`` (arrays of equal length);
    nearness is the inner product in double precision, ties go to the smaller
    id, and a row is no neighbour of its own id.  Vectors that are null,
    empty, zero or not finite take no part; repeated rows count once.

    Equal vectors are searched once: a distinct vector stands for all its
    ids, of which only the smallest ``k + 1`` can be among the nearest.
    Vectors are hashed in ranges of length, each half as long as the one
    before, so a few long ones do not crowd the others together.  Ranges of
    at most ``BLOCK`` vectors are not hashed but scored whole, and a query
    whose buckets hold too few rows is scored against all.
    """
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    # Adding zero makes -0.0 and 0.0 one value.
    rows = rows.where(usable(F.col("vector"))).withColumn("vector", F.transform("vector", lambda x: x + 0.0))
    rows = rows.distinct().withColumn("digest", F.sha2(F.to_json("vector"), 256))
    # A distinct vector goes by the smallest of its ids.
    least = rows.groupBy("digest").agg(F.min("vec_id").alias("key"))
    rows = staging.staged(rows.join(least, "digest").drop("digest"))
    distinct = rows.where(F.col("vec_id") == F.col("key")).select("key", "vector")
    asked = rows.where(is_query).groupBy("key").agg(F.first("vector").alias("vector"))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = distinct.agg(F.max(length)).first()[0]
    # Lengths too small for a square count as the shortest.
    halvings = F.floor(F.log2(F.lit(longest).cast("double")) - F.log2(F.greatest(length, F.lit(1e-160))))
    ranged = distinct.withColumn("range", F.greatest(halvings, F.lit(0)))
    ranges = ranged.groupBy("range").agg(F.count("*").alias("size"), F.max(length).alias("longest")).collect()
    hashed = {r["range"]: r["longest"] for r in ranges if r["size"] > BLOCK and r["longest"] > 0}

    unhashed = F.lit(UNHASHED).cast("long").alias("bucket")
    placed = ranged.where(~F.col("range").isin(list(hashed))).select("key", "vector", unhashed)
    probes = asked.select("key", "vector", unhashed)
    if hashed:
        scales = F.create_map(*(F.lit(x) for pair in hashed.items() for x in pair))
        scaled = ranged.where(F.col("range").isin(list(hashed))).withColumn("scale", scales[F.col("range")])
        units = F.transform("vector", lambda x: x / F.col("scale"))
        coded = scaled.withColumn("unit", units).withColumn("code", F.explode(buckets(F.col("unit"), False, 1)))
        looked_up = asked.withColumn("code", F.explode(buckets(F.col("vector"), True, PROBES))).withColumn(
            "range", F.explode(F.array(*(F.lit(r).cast("long") for r in hashed)))
        )
        bucket = F.shiftleft("range", 48).bitwiseOR(F.col("code")).alias("bucket")
        placed = placed.union(coded.select("key", "vector", bucket))
        probes = probes.union(looked_up.select("key", "vector", bucket))
    found = _scored(placed, probes, k)
    if hashed:
        found = staging.staged(_top(found, k))
        wanted = min(k + 1, sum(r["size"] for r in ranges))
        served = found.groupBy("query").count().where(F.col("count") >= wanted)
        short = staging.staged(asked.join(served, F.col("key") == F.col("query"), "left_anti"))
        if not short.isEmpty():
            every = distinct.select("key", "vector", unhashed)
            found = found.union(_scored(every, short.select("key", "vector", unhashed), k))
    return _ranked(found, rows, is_query, k)


def _scored(placed: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """The best rows of each query in each block of the buckets it looks up: ``query, key, score``.

    Large buckets are cut into blocks of vectors and of queries, and each block
    of one kind meets each of the other, so no task holds a whole bucket.
    """
    grid = _blocks(placed, "rows").join(_blocks(probes, "queries"), "bucket")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row to one block of its own kind, and there to all blocks of the other kind."""
        block = F.pmod(F.xxhash64("key"), F.col(own)).cast("int").alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
        placed_ = df.join(grid, "bucket").select("bucket", "key", "vector", block, every)
        return placed_.toDF(*placed_.columns)

    def score(table: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(table) or not len(queries):
            return pd.DataFrame({"query": [], "key": [], "score": []}, dtype="i8")
        return pd.concat(_best(queries, table, k + 1))

    cell = ["bucket", "rows_block", "queries_block"]
    return (
        dealt(placed, "rows", "queries")
        .groupBy(*cell)
        .cogroup(dealt(probes, "queries", "rows").groupBy(*cell))
        .applyInPandas(score, "query long, key long, score double")
    )


def _numbered(df: DataFrame, group: str, *order: Column) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))


def _top(found: DataFrame, k: int) -> DataFrame:
    """The ``k + 1`` best distinct vectors of each query; one of them may be its own."""
    best = _numbered(found.distinct(), "query", F.desc("score"), F.asc("key"))
    return best.where(F.col("rank") <= k + 1).select("query", "key", "score")


def _ranked(found: DataFrame, rows: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Merge the blocks' answers and turn distinct vectors back into rows."""
    ids = _smallest_ids(rows, k + 1)
    expanded = (
        _top(found, k)
        .join(ids, "key")
        .select("query", "score", F.explode("ids").alias("vec_id"))
    )
    near = _numbered(expanded, "query", F.desc("score"), F.asc("vec_id")).where(F.col("rank") <= k + 1)
    lists = near.groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near")
    )
    queries = rows.where(is_query).select(F.col("key").alias("query"), F.col("vec_id").alias("query_id"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.join(lists, "query")
        .select("query_id", F.posexplode(others).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def _smallest_ids(rows: DataFrame, count: int) -> DataFrame:
    """The smallest ids of each distinct vector, found in blocks before they meet."""

    def smallest(df: DataFrame, *group: str) -> DataFrame:
        return df.groupBy(*group).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, count).alias("ids")
        )

    dealt = rows.select("key", F.array("vec_id").alias("ids"), F.pmod("vec_id", F.lit(1024)).alias("part"))
    return smallest(smallest(dealt, "key", "part"), "key")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all others."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return search(
        table.select("vec_id", F.col("embedding").alias("vector")), F.col("vec_id") % 20 == 0
    )
