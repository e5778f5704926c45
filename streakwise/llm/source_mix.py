"""Mixing overlapping sources to target weights with a minimum-cost flow."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import staging

MAX_REPEATS = 2
Pattern = tuple  # the sources that hold a document, sorted


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(staging.WORD)), F.lit(0)).cast("long")


def share_targets(
    sizes: Mapping[object, int], weights: Mapping[object, float], total: float, repeats: int
) -> dict[object, float]:
    """Share ``total`` by weight; no source gets more than ``repeats`` times its size.

    What a full source cannot take goes to the others, again by weight.
    """
    targets: dict[object, float] = {}
    open_ = dict(weights)
    while open_:
        unit = (total - sum(targets.values())) / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > repeats * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in open_.items()}
        for s in full:
            targets[s] = float(repeats * sizes[s])
            del open_[s]
    return targets


def route(
    capacity: Mapping[Pattern, int], quotas: Mapping[object, int], repeats: int = MAX_REPEATS
) -> dict[Pattern, dict[object, int]]:
    """Words that documents of each membership pattern give to each source's quota.

    A minimum-cost flow from patterns to quotas.  The n-th use of a pattern's
    words costs n - 1 squared, so nothing repeats while unused words can
    serve.  Quotas that the documents cannot fill are filled as far as they
    go.  Groups of sources that share no document are solved apart.
    """
    flows: dict[Pattern, dict[object, int]] = {}
    for patterns in _connected(capacity):
        flows |= _cheapest({p: capacity[p] for p in patterns}, quotas, repeats)
    return flows


def _connected(patterns) -> list[list[Pattern]]:
    holders = defaultdict(list)
    for p in patterns:
        for source in p:
            holders[source].append(p)
    groups, seen = [], set()
    for start in patterns:
        if start in seen:
            continue
        seen.add(start)
        group, queue = [], deque([start])
        while queue:
            group.append(p := queue.popleft())
            for source in p:
                for other in holders.pop(source, []):
                    if other not in seen:
                        seen.add(other)
                        queue.append(other)
        groups.append(group)
    return groups


def _cheapest(capacity, quotas, repeats) -> dict[Pattern, dict[object, int]]:
    """Successive shortest paths; arcs are (to, room, cost, index of the reverse arc)."""
    arcs: dict[object, list[list]] = defaultdict(list)

    def arc(a, b, room, cost):
        arcs[a].append([b, room, cost, len(arcs[b])])
        arcs[b].append([a, 0, -cost, len(arcs[a]) - 1])

    for p, words in capacity.items():
        for use in range(repeats):
            arc("start", ("pattern", p), words, use * use)
        for source in p:
            arc(("pattern", p), ("source", source), repeats * words, 0)
    for source in {s for p in capacity for s in p}:
        arc(("source", source), "end", quotas.get(source, 0), 0)
    while True:
        cost, back, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            a = queue.popleft()
            for i, (b, room, price, _) in enumerate(arcs[a]):
                if room > 0 and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], back[b] = cost[a] + price, (a, i)
                    queue.append(b)
        if "end" not in back:
            break
        path, node = [], "end"
        while node != "start":
            path.append(back[node])
            node = back[node][0]
        moved = min(arcs[a][i][1] for a, i in path)
        for a, i in path:
            arcs[a][i][1] -= moved
            arcs[arcs[a][i][0]][arcs[a][i][3]][1] += moved
    return {
        p: {
            b[1]: arcs[b][back_][1]
            for b, _, _, back_ in arcs[("pattern", p)]
            if b != "start" and arcs[b][back_][1]
        }
        for p in capacity
    }


def mix(docs: DataFrame, quotas: Mapping[object, int], seed: int = 0) -> DataFrame:
    """Add ``taken``, the words that the mix takes of each document, repeats counted.

    ``docs`` has ``doc_id``, ``size`` (words, not null) and ``sources`` (the
    array of sources that hold the document; null is a source like others).
    The driver gets one row per distinct membership pattern, routes their
    words to the quotas, and sends the flows back.  Inside a pattern the
    documents follow a seeded order, and the flow takes them from its start,
    going round again for repeats.  Only the document at the end of the flow
    may be taken in part, so the quotas are met to the word.  Documents
    without words or without sources are not taken; other columns pass
    through.  Ids may repeat or be null: rows with the same id and size are
    alike, so a rerun takes the same of them.
    """
    spark = docs.sparkSession
    # Sorting puts nulls first; to_json keeps them apart from the text "null".
    named = docs.withColumn("_pattern", F.to_json(F.sort_array(F.array_distinct("sources"))))
    named = named.withColumn("_pattern", F.coalesce("_pattern", F.lit("[]")))
    rows = (
        named.groupBy("_pattern")
        .agg(F.sum("size").alias("words"), F.first("sources").alias("sources"))
        .collect()
    )
    keys = {r["_pattern"]: tuple(set(r["sources"] or ())) for r in rows}
    flows = route({keys[r["_pattern"]]: r["words"] for r in rows}, quotas)
    totals = [(r["_pattern"], r["words"], sum(flows[keys[r["_pattern"]]].values())) for r in rows]
    # One short row per pattern, which the driver has already held.
    flow = F.broadcast(spark.createDataFrame(totals, "_pattern string, _words long, _flow long"))
    ordered = staging.with_running_total(named, "_pattern", "size", ["doc_id", "size"], "_ahead", seed)
    taken = sum(
        (
            F.greatest(
                F.lit(0),
                F.least("size", F.col("_flow") - F.lit(use) * F.col("_words") - F.col("_ahead")),
            )
            for use in range(MAX_REPEATS)
        ),
        F.lit(0),
    )
    mixed = ordered.join(flow, "_pattern").withColumn("taken", taken.cast("long"))
    return mixed.drop("_pattern", "_words", "_flow", "_ahead")


def mix_by_source(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, seed: int = 0
) -> DataFrame:
    """Mix documents that name one ``source`` each, to weights dealt over the sorted sources.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  Sources in code-point
    order, null last, take ``weights`` in turn and share ``share`` times all
    words.  Adds ``source_size``, ``target`` and ``taken``.
    """
    sizes = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    dealt = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets = share_targets(sizes, dealt, share * sum(sizes.values()), MAX_REPEATS)
    mixed = mix(
        docs.withColumn("sources", F.array("source")),
        {s: round(t) for s, t in targets.items()},
        seed,
    ).drop("sources")
    table = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in order],
        "_source string, source_size long, target double",
    )
    # One short row per source, already held by the driver.
    return mixed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = staging.documents(spark, data_dir)
    sized = staging.staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_by_source(sized).select("doc_id", "size", "source_size", "target", "taken")
