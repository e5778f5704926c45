"""Secrets in texts, with credential parts linked where they belong together."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.llm import staging


class Kind(NamedTuple):
    """A kind of span: its pattern, and the least length of its value (a group of the pattern)."""

    name: str
    pattern: str
    group: int
    least: int
    part: str  # what it is of a credential: identifier, secret or endpoint
    strong: bool  # reported on its own


KINDS = (
    Kind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        12,
        "secret",
        True,
    ),
    Kind("access", r"AKIA[A-Z0-9]{14,}", 0, 18, "identifier", True),
    Kind("hex", r"[0-9a-f]{16,}", 0, 16, "secret", True),
    # Weak on their own: reported only beside the parts that complete them.
    Kind(
        "key_id",
        r"""(?i:(client|account|key)_id["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+))""",
        2,
        6,
        "identifier",
        False,
    ),
    Kind("opaque", r"[A-Za-z0-9+/_-]{32,}", 0, 32, "secret", False),
    Kind("endpoint", r"https?://[A-Za-z0-9.:-]+", 0, 10, "endpoint", False),
)
# Words without which a pattern cannot match, in lower case: looking for them
# is much cheaper than running the pattern over every text.
NEEDED = {
    "assign": ("passw", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "key_id": ("client_id", "account_id", "key_id"),
    "endpoint": ("://",),
}
ORDER = {kind.name: i for i, kind in enumerate(KINDS)}
SCOPE_END = r"\n[\x20\t\r]*\n"  # a blank line ends a scope
REACH = 400  # most characters between parts that belong together, from end to start


def may_hold(text: Column, kind: Kind) -> Column:
    """Whether the text can hold a span of this kind; never false for one that does."""
    words = NEEDED.get(kind.name)
    if words is None:
        return text.rlike(kind.pattern)
    lower = F.lower(text)
    return reduce(or_, (lower.contains(word) for word in words))


def _matches(text: Column, kind: Kind) -> Column:
    """What one pattern finds, in order: lengths of the gap before, the match and the value."""
    pattern = F.lit(kind.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(kind.group))
    gaps = F.slice(F.split(text, kind.pattern, -1), 1, F.size(whole))
    zipped = F.zip_with(
        F.zip_with(gaps, whole, lambda gap, match: F.struct(gap.alias("gap"), match.alias("whole"))),
        value,
        lambda x, found: F.struct(x["gap"], x["whole"], found.alias("value")),
    )
    found = F.transform(
        zipped,
        lambda x, i: F.struct(
            F.lit(ORDER[kind.name]).alias("kind"),
            i.alias("number"),
            F.length(x["gap"]).cast("long").alias("gap"),
            F.length(x["whole"]).cast("long").alias("length"),
            F.length(x["value"]).alias("value"),
            (F.regexp_count(x["gap"], F.lit(SCOPE_END))).alias("scopes"),
        ),
    )
    return F.when(may_hold(text, kind), found)


def candidate_parts(texts: DataFrame) -> DataFrame:
    """Every part found in the texts: ``key, kind, start, end, scope``.

    ``texts`` has a unique ``key`` and ``text``.  Matches of a kind are the
    leftmost ones that do not overlap; those with a short value are dropped.
    Positions count code points, the end exclusive.  ``scope`` numbers the
    stretches between blank lines.
    """
    found = F.flatten(F.array_compact(F.array(*(_matches(F.col("text"), kind) for kind in KINDS))))
    parts = texts.select("key", F.explode(found).alias("m")).select("key", "m.*")
    so_far = Window.partitionBy("key", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    least = F.element_at(F.array(*(F.lit(kind.least) for kind in KINDS)), F.col("kind") + 1)
    return (
        parts.withColumn("end", end)
        .withColumn("scope", F.sum("scopes").over(so_far))
        .where(F.col("value") >= least)
        .select("key", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "scope")
    )


def linked_parts(parts: DataFrame) -> DataFrame:
    """Strong parts, and weak ones that complementary parts complete.

    Parts of a scope are beside each other if they do not overlap and at most
    ``REACH`` characters lie between them.  Secrets follow each other in runs
    without a wider gap, like the lines of a long key, and an identifier
    beside one of them completes the whole run.  A weak identifier needs a
    secret beside it; an endpoint needs a secret, and an identifier beside
    itself or that secret's run.  Parts that only repeat characters of a
    strong one are left out.
    """
    role = F.element_at(F.array(*(F.lit(kind.part) for kind in KINDS)), F.col("kind") + 1)
    strong = F.element_at(F.array(*(F.lit(kind.strong) for kind in KINDS)), F.col("kind") + 1)
    known = parts.withColumn("role", role).withColumn("strong", strong)
    start, end, at = F.col("start"), F.col("end"), F.col("at")
    is_secret = F.col("role") == "secret"

    scope = Window.partitionBy("key", "scope")
    in_order = scope.orderBy("start", "end", "kind")
    last_end = F.max(F.when(is_secret, end)).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens_run = is_secret & F.coalesce(start - last_end > REACH, F.lit(True))
    runs = known.withColumn("opens", opens_run.cast("int")).withColumn(
        "run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    # Each part stands at its start, to look back, and at its end, to look ahead.
    edges = runs.withColumn("at", F.explode(F.array("start", "end")))
    along = scope.orderBy("at")

    def beside(wanted: Column) -> Column:
        back = F.bool_or((at == end) & wanted).over(along.rangeBetween(-REACH, 0))
        ahead = F.bool_or((at == start) & wanted).over(along.rangeBetween(0, REACH))
        return F.when(at == start, back).otherwise(ahead)

    def strong_end(last: int) -> Column:
        """The furthest end of the strong parts that start up to here."""
        return F.max(F.when(F.col("strong"), end)).over(along.rangeBetween(Window.unboundedPreceding, last))

    # A secret may reach beyond a strong part inside it; other parts go if they touch one.
    covered = F.when(is_secret, (at == start) & (strong_end(0) >= end)).otherwise(
        (at == end) & (strong_end(-1) > start)
    )
    whole_run = Window.partitionBy("key", "scope", "run")
    completed = (
        edges.withColumn("identifier", beside(F.col("role") == "identifier"))
        .withColumn("secret", beside(is_secret))
        .withColumn("covered", F.coalesce(covered, F.lit(False)))
        .withColumn("linked", is_secret & F.bool_or(is_secret & F.col("identifier")).over(whole_run))
        .withColumn("identifier", F.col("identifier") | F.col("linked") | beside(F.col("linked")))
        .where(~F.col("strong"))
        .groupBy("key", "scope", "kind", "start", "end", "role")
        .agg(*(F.bool_or(name).alias(name) for name in ("identifier", "secret", "covered")))
        .where(~F.col("covered"))
        .where(
            (F.col("identifier") | (F.col("role") == "identifier"))
            & (F.col("secret") | (F.col("role") == "secret"))
        )
    )
    columns = ["key", "kind", "start", "end"]
    return known.where("strong").select(columns).union(completed.select(columns))


def scan(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to each document (``doc_id``, ``text``): an array of ``start, kind, end`` in order.

    ``kind`` is an index into ``KINDS``.  Texts without secrets, null and
    empty ones get an empty array.  Other columns pass through and repeated
    rows stay repeated.  Equal texts are scanned once, and only texts in which
    some pattern occurs leave their row.
    """
    suspect = reduce(or_, (may_hold(F.col("text"), kind) for kind in KINDS))
    # Other texts get keys that spread them evenly and meet no findings.
    key = F.when(suspect, F.sha2("text", 256)).otherwise(F.xxhash64("doc_id", "text").cast("string"))
    keyed = docs.drop("secrets").withColumn("_key", key)
    texts = docs.where(suspect).select(F.sha2("text", 256).alias("key"), "text")
    spans = (
        linked_parts(staging.staged(candidate_parts(texts.dropDuplicates(["key"]))))
        .groupBy("key")
        .agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("secrets"))
    )
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    joined = keyed.join(spans, F.col("_key") == F.col("key"), "left").drop("_key", "key")
    return joined.withColumn("secrets", F.coalesce("secrets", none))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every span that ``scan`` reports by ``mark``; all rows and columns stay."""
    found = scan(docs)
    # The text runs on between the furthest end so far and the next start.
    state = F.aggregate(
        "secrets",
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit("").alias("text")),
        lambda done, x: F.struct(
            F.greatest(done["end"], x["end"]).alias("end"),
            F.when(x["start"] < done["end"], done["text"])
            .otherwise(
                F.concat(
                    done["text"],
                    F.substr("text", (done["end"] + 1).cast("int"), (x["start"] - done["end"]).cast("int")),
                    F.lit(mark),
                )
            )
            .alias("text"),
        ),
    )
    tail = F.substr("text", (F.col("_done.end") + 1).cast("int"))
    return (
        found.withColumn("_done", F.when(F.size("secrets") > 0, state))
        .withColumn("text", F.when(F.col("_done").isNull(), F.col("text")).otherwise(F.concat("_done.text", tail)))
        .select(docs.columns)
    )


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(
        F.transform(
            spans,
            lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string")),
        ),
        ",",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and their spans."""
    found = scan(staging.documents(spark, data_dir).select("doc_id", "text"))
    strong = F.filter("secrets", lambda x: x["kind"] < 3)

    def count(kind: int) -> Column:
        spans = F.filter("secrets", lambda x: x["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{KINDS[kind].name}")

    return found.select(
        "doc_id", *map(count, range(3)), F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
