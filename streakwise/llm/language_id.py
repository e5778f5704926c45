"""Language identification with a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import staging

UNDETERMINED = "und"
UNITS = 12  # hidden units in each direction
SEGMENT = 64  # bytes that the network reads in one go
SAMPLES_PER_LANGUAGE = 1024  # bound of the training sample
SAMPLE_CHARS = 4 * SEGMENT
STEPS, BATCH, LEARNING_RATE = 400, 256, 0.02
ROWS = 2048  # segments computed side by side


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """Weights of one reading direction; the columns of ``inputs`` are update, reset, candidate."""

    inputs: np.ndarray  # (256, 3 units): what each byte adds to the gates
    gates: np.ndarray  # (units, 2 units): hidden state to update and reset gate
    candidate: np.ndarray  # (units, units): reset hidden state to the candidate
    output: np.ndarray  # (units, languages)

    def step(self, bytes_: np.ndarray, hidden: np.ndarray):
        units = hidden.shape[1]
        x = self.inputs[bytes_]
        both = _sigmoid(x[:, : 2 * units] + hidden @ self.gates)
        update, reset = both[:, :units], both[:, units:]
        new = np.tanh(x[:, 2 * units :] + (reset * hidden) @ self.candidate)
        return hidden + update * (new - hidden), update, reset, new


@dataclass
class LanguageModel:
    """Labels every byte of a text; reads segments of ``SEGMENT`` bytes in both directions."""

    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def position_scores(self, segments: np.ndarray) -> np.ndarray:
        """Language scores, not normalised, of each position: (SEGMENT, rows, languages)."""
        rows, length = segments.shape
        scores = np.empty((length, rows, len(self.languages)), "f4")
        scores[:] = self.bias
        columns = np.ascontiguousarray(segments.T)
        for direction, order in (
            (self.forward, range(length)),
            (self.backward, range(length - 1, -1, -1)),
        ):
            hidden = np.zeros((rows, direction.gates.shape[0]), "f4")
            for t in order:
                hidden = direction.step(columns[t], hidden)[0]
                scores[t] += hidden @ direction.output
        return scores

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Most probable language of each text, by the mean over its positions, and that mean."""
        raw = [text.encode() for text in texts]
        counts = np.array([-(-len(b) // SEGMENT) for b in raw])
        padded = b"".join(b.ljust(n * SEGMENT) for b, n in zip(raw, counts, strict=True))
        segments = np.frombuffer(padded, "u1").reshape(-1, SEGMENT)
        used = np.full(len(segments), SEGMENT)
        ends = np.cumsum(counts)
        lengths = np.array([len(b) for b in raw])
        used[ends - 1] = lengths - (counts - 1) * SEGMENT
        sums = np.empty((len(segments), len(self.languages)))
        for at in range(0, len(segments), ROWS):
            scores = self.position_scores(segments[at : at + ROWS])
            scores -= scores.max(axis=2, keepdims=True)
            np.exp(scores, out=scores)
            scores /= scores.sum(axis=2, keepdims=True)
            real = np.arange(SEGMENT)[:, None] < used[at : at + ROWS]
            sums[at : at + ROWS] = np.einsum("trl,tr->rl", scores, real)
        means = np.add.reduceat(sums, ends - counts, axis=0) / lengths[:, None]
        return means.argmax(axis=1), means.max(axis=1).clip(0, 1)


def _backpropagate(direction: Direction, columns, order, trace, errors, grads) -> None:
    """Add the gradients of one direction, walking its steps backwards."""
    carried = np.zeros_like(trace[0][0])
    for t, (before, update, reset, new) in zip(reversed(order), reversed(trace), strict=True):
        hidden = before + update * (new - before)
        grads.output += hidden.T @ errors[t]
        d = carried + errors[t] @ direction.output.T
        d_new = d * update * (1 - new * new)
        d_reset_hidden = d_new @ direction.candidate.T
        d_gates = np.hstack(
            [
                d * (new - before) * update * (1 - update),
                d_reset_hidden * before * reset * (1 - reset),
            ]
        )
        grads.candidate += (reset * before).T @ d_new
        grads.gates += before.T @ d_gates
        one_hot = np.zeros((len(d), 256), "f4")
        one_hot[np.arange(len(d)), columns[t]] = 1
        grads.inputs += one_hot.T @ np.hstack([d_gates, d_new])
        carried = d * (1 - update) + d_reset_hidden * reset + d_gates @ direction.gates.T


def train(segments: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> LanguageModel:
    """Fit the network by backpropagation through time; each position learns its text's language."""
    draw = np.random.default_rng(seed)
    classes = len(languages)

    def weights(*shape):
        return (draw.standard_normal(shape) * 0.3).astype("f4")

    def direction():
        return Direction(
            weights(256, 3 * UNITS), weights(UNITS, 2 * UNITS), weights(UNITS, UNITS), weights(UNITS, classes)
        )

    model = LanguageModel(languages, direction(), direction(), np.zeros(classes, "f4"))
    params = [*vars(model.forward).values(), *vars(model.backward).values(), model.bias]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, STEPS + 1):
        picked = draw.integers(0, len(segments), BATCH)
        columns = np.ascontiguousarray(segments[picked].T)
        truth = np.eye(classes, dtype="f4")[labels[picked]]
        scores = np.zeros((SEGMENT, BATCH, classes), "f4") + model.bias
        ways = ((model.forward, range(SEGMENT)), (model.backward, range(SEGMENT - 1, -1, -1)))
        traces = []
        for way, order in ways:
            hidden, trace = np.zeros((BATCH, UNITS), "f4"), []
            for t in order:
                after, update, reset, new = way.step(columns[t], hidden)
                trace.append((hidden, update, reset, new))
                scores[t] += after @ way.output
                hidden = after
            traces.append(trace)
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        errors = (scores / scores.sum(axis=2, keepdims=True) - truth) / (SEGMENT * BATCH)
        grads = [Direction(*(np.zeros_like(v) for v in vars(way).values())) for way, _ in ways]
        for (way, order), trace, grad in zip(ways, traces, grads, strict=True):
            _backpropagate(way, columns, order, trace, errors, grad)
        found = [*vars(grads[0]).values(), *vars(grads[1]).values(), errors.sum(axis=(0, 1))]
        rate = LEARNING_RATE * (1 - step / (STEPS + 1))
        for p, g, m, v in zip(params, found, mean, square, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def fit(docs: DataFrame, label: str = "lang") -> LanguageModel | None:
    """Train on a bounded sample of the labelled texts; None if there are none.

    The sample holds at most ``SAMPLES_PER_LANGUAGE`` excerpts of
    ``SAMPLE_CHARS`` characters per language, each taken at a hashed place of
    a text.  Hash buckets choose the texts, so common and rare languages are
    sampled alike and reruns agree.
    """
    chosen = F.xxhash64("text", F.lit(1))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1
    sample = (
        docs.where(F.col(label).isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select(
            F.col(label).alias("lang"),
            F.struct(
                chosen.alias("order"),
                F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"),
            ).alias("excerpt"),
            F.pmod(chosen, F.lit(SAMPLES_PER_LANGUAGE)).alias("bucket"),
        )
        .groupBy("lang", "bucket")
        .agg(F.min("excerpt.order").alias("order"), F.min_by("excerpt.text", "excerpt.order").alias("text"))
        .orderBy("lang", "bucket")
        .collect()
    )
    if not sample:
        return None
    languages = sorted({r["lang"] for r in sample})
    segments, labels = [], []
    for row in sample:
        raw = row["text"].encode()
        raw = raw.ljust(-(-len(raw) // SEGMENT) * SEGMENT)
        segments += [raw[at : at + SEGMENT] for at in range(0, len(raw), SEGMENT)]
        labels += [languages.index(row["lang"])] * (len(raw) // SEGMENT)
    # Each language weighs alike, however many excerpts it has.
    order = np.concatenate(
        [np.resize(np.flatnonzero(np.array(labels) == k), max(len(labels), 1)) for k in range(len(languages))]
    )
    table = np.frombuffer(b"".join(segments), "u1").reshape(-1, SEGMENT)
    return train(table[order], np.array(labels)[order], languages)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over all bytes.

    Whole texts are read.  A text that is null or has no letter is ``und``
    with score 0, and so is every text where there was nothing to learn from.
    Other columns pass through, except ones named like the results.
    """
    docs = docs.drop("lang_pred", "score")

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
            known = texts.notna().to_numpy()
            if model is not None and known.any():
                best, score = model.predict(texts[known].tolist())
                found.loc[known, "lang_pred"] = np.array(model.languages, object)[best]
                found.loc[known, "score"] = score.astype("f8")
            yield found

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.withColumn("_found", label(lettered)).select(*docs.columns, "_found.*")


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """A quarter of the documents, chosen by id, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = staging.documents(spark, data_dir).withColumn(
        "held_out", F.coalesce(is_held_out(), F.lit(False))
    )
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
