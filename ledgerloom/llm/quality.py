"""Text quality by naive Bayes support vectors.

A text is described by which n-grams it has: of its bytes, and of marks that tell for every
word whether it repeats the word before. Each is scaled by its class log-count ratio, the naive Bayes evidence for good or bad texts, and a linear model with
hinge loss is fitted on the scaled indicators by dual coordinate descent. The margin then
becomes a probability by a logistic curve fitted on labelled rows that the model did not
see.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.support import class_sample, id_remainder, map_batches, pieces, read_table

#: Labelled rows per class to learn from. Their texts are read whole, by the tasks, and only
#: the numbers of their features reach the driver.
SAMPLE_ROWS = 1500

#: Longest n-gram in bytes, and the numbers that these are hashed to. The n-grams of
#: ``MARKS`` repetition marks have the numbers after them.
NGRAM = 3
HASHED = 1 << 16
MARKS = 4
FEATURES = HASHED + (1 << MARKS)

SMOOTHING = 1.0
PENALTY = 1.0
EPOCHS = 30
PASS_SCORE = 0.7

#: Added to the squared length of a text's scaled indicators, so that texts with few
#: n-grams stay near the average score.
SHRINKAGE = 150.0

_PIECE = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """Per feature its weight and squared scale; bias; slope and offset of the curve."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _ngrams(text: str | None) -> np.ndarray:
    """Sorted feature numbers of the n-grams that a text has."""
    has = np.zeros(FEATURES, bool)
    for _, (part,) in pieces([text], _PIECE, 1):
        data = np.frombuffer(part.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        gram = np.zeros(len(data), np.uint32)
        for n in range(min(NGRAM, len(data))):
            gram = gram[:len(data) - n] * np.uint32(257) + data[n:] + np.uint32(1)
            has[(gram * np.uint32(2654435761)) >> np.uint32(16)] = True
        words = part.split()
        marks = np.fromiter(map(eq, words, words[1:]), np.int64, max(len(words) - 1, 0))
        if len(marks) >= MARKS:
            has[HASHED + np.convolve(marks, 1 << np.arange(MARKS), "valid")] = True
    return np.flatnonzero(has)


def _fit_hinge(rows: list[np.ndarray], values: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear model of the scaled indicators by dual coordinate descent: every row has a
    multiplier between 0 and ``PENALTY``, optimised in turn with the others fixed. Rows are
    scaled to length 1 or less, and both classes weigh the same."""
    lengths = np.array([np.sqrt((values[r] ** 2).sum() + SHRINKAGE) for r in rows])
    scaled = [values[r] / n for r, n in zip(rows, lengths)]
    weights, bias, duals = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    most = PENALTY * len(rows) / np.where(sides > 0, (sides > 0).sum(), (sides < 0).sum())
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            gradient = sides[i] * (weights[rows[i]] @ scaled[i] + bias) - 1
            new = min(max(duals[i] - gradient / 2, 0.0), most[i])
            if new != duals[i]:
                change, duals[i] = (new - duals[i]) * sides[i], new
                weights[rows[i]] += change * scaled[i]
                bias += change
    return weights, bias


def _margins(rows: list[np.ndarray], weights: np.ndarray, values: np.ndarray, bias: float) -> np.ndarray:
    return np.array([weights[r] @ values[r] / np.sqrt((values[r] ** 2).sum() + SHRINKAGE) + bias for r in rows])


def _fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression on the margin by Newton's method, slightly regularised."""
    inputs, theta = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ theta, -30, 30)))
        hessian = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, inputs.T @ (p - good) + 1e-2 * (theta - [1.0, 0.0])), -2, 2)
    return float(max(theta[0], 1e-3)), float(theta[1])


def learn_quality(samples: list[tuple[int, str]], good_share: float | None = None) -> QualityModel | None:
    """:func:`learn_from_features` on (label 0 or 1, text) pairs."""
    return learn_from_features([(label, _ngrams(text)) for label, text in samples], good_share)


def learn_from_features(samples: list[tuple[int, np.ndarray]], good_share: float | None = None) -> QualityModel | None:
    """Fit on pairs of a label, 0 or 1, and the feature numbers of a text; None unless both
    labels occur at least twice.

    Every fourth pair is left out of the fit and sets the logistic curve. ``good_share`` is
    the share of label 1 that scores should reflect, by default that of the pairs.
    """
    good = np.array([label == 1 for label, _ in samples], bool)
    if min(good.sum(), (~good).sum()) < 2:
        return None
    rows = [features for _, features in samples]
    turn = np.where(good, np.cumsum(good), np.cumsum(~good))
    fit = np.flatnonzero(turn % 4 != 0)
    counts = np.full((2, FEATURES), SMOOTHING)
    for i in fit:
        counts[int(good[i]), rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = _fit_hinge([rows[i] for i in fit], ratio, np.where(good[fit], 1.0, -1.0))
    rest = np.flatnonzero(turn % 4 == 0)
    rest = rest if 0 < good[rest].sum() < len(rest) else np.arange(len(rows))
    slope, offset = _fit_curve(_margins([rows[i] for i in rest], weights, ratio, bias), good[rest])
    if good_share:
        seen = good[rest].mean()
        offset += np.log(good_share / (1 - good_share)) - np.log(seen / (1 - seen)) if good_share < 1 else 0.0
    return QualityModel(np.stack([weights * ratio, ratio ** 2], 1), float(bias), slope, float(offset))


def score(text: str | None, model: QualityModel | None) -> float:
    """Probability of label 1. A null text counts as empty; without a model it is 0.5."""
    if model is None:
        return 0.5
    total, square = model.weights[_ngrams(text)].sum(axis=0)
    margin = total / np.sqrt(square + SHRINKAGE) + model.bias
    return float(1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -30, 30))))


def score_documents(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row (id, ``score``) per document, from its text alone."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([score(t.as_py(), model) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), f"`{id_col}` {kind}, score double", work)


def sampled_features(docs: DataFrame, labels: DataFrame) -> list[tuple[int, np.ndarray]]:
    """Label and feature numbers of up to ``SAMPLE_ROWS`` documents per ``quality`` label."""
    label_of = {row["doc_id"]: row["quality"] for row in class_sample(labels, "doc_id", "quality", SAMPLE_ROWS).collect()}

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [_ngrams(text.as_py()).astype(np.int32) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.int32()))],
                                             ["doc_id", "features"])

    texts = docs.select("doc_id", "text").where(F.col("doc_id").isin(list(label_of))).dropna()
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = {row["doc_id"]: row["features"]
             for row in map_batches(texts, f"doc_id {kind}, features array<int>", work).collect()}
    return [(label_of[doc], np.array(found[doc], np.int64)) for doc in sorted(found)]


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``held_out`` (its label is never learned from), ``score`` and ``predicted``
    (1 from a score of ``PASS_SCORE``) of every document."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    known = labels.where(id_remainder("doc_id", 4) != 2).where(F.col("quality").isin(0, 1))
    model = learn_from_features(sampled_features(docs, known), known.agg(F.avg("quality")).first()[0])
    return score_documents(docs, model).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= PASS_SCORE).cast("int").alias("predicted"))
