"""Text quality by naive Bayes support vectors over byte n-grams.

A text is the set of its byte pairs and hashed byte triples.  Each n-gram is
scaled by the log ratio of its counts in good and bad texts, and the features of
a text to unit length; on these a linear hinge-loss model is fitted by dual coordinate descent, and a logistic
curve turns margins into scores, given how common good texts are among the labels.

Training uses at most ``per_class`` labelled texts of each class, whole; every
text is scored whole.  NULL and empty texts have no n-grams and get the score of
the model's intercept.  Without labels of both classes the score is the share of
good labels, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.text_arrays import labelled_sample

PAIRS = 1 << 16
FEATURES = 2 * PAIRS

# Steepness of the logistic curve from margin to score.
STEEPNESS = 2.0


@dataclass
class Model:
    weights: np.ndarray
    squares: np.ndarray
    intercept: float
    odds: float


def present(text: bytes) -> np.ndarray:
    """For every n-gram feature, whether ``text`` has it."""
    found = np.zeros(FEATURES, bool)
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) > 1:
        pairs = (data[:-1] << np.uint32(8)) | data[1:]
        found[pairs] = True
        triples = (pairs[:-1] * np.uint32(0x9E3779B1) + data[2:] * np.uint32(0x85EBCA6B)) >> np.uint32(16)
        found[PAIRS + triples] = True
    return found


def fit(rows: list[np.ndarray], labels: np.ndarray, odds: float = 0.0, epochs: int = 12, cost: float = 10.0) -> Model:
    """Fit the classifier to texts given as the indices of their features."""
    good = np.mean(labels) if len(labels) else 0.5
    if good in (0, 1) or not len(labels):
        return Model(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), float(np.log((good + 0.01) / (1.01 - good))), 0.0)
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    scaled = [np.append(ratio[row] / max(1e-6, np.linalg.norm(ratio[row])), 1.0) for row in rows]
    columns = [np.append(row, FEATURES) for row in rows]
    norms = [float(x @ x) for x in scaled]
    signs = np.where(labels == 1, 1.0, -1.0)
    limits = cost * np.where(labels == 1, 0.5 / good, 0.5 / (1 - good))
    weights, duals = np.zeros(FEATURES + 1), np.zeros(len(rows))
    random = np.random.default_rng(7)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (weights[columns[i]] @ scaled[i]) - 1
            dual = min(max(duals[i] - gradient / norms[i], 0.0), limits[i])
            if dual != duals[i]:
                weights[columns[i]] += (dual - duals[i]) * signs[i] * scaled[i]
                duals[i] = dual
    return Model((weights[:-1] * ratio).astype(np.float32), (ratio**2).astype(np.float32), float(weights[-1]), odds)


def margin(model: Model, found: np.ndarray) -> float:
    """Distance of a text with these features from the border between the classes."""
    norm = max(1e-6, np.sqrt(float(model.squares[found].sum())))
    return float(model.weights[found].sum()) / norm + model.intercept


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> Model:
    """Train on documents (doc_id, text) with labels (doc_id, label 1 for good texts)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(present((t.as_py() or "").encode())).astype(np.int32).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["label", "found"])

    sample = labelled_sample(docs, labels, per_class).select(F.col("label").cast("int"), "text")
    rows = sorted((r.label, bytes(r.found)) for r in sample.mapInArrow(extract, "label int, found binary").collect())
    good = labels.agg(F.avg("label")).first()[0] or 0.0
    odds = float(np.log((good + 0.01) / (1.01 - good)))
    return fit([np.frombuffer(found, np.int32) for _, found in rows], np.array([label for label, _ in rows], int), odds)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every document; higher scores mean better texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            margins = np.array([margin(fitted, present((t.as_py() or "").encode())) for t in batch.column(1)], float)
            scores = 1 / (1 + np.exp(-np.clip(STEEPNESS * margins + fitted.odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, score double")
