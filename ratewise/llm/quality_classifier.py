"""Text quality scores from random-indexing word vectors and a small neural network.

Every token (a run of letters and digits, or of marks) has a fixed sparse random index vector, and its
word vector is the sum of the index vectors of its neighbours over the whole corpus. Tokens share a
fixed number of hash buckets, so the vectors are a small table however large the corpus grows. A
document is the mean and the spread of its word vectors; two network layers turn them into a
probability, whose temperature is calibrated on documents that training left out.

The network is fitted on the driver from a bounded, class-balanced sample of labelled documents. A null
or empty text has zero vectors and gets the score that the network gives those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.corpus import SPACES, Substrings, blocks, labelled_sample, per_document, stretch_sums

#: Labelled documents of each class that training uses, at most, and their total length.
SAMPLE_ROWS = 2_000
SAMPLE_CHARS = 12_000_000

BUCKETS = 1 << 13
DIMENSIONS = 24
NONZERO = 3
HIDDEN = 24

#: Documents at least this likely to be good are predicted as good.
GOOD_FROM = 0.3

#: 0: white space, 1: letters and digits (and everything beyond ASCII), 2: marks.
_KIND = np.ones(256, np.uint8)
_KIND[:128] = [0 if chr(i) in SPACES else 1 if chr(i).isalnum() else 2 for i in range(128)]


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each token, bounds of each document's tokens)."""
    kind = _KIND[data]
    first = np.ones(len(data), bool)
    first[1:] = kind[1:] != kind[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(data)).astype(np.int64) if len(starts) else starts
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    return (Substrings(data).hashes(starts, ends) % np.uint64(BUCKETS)).astype(np.int32), np.searchsorted(starts, offsets)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The places and signs of the nonzero entries of each bucket's index vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMENSIONS, (BUCKETS, NONZERO)), rng.choice(np.array([-1.0, 1.0]), (BUCKETS, NONZERO))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors, from the neighbours of every token of every document.

    Each task sends one table of fixed size. Tables are added in two steps, so that no task gets
    one from every other."""
    places, signs = index_vectors()
    size = BUCKETS * DIMENSIONS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                bucket, bounds = tokens(data, offsets)
                near = np.ones(max(len(bucket) - 1, 0), bool)
                near[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(bucket))] - 1] = False  # not across documents
                left, right = bucket[:-1][near].astype(np.int64), bucket[1:][near].astype(np.int64)
                for k in range(NONZERO):
                    total += np.bincount(left * DIMENSIONS + places[right, k], signs[right, k], size)
                    total += np.bincount(right * DIMENSIONS + places[left, k], signs[left, k], size)
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([total.tobytes()])], ["part", "total"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(t) for t in group["total"]], axis=0)
        return pd.DataFrame({"part": group["part"][:1], "total": [total.tobytes()]})

    tables = docs.select("text").mapInArrow(run, "part long, total binary")
    # However many tasks there are, no one adds up more than 64 tables, and a few are left.
    for span in (64, 64**2, 64**3):
        tables = tables.groupBy(F.floor(F.col("part") / span).alias("g")).applyInPandas(add, "part long, total binary")
    total = np.sum([np.frombuffer(r["total"]) for r in tables.toLocalIterator()] or [np.zeros(size)], axis=0)
    vectors = total.reshape(BUCKETS, DIMENSIONS)
    return (vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)).astype(np.float32)


def features(vectors: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each document of a block."""
    bucket, bounds = tokens(data, offsets)
    n = np.maximum(np.diff(bounds), 1)[:, None]
    found = vectors[bucket]
    mean = stretch_sums(found, bounds) / n
    spread = np.sqrt(np.maximum(stretch_sums(found * found, bounds) / n - mean**2, 0))
    return np.hstack([mean, spread])


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.tanh((x - self.centre) / self.scale @ inner + inner_bias) @ outer + outer_bias[0]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features(self.vectors, data, offsets)) / self.temperature, -50, 50)))


def train(vectors: np.ndarray, texts: list[str], labels: np.ndarray, epochs: int = 400, rate: float = 0.01) -> QualityModel:
    """Fit the network on four fifths of the texts, and its temperature on the rest."""
    made = [features(vectors, data, offsets) for _, _, data, offsets in blocks(pa.array(texts, pa.string()))]
    x = np.concatenate(made) if made else np.zeros((0, 2 * DIMENSIONS), np.float32)
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, 0.2, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
    if len(set(labels.tolist())) < 2:
        share = float(np.mean(labels)) if len(labels) else 0.5
        constant = [layers[0], layers[1], np.zeros(HIDDEN), np.array([np.log((share + 0.01) / (1.01 - share))])]
        return QualityModel(vectors, np.zeros(x.shape[1]), np.ones(x.shape[1]), constant)
    model = QualityModel(vectors, x.mean(axis=0), x.std(axis=0) + 1e-3, layers)
    left_out = np.arange(len(x)) % 5 == 4
    z, y = (x[~left_out] - model.centre) / model.scale, labels[~left_out]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in layers]
    for step in range(1, epochs + 1):
        hidden = np.tanh(z @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -50, 50))) - y) * weight
        back = error[:, None] * layers[2] * (1 - hidden**2)
        gradients = (z.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], np.array([error.sum()]))
        for parameter, gradient, (mean, square) in zip(layers, gradients, state, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            parameter -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    if left_out.any():
        logits, sign = model.logits(x[left_out]), 2 * labels[left_out] - 1
        loss = lambda t: float(np.mean(np.logaddexp(0, -sign * logits / t)))
        model.temperature = min(np.geomspace(0.25, 8, 41).tolist(), key=loss)
    return model


def fit(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> QualityModel:
    """Word vectors from all `docs`, and a network from those `labelled` documents that `labels`
    (doc_id, quality) marks."""
    return train(word_vectors(docs), *labelled_sample(labelled, labels, "quality", SAMPLE_ROWS, SAMPLE_CHARS))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every row: the probability of being good."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = np.concatenate([model.score(data, offsets) for _, _, data, offsets in blocks(texts)])
        return [pa.array(scores.astype(np.float64))]

    return per_document(docs, compute, "score double")
