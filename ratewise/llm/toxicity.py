"""Toxicity scores from a subword-bag classifier.

A word is the average of the embeddings of its character n-grams, and a linear softmax layer turns
that average into how toxic the word is. Embeddings and layer are trained jointly from document
labels: the log odds of a document are those of its most toxic words (a soft maximum), so one insult
in a long clean text counts, and training finds the words that explain the label. Misspelt and
derived words that training never saw share n-grams with those it did.

The model is fitted on the driver from a bounded, class-balanced sample of labelled documents; all
documents are scored where they lie. A null or empty text gets the score of a text without words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.corpus import Substrings, as_before, blocks, labelled_sample, lower_ascii, mix, per_document, stretch_sums, with_row, words

#: Labelled documents of each class that training uses, at most, and their total length.
SAMPLE_ROWS = 1_500
SAMPLE_CHARS = 6_000_000

#: Text bytes, or n-grams, that training handles at once.
TRAINING_BLOCK = 1 << 18

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
DIMENSIONS = 8

#: Documents at least this likely to be toxic are predicted, and rejected, as toxic.
TOXIC_FROM = 0.7

#: ASCII characters other than letters and digits end a word here, so that punctuation does not matter.
_LETTER = np.ones(256, bool)
_LETTER[:128] = [chr(i).isalnum() for i in range(128)]


def word_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, n-gram buckets, bounds of each word's n-grams, bounds of each document's words).
    A word counts once in a document, however often it occurs. The space before and after a word
    belongs to its n-grams and marks where it begins and ends."""
    spaced = np.where(_LETTER[data], lower_ascii(data), np.uint8(32))
    # A space after every document keeps its last word apart from the next one's first.
    text = np.insert(spaced, offsets, np.uint8(32))
    starts, ends, doc_words = words(text, offsets + np.arange(len(offsets)))
    hashes = Substrings(text)
    found = hashes.hashes(starts, ends)
    document = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(doc_words))
    first = np.sort(np.unique(mix(found ^ mix(document + np.uint64(1))), return_index=True)[1])
    found, starts, ends, doc_words = found[first], starts[first], ends[first], np.searchsorted(first, doc_words)
    grams, owners = [], []
    sizes = ends - starts + 2
    for n in GRAMS:
        count = np.maximum(sizes - n + 1, 0)
        first = np.cumsum(count) - count
        at = np.arange(count.sum()) + np.repeat(starts - 1 - first, count)
        grams.append((hashes.hashes(at, at + n) % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(count)
    counts = np.add.reduce(owners)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    flat = np.empty(bounds[-1], np.int32)
    filled = bounds[:-1].copy()
    for gram, count in zip(grams, owners, strict=True):
        first = np.cumsum(count) - count
        flat[np.arange(len(gram)) + np.repeat(filled - first, count)] = gram
        filled += count
    return found, flat, bounds, doc_words


def _soft_maximum(logits: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log of the summed odds of each document's words, each word's share in it)."""
    odds = np.exp(np.clip(logits, -30, 30))
    total = stretch_sums(odds, bounds) + 1e-4
    return np.log(total), odds / np.repeat(total, np.diff(bounds))


@dataclass
class SubwordModel:
    """What scoring needs: the log odds that each n-gram adds, and two constants."""

    grams: np.ndarray
    bias: float
    offset: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        _, flat, bounds, doc_words = word_grams(data, offsets)
        logits = stretch_sums(self.grams[flat], bounds) / np.maximum(np.diff(bounds), 1) + self.bias
        return 1 / (1 + np.exp(-(_soft_maximum(logits, doc_words)[0] + self.offset)))


@dataclass
class ConstantModel:
    """The same score for every text, for labels that do not tell texts apart."""

    value: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.full(len(offsets) - 1, self.value)


def _vocabulary(texts: list[str]) -> tuple[np.ndarray, ...]:
    """(word hashes, bounds of each text's words, distinct words in order of appearance, their n-gram buckets,
    bounds of each word's n-grams)."""
    none = np.zeros(0, np.uint64)
    found, ends, new, grams, sizes = [none], [np.zeros(1, np.int64)], [none], [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    # Small blocks keep the driver's memory low.
    for _, _, data, offsets in blocks(pa.array(texts, pa.string()), TRAINING_BLOCK):
        hashes, flat, bounds, doc_words = word_grams(data, offsets)
        distinct, first = np.unique(hashes, return_index=True)
        first = np.sort(first[~np.isin(distinct, np.concatenate(new))])
        size = np.diff(bounds)[first]
        found.append(hashes)
        ends.append(ends[-1][-1] + doc_words[1:])
        new.append(hashes[first])
        grams.append(flat[np.arange(size.sum()) + np.repeat(bounds[first] - (np.cumsum(size) - size), size)])
        sizes.append(size)
    return *map(np.concatenate, (found, ends, new, grams)), np.cumsum(np.concatenate(sizes))


def _gathered_sums(values: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[rows]`` over consecutive stretches, gathered piece by piece to save memory."""
    cuts = np.unique(np.searchsorted(bounds, np.arange(0, len(rows), TRAINING_BLOCK)))
    pieces = zip(cuts, [*cuts[1:], len(bounds) - 1], strict=True)
    return np.concatenate([stretch_sums(values[rows[bounds[a] : bounds[b]]], bounds[a : b + 1] - bounds[a]) for a, b in pieces])


def train(texts: list[str], labels: np.ndarray, epochs: int = 25, rate: float = 0.25) -> SubwordModel | ConstantModel:
    """Fit embeddings and softmax layer by Adam on all given documents at once. Without words or
    without labels of both classes, the score is the share of toxic labels, drawn towards a half."""
    rng = np.random.default_rng(7)
    found, doc_bounds, vocabulary, flat, gram_bounds = _vocabulary(texts)
    if not len(found) or len(set(labels.tolist())) < 2:
        return ConstantModel(float((labels.sum() + 1) / (len(labels) + 2)))
    order = np.argsort(vocabulary)
    word = order[np.searchsorted(vocabulary, found, sorter=order)]
    sizes = np.maximum(np.diff(gram_bounds), 1)[:, None]
    by_bucket = np.argsort(flat, kind="stable")
    used, bucket_starts = np.unique(flat[by_bucket], return_index=True)
    bucket_bounds = np.r_[bucket_starts, len(flat)]
    owner = np.repeat(np.arange(len(vocabulary), dtype=np.int32), np.diff(gram_bounds))[by_bucket]
    place = np.searchsorted(used, flat).astype(np.int32)

    table = rng.normal(0, 0.1, (len(used), DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, DIMENSIONS).astype(np.float32)
    constants = np.array([-5.0, 0.0], np.float32)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (table, layer, constants)]
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32) / len(labels)
    for step in range(1, epochs + 1):
        vectors = _gathered_sums(table, place, gram_bounds) / sizes
        logits = (vectors @ layer + constants[0])[word]
        pooled, share = _soft_maximum(logits, doc_bounds)
        error = (1 / (1 + np.exp(-(pooled + constants[1]))) - labels) * weight
        per_word = np.bincount(word, share * np.repeat(error, np.diff(doc_bounds)), len(vocabulary)).astype(np.float32)
        per_vector = per_word[:, None] / sizes * layer
        gradients = (
            _gathered_sums(per_vector, owner, bucket_bounds) + 1e-7 * table,
            vectors.T @ per_word,
            np.array([per_word.sum(), error.sum()], np.float32),
        )
        for parameter, gradient, (mean, square) in zip((table, layer, constants), gradients, state, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            parameter -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = table @ layer
    return SubwordModel(weights, float(constants[0]), float(constants[1]))


def fit(docs: DataFrame, labels: DataFrame) -> SubwordModel | ConstantModel:
    """A model from those `docs` that `labels` (doc_id, toxic) marks."""
    return train(*labelled_sample(docs, labels, "toxic", SAMPLE_ROWS, SAMPLE_CHARS))


def _scored(docs: DataFrame, model: SubwordModel | ConstantModel, keep: tuple[str, ...]) -> DataFrame:
    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = np.concatenate([model.score(data, offsets) for _, _, data, offsets in blocks(texts)])
        return [pa.array(scores.astype(np.float64))]

    return per_document(docs, compute, "score double", keep)


def score(docs: DataFrame, model: SubwordModel | ConstantModel) -> DataFrame:
    """``doc_id, score`` of every row: the probability of being toxic. Repeated rows get equal scores."""
    return _scored(docs, model, ("doc_id",))


def keep_clean(docs: DataFrame, model: SubwordModel | ConstantModel) -> DataFrame:
    """The rows of `docs` that are not predicted toxic, with their columns as they were."""
    return _scored(with_row(docs), model, ("text", "row")).where(F.col("score") < TOXIC_FROM).select(*as_before(docs))
