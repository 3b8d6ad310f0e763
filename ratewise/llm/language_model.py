"""An interpolated modified Kneser-Ney bigram model, counted in Spark and read by memory mapping.

Counting: every task counts the distinct pairs of neighbouring tokens in its texts and sends them, by
the first token's hash, as one sorted array to each shard. A shard adds the arrays, so it knows every
successor of its tokens: the discounted pair counts and what each token leaves to the lower order. The
lower order counts in how many different contexts a token occurs, added the same way by token.

Storage: each shard is a few sorted arrays in the session's shared folder. Scoring workers map them into
memory and look up the sorted hashes of a block of documents at once, so pages are shared by all workers
of a machine and only those needed are read.

Texts are lower-cased (A-Z); tokens are what ASCII white space separates, and one end token closes each
text. A null text counts as empty: just the end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.corpus import Substrings, blocks, lower_ascii, per_document, stretch_sums, words
from ratewise.llm.shared_arrays import array_folder, find, shard_of, store

END = np.uint64(1)

#: Text bytes counted at once by a task; what it holds grows with this, not with its input.
COUNT_BYTES = 24 << 20


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(token hashes of a block with an end token after each document, bounds of documents)."""
    text = lower_ascii(data)
    starts, ends, bounds = words(text, offsets)
    hashes = Substrings(text).hashes(starts, ends)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def contexts(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each token; a document begins after an end token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = END
    return before


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of token pairs that keeps the order of the first token's upper half, so that the pairs of
    a shard are those of its tokens."""
    low = (first * np.uint64(0x9E3779B97F4A7C15)) ^ second
    low = (low ^ (low >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (first & np.uint64(0xFFFFFFFF00000000)) | (low >> np.uint64(32))


def _summed(keys: tuple[np.ndarray, ...], counts: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Distinct keys in order, with their counts added."""
    order = np.lexsort(keys[::-1])
    keys, counts = tuple(k[order] for k in keys), counts[order]
    first = np.ones(len(counts), bool)
    first[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    starts = np.flatnonzero(first)
    return tuple(k[starts] for k in keys), np.add.reduceat(counts, starts) if len(starts) else counts


def _by_shard(keys: tuple[np.ndarray, ...], counts: np.ndarray, shards: int) -> Iterator[tuple]:
    """(shard, keys..., counts) of sorted keys, as bytes."""
    cuts = np.searchsorted(shard_of(keys[0], shards), np.arange(shards + 1))
    for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            yield shard, *[k[a:b].tobytes() for k in keys], counts[a:b].astype("<u4").tobytes()


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays lie, and the model's constants."""

    folder: str
    shards: int
    tokens: int
    types: int
    discounts: tuple[float, float, float]
    lower_discount: float
    contexts: int


def _discounts(n: list[float]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts of counts 1, 2 and above, from how many counts are 1, 2, 3 and 4."""
    if min(n) <= 0:
        return 0.5, 0.75, 0.9
    y = n[0] / (n[0] + 2 * n[1])
    made = [k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)]
    return tuple(float(min(max(d, 0.05), k + 0.95)) for k, d in enumerate(made))


def train(docs: DataFrame) -> LanguageModel:
    """Count all `docs` and store the model under the session's checkpoint folder."""
    spark = docs.sparkSession
    folder = array_folder(spark, "language_model")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                tokens, bounds = token_stream(data, offsets)
                held.append((contexts(tokens, bounds), tokens))
                size += len(data)
                if size >= COUNT_BYTES:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    def flush(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        first, second = (np.concatenate(side) for side in zip(*held, strict=True))
        keys, counts = _summed((first, second), np.ones(len(first), np.int64))
        columns = list(zip(*_by_shard(keys, counts, shards), strict=True))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "first", "second", "counts"])

    def successors(group: pd.DataFrame) -> pd.DataFrame:
        """Store a shard's pairs and contexts; return by token in how many contexts it occurs here."""
        sides = [np.concatenate([np.frombuffer(b, "<u8") for b in group[side]]) for side in ("first", "second")]
        counts = np.concatenate([np.frombuffer(b, "<u4") for b in group["counts"]]).astype(np.int64)
        (first, second), counts = _summed(tuple(sides), counts)
        starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
        ones, twos = (np.add.reduceat((counts == k).astype(np.int64), starts) for k in (1, 2))
        distinct = np.diff(np.r_[starts, len(first)])
        pairs = pair_hash(first, second)
        order = np.argsort(pairs, kind="stable")
        shard = int(group["shard"].iloc[0])
        # Most pairs occur once: they are the hashes that the list of repeated ones does not have.
        often = order[counts[order] > 1]
        store(folder, f"pairs-{shard}", once=pairs[order[counts[order] == 1]], often=pairs[often], counts=counts[often].astype("<u4"))
        shape = np.stack([np.add.reduceat(counts, starts), ones, twos, distinct - ones - twos], 1).astype("<u4")
        store(folder, f"contexts-{shard}", tokens=first[starts], shape=shape)
        order = np.argsort(second, kind="stable")
        second, counts_by_token = second[order], counts[order]
        starts = np.flatnonzero(np.r_[True, second[1:] != second[:-1]])
        token, followed = second[starts], np.diff(np.r_[starts, len(second)]).astype("<u4")
        total = np.add.reduceat(counts_by_token, starts).astype("<u4")
        cuts = np.searchsorted(shard_of(token, shards), np.arange(shards + 1))
        rows = [
            (s, token[a:b].tobytes(), followed[a:b].tobytes(), total[a:b].tobytes(), b"")
            for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if b > a
        ]
        spectrum = np.array([(counts == k).sum() for k in (1, 2, 3, 4)], "<i8").tobytes()
        rows[0] = (*rows[0][:4], spectrum)
        return pd.DataFrame(rows, columns=["shard", "token", "contexts", "counts", "spectrum"])

    def lower(group: pd.DataFrame) -> pd.DataFrame:
        """Store how often, and in how many contexts, each token of a shard occurs."""
        token, followed, total = (
            np.concatenate([np.frombuffer(b, kind) for b in group[side]]) for side, kind in (("token", "<u8"), ("contexts", "<u4"), ("counts", "<u4"))
        )
        order = np.argsort(token, kind="stable")
        token = token[order]
        starts = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        followed, total = (np.add.reduceat(x[order].astype(np.int64), starts) for x in (followed, total))
        store(folder, f"tokens-{int(group['shard'].iloc[0])}", tokens=token[starts], counts=np.stack([total, followed], 1).astype("<u4"))
        spectrum = np.sum([np.frombuffer(s, "<i8") for s in group["spectrum"] if s] or [np.zeros(4, np.int64)], axis=0)
        row = [int(total.sum()), len(starts), int(followed.sum()), int((followed == 1).sum()), int((followed == 2).sum()), *map(int, spectrum)]
        return pd.DataFrame([row], columns=SUMS)

    counted = docs.select("text").mapInArrow(count, "shard long, first binary, second binary, counts binary")
    by_token = counted.groupBy("shard").applyInPandas(successors, "shard long, token binary, contexts binary, counts binary, spectrum binary")
    sums = by_token.groupBy("shard").applyInPandas(lower, ", ".join(f"{c} long" for c in SUMS)).agg(*[F.sum(c).alias(c) for c in SUMS]).first()
    n = {c: sums[c] or 0 for c in SUMS}
    once, twice = n["in_one"], n["in_two"]
    return LanguageModel(
        folder, shards, n["tokens"], n["types"], _discounts([n[f"pairs_{k}"] for k in (1, 2, 3, 4)]),
        once / (once + 2 * twice) if once and twice else 0.5, n["contexts"],
    )


SUMS = ["tokens", "types", "contexts", "in_one", "in_two", "pairs_1", "pairs_2", "pairs_3", "pairs_4"]


def log_probabilities(model: LanguageModel, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log10 probability of each token after the one before it, how often training saw the token)."""
    token, at = np.unique(tokens, return_inverse=True)
    counts = find(model.folder, model.shards, "tokens", "tokens", token, "counts", 2).astype(np.float64)[at]
    context, at = np.unique(before, return_inverse=True)
    total, ones, twos, more = find(model.folder, model.shards, "contexts", "tokens", context, "shape", 4).astype(np.float64)[at].T
    pair, at = np.unique(pair_hash(before, tokens), return_inverse=True)
    seen = find(model.folder, model.shards, "pairs", "often", pair, "counts")[:, 0]
    seen = np.where(seen == 0, find(model.folder, model.shards, "pairs", "once", pair)[:, 0], seen).astype(np.float64)[at]

    # Unseen tokens share what the lower order leaves over, as if they were one more type.
    d = model.lower_discount
    lower = (np.maximum(counts[:, 1] - d, 0) + d * model.types / (model.types + 1)) / max(model.contexts, 1) if model.types else np.ones(len(tokens))
    d1, d2, d3 = model.discounts
    discounted = np.maximum(seen - np.select([seen == 0, seen == 1, seen == 2], [0, d1, d2], d3), 0)
    left = np.where(total > 0, d1 * ones + d2 * twos + d3 * more, 1.0)
    return np.log10((discounted + left * lower) / np.maximum(total, 1)), counts[:, 0]


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score``: the log10 probability of each text under the
    model and, for comparison, under token frequencies with one added to each."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = []
        for _, _, data, offsets in blocks(texts):
            tokens, bounds = token_stream(data, offsets)
            logs, counts = log_probabilities(model, tokens, contexts(tokens, bounds))
            base = np.log10((counts + 1) / (model.tokens + model.types + 1))
            sums = [stretch_sums(x, bounds) for x in ((counts > 0).astype(np.int64), base, logs)]
            parts.append([np.diff(bounds), *sums])
        return [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]

    return per_document(docs, compute, "n_tokens long, n_known long, base_score double, score double")
