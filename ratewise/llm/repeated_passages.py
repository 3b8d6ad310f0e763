"""Removal of every passage that occurs more than once in a corpus, by distributed prefix doubling.

A substring's rank is a hash that equal substrings share. Ranks of length 100 are compared first; the rank
of 200 bytes is that of the pair of ranks at a position and 100 bytes further on, and only positions whose
shorter ranks were not unique get one. Each round sorts ranks in shards spread over the cluster and keeps
those found twice as sorted arrays in the shared folder, where workers look them up.

The first round need not rank every position. Every window of 200 bytes is represented by the smallest rank
of length 100 in it, which equal windows share, so about one position in fifty is sorted.

Matches never cross documents. Tasks remove their own repeats before they send ranks, so a passage that
a third of all documents share costs one entry for each task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.corpus import Substrings, blocks, mix, packed, per_document, with_row
from ratewise.llm.shared_arrays import Repeated, repeated

#: A passage this long, in bytes, is removed wherever it occurs if it occurs more than once.
PASSAGE = 200
HALF = PASSAGE // 2


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) over each stretch of `width` values, by doubling."""
    n = len(values) - width + 1
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:n], values[width - reach : width - reach + n])


def _half_ranks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ranks of length HALF by position, starts of whole passages, smallest rank in each of those)."""
    ranks = Substrings(data).grams(HALF)
    room = np.maximum(np.diff(offsets) - PASSAGE + 1, 0)
    starts = np.arange(room.sum()) + np.repeat(offsets[:-1] - (np.cumsum(room) - room), room)
    if not len(starts):
        return ranks, starts, ranks[:0]
    return ranks, starts, _sliding(ranks, HALF + 1, np.minimum)[starts]


def _representatives(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The rank at each position that has the smallest one of some passage around it."""
    ranks, starts, smallest = _half_ranks(data, offsets)
    if not len(starts):
        return ranks[:0]
    around = np.zeros(len(ranks) + HALF, np.uint64)  # by passage start, shifted by HALF
    around[starts + HALF] = smallest
    return ranks[(_sliding(around, HALF + 1, np.maximum)[: len(ranks)] == ranks) & (ranks > 0)]


def _passages(data: np.ndarray, offsets: np.ndarray, halves: Repeated) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ranks) of the passages whose smallest half occurs more than once."""
    ranks, starts, smallest = _half_ranks(data, offsets)
    if len(starts):
        # Neighbouring passages mostly share their smallest half, so each run is looked up once.
        first = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
        starts = starts[np.repeat(halves.hold(smallest[first]), np.diff(np.r_[first, len(starts)]))]
    return starts, mix(ranks[starts] * np.uint64(0x9E3779B97F4A7C15) ^ ranks[starts + HALF]) if len(starts) else ranks[:0]


def _cut(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, whole_characters: bool) -> tuple[np.ndarray, ...]:
    """(bytes, removed bytes, removed runs) by document, and what is left, packed. With `whole_characters`, one
    that a passage begins or ends in is removed too."""
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, starts + PASSAGE, 1)
    removed = np.cumsum(edges[:-1]) > 0
    if whole_characters and len(starts):
        first = np.flatnonzero((data & 0xC0) != 0x80)  # all bytes but those that continue a character
        removed = np.repeat(np.logical_or.reduceat(removed, first), np.diff(np.r_[first, len(data)]))
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    opens[inner] = removed[inner]  # a run ends with its document
    total = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][offsets])
    kept = data[~removed]
    bounds = np.r_[0, np.cumsum(~removed)][offsets]
    return np.diff(offsets), total(removed), total(opens), packed(kept, bounds, len(offsets) - 1)


def remove_repeated(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), whole_characters: bool = False) -> DataFrame:
    """The columns `keep` of every row with ``n_bytes, n_removed, n_spans`` and ``kept``: the UTF-8 bytes
    outside passages that occur more than once in `docs`, in order. A null text counts as empty; a text
    shorter than a passage is never touched; of repeated rows, each loses all its passages."""
    halves = repeated(docs, _representatives, "half_passages")
    whole = repeated(docs, lambda data, offsets: _passages(data, offsets, halves)[1], "passages")

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = []
        for _, _, data, offsets in blocks(texts):
            starts, ranks = _passages(data, offsets, halves)
            parts.append(_cut(data, offsets, starts[whole.hold(ranks)], whole_characters))
        *numbers, kept = zip(*parts, strict=True)
        return [*[pa.array(np.concatenate(n), pa.int64()) for n in numbers], pa.concat_arrays(kept)]

    return per_document(docs, compute, "n_bytes long, n_removed long, n_spans long, kept binary", keep)


def without_repeated(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with their repeated passages cut out of ``text``, and ``n_chars`` to match where
    there is one. A character that a passage begins or ends in goes with it; a null text stays null."""
    cut = remove_repeated(with_row(docs), ("text", "row"), whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    made = {"text": text}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.when(F.col("n_removed") > 0, F.length(text)).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[made.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
