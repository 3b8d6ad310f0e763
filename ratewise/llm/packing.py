"""Packing of tokenized documents into fixed-length training sequences.

Every document is cut into whole windows of the longest context size while it fills them; what is
left is routed to the smallest context tier that holds it. Each tier is packed into sequences of its own
context size, the longest tier first: a piece of the tier opens a sequence, and the gap is filled from the
shorter tiers, best fit first. A gap that no whole piece fits is closed by cutting one; only in the longest
context a gap too small to be worth a cut is padded. What remains when the pieces of a pool run out
becomes full sequences of still shorter contexts.
Sequences of one context size are then dealt to step groups of near-equal real length.

A pool is what one task reads in a row, so documents are never shuffled: cost is linear, memory is
bounded by the pool, and a hot source or a very long document changes nothing. A null or empty text
still has its end token.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ratewise.llm.corpus import blocks, read_documents
from ratewise.llm.vocabulary import chunk_encoder

#: Context sizes, longest first; each is a power of two.
TIERS = (1024, 512, 256, 128, 64)

#: Tokens packed together, at least; a longer document makes a longer pool.
POOL_TOKENS = 1 << 21

#: Gaps below this many tokens are padded rather than filled by cutting a piece.
SMALLEST_CUT = 12

#: Sequences of one training step.
STEP_SEQUENCES = 8

PIECES = (
    "doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "context int, step_group long"
)


@dataclass
class Pool:
    """Sequences under construction: (document, start, length) pieces by sequence."""

    tiers: tuple[int, ...] = TIERS
    sequences: list[list[tuple[int, int, int]]] = field(default_factory=list)

    def pack(self, sizes: list[int]) -> list[list[tuple[int, int, int]]]:
        longest = self.tiers[0]
        shelves: dict[int, list[tuple[int, int, int]]] = {t: [] for t in self.tiers}
        for doc, size in enumerate(sizes):
            full = size - size % longest
            self.sequences += [[(doc, at, longest)] for at in range(0, full, longest)]
            if size > full:
                shelves[self._tier(size - full)].append((size - full, doc, full))
        for shelf in shelves.values():
            shelf.sort()
        while any(shelves.values()):
            context = next(t for t in self.tiers if shelves[t])
            size, doc, start = shelves[context].pop()
            window, gap = [(doc, start, size)], context - size
            while gap and (taken := self._take(shelves, gap, context)):
                size, doc, start = taken
                window.append((doc, start, size))
                gap -= size
            if gap and not any(shelves.values()):
                self._close(window)
            else:
                self.sequences.append(window)
        return self.sequences

    def _tier(self, size: int) -> int:
        return min(t for t in self.tiers if t >= size)

    def _take(self, shelves: dict, gap: int, context: int) -> tuple[int, int, int] | None:
        """The longest piece that fits, or the part of the shortest longer one that fills the gap."""
        for tier in self.tiers:
            shelf = shelves[tier]
            if shelf and shelf[0][0] <= gap:
                return shelf.pop(bisect_right(shelf, gap, key=lambda piece: piece[0]) - 1)
        if gap < SMALLEST_CUT and context == self.tiers[0]:
            return None
        for tier in reversed(self.tiers):
            if shelves[tier]:
                size, doc, start = shelves[tier].pop(0)
                insort(shelves[self._tier(size - gap)], (size - gap, doc, start + gap))
                return gap, doc, start
        return None

    def _close(self, window: list[tuple[int, int, int]]) -> None:
        """Cut the last, partly filled window into full sequences of shorter contexts."""
        left = sum(size for _, _, size in window)
        while window:
            room = next((t for t in self.tiers if t <= left), left)
            left -= room
            part = []
            while room:
                doc, start, size = window.pop(0)
                used = min(size, room)
                part.append((doc, start, used))
                room -= used
                if used < size:
                    window.insert(0, (doc, start + used, size - used))
            self.sequences.append(part)


def step_groups(lengths: np.ndarray, contexts: np.ndarray, per_step: int = STEP_SEQUENCES) -> np.ndarray:
    """A step number for each sequence: steps hold one context size, and are dealt the sequences
    longest first, there and back, so that their real lengths balance."""
    groups, used = np.zeros(len(lengths), np.int64), 0
    for context in np.unique(contexts)[::-1]:
        rows = np.flatnonzero(contexts == context)
        steps = -(-len(rows) // per_step)
        turn, place = np.divmod(np.arange(len(rows)), steps)
        groups[rows[np.argsort(-lengths[rows], kind="stable")]] = used + np.where(turn % 2, steps - 1 - place, place)
        used += steps
    return groups


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """One row for each piece of a document: where it starts in the document's ids, its length and
    checksum, and the sequence and offset at which it stands. `context` is the sequence's length
    with padding. Repeated rows are packed as often as they occur."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_file)
        # Sequence numbers carry the task's partition, so they are unique and the same on a retry.
        number = TaskContext.get().partitionId() << 33
        doc_ids, rows, held = [], [], 0
        for batch in batches:
            for first, end, _, _ in blocks(batch.column(1)):
                ids, bounds = encoder.encode(batch.column(1).slice(first, end - first).fill_null("").to_pylist(), end_id)
                doc_ids += batch.column(0).slice(first, end - first).to_pylist()
                rows += [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                held += len(ids)
                if held >= POOL_TOKENS:
                    made, number = _pieces(doc_ids, rows, number, batch.schema.field(0).type)
                    yield made
                    doc_ids, rows, held = [], [], 0
        if rows:
            yield _pieces(doc_ids, rows, number, batch.schema.field(0).type)[0]

    return docs.select("doc_id", "text").mapInArrow(run, PIECES.format(key=key))


def _pieces(doc_ids: list, rows: list[np.ndarray], number: int, key: pa.DataType) -> tuple[pa.RecordBatch, int]:
    sequences = Pool().pack([len(r) for r in rows])
    lengths = np.array([sum(size for _, _, size in s) for s in sequences])
    contexts = np.where(np.isin(lengths, TIERS), lengths, TIERS[0])
    groups = step_groups(lengths, contexts)
    out: list[list] = [[] for _ in range(9)]
    for i, sequence in enumerate(sequences):
        offset = 0
        for doc, start, size in sequence:
            crc = zlib.crc32(rows[doc][start : start + size].astype("<u4").tobytes())
            row = (doc_ids[doc], start, size, crc, len(rows[doc]), number + i, offset, int(contexts[i]), number + int(groups[i]))
            for column, value in zip(out, row, strict=True):
                column.append(value)
            offset += size
    types = [key, *[pa.int64()] * 6, pa.int32(), pa.int64()]
    names = [c.strip().split(" ")[0] for c in PIECES.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)], names), number + len(sequences)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str) -> DataFrame:
    """All `documents` as pieces of packed sequences."""
    return pack(read_documents(spark, tables_dir), tokenizer_file)
