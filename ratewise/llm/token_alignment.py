"""How the tokens of two vocabularies correspond, counted over a corpus.

Every text is encoded twice: by a byte-level BPE rank file (side A) and by a SentencePiece model (side B). Where
tokens of both sides end at the same byte, the text is cut into groups, and every A token of a group is linked with
every B token in it. How many documents link a pair of ids says how well the two correspond, and a link is one of the
best if no other partner of its A token occurs in more documents.

Neither vocabulary joins a space to what comes before it, so texts are aligned one space-led chunk at a time, and each
worker aligns a chunk once.

The counts come from external spill counting. Tasks collect (pair, document) records; full buffers are radix-partitioned by
the A token into compressed sorted runs, with the number of documents of each pair beside them. A heap merge of
these runs adds up the counts, A token by A token, so the highest count of each is known as soon as its
last pair has passed. The records, dealt by A token and by buffer so that a token that occurs everywhere is still
spread over many tasks, then stream past the counts and give each document its share. Runs are rows of a table in
the shared folder, so a lost executor costs its tasks only.

A null or empty text has no tokens. Neither has one whose tokens do not spell it byte for byte, such as one with
the character U+2581, by which SentencePiece marks spaces. Repeated rows count as documents of their own.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewise.llm.corpus import blocks, stretch_sums
from ratewise.llm.tokens import encoding, parts
from ratewise.sources.storage import job_dir

#: Parts into which A tokens are dealt.
RADIX = 16

#: Records that a task collects before it writes runs, entries of a compressed frame, and runs merged at once.
HELD_RECORDS, FRAME, MERGED_RUNS = 1 << 21, 1 << 17, 64

#: Chunks a worker remembers; beyond it the memory starts anew, which only costs time.
REMEMBERED_CHUNKS = 300_000

#: New chunks encoded as one text.
CHUNKS_AT_ONCE = 5_000

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

_DOCUMENT, _COUNTS, _RECORDS = 0, 1, 2
_NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def _index(bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, new bounds) of the stretches `chosen` of an array cut at `bounds`, one after the other."""
    sizes = bounds[chosen + 1] - bounds[chosen]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(ends[-1]) + np.repeat(bounds[chosen] - ends[:-1], sizes), ends


class Aligner:
    """Aligned chunks of text: token and group counts, linked pairs and the groups in writing."""

    def __init__(self, rank_file: str, piece_file: str):
        self.a, self.b = encoding(rank_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.space = self.b.piece_to_id("▁")
        self.a_bytes = [b""] * self.a.n_vocab
        for token in self.a.token_byte_values():
            self.a_bytes[self.a.encode_single_token(token)] = token
        self.b_bytes = []
        for i in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(i)
            byte = _BYTE_PIECE.fullmatch(piece)
            self.b_bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.names = {mark: np.array([f"{i}{mark}" for i in ids], object) for mark in ",|;"}
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.written: list[str] = []
        self.spelt = np.zeros(0, bool)
        self.numbers = np.zeros((0, 4), np.int64)
        self.pairs, self.weights, self.bounds = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _encoded(self, text: str) -> tuple[list[int], list[int]]:
        """Both sides' ids of a text that begins with a space; none if they do not spell it."""
        a = [i for part in parts(text) for i in self.a.encode_ordinary(part)]
        b = self.b.encode(text[1:]) or [self.space]
        spelt = text.encode()
        whole = b"".join([self.b_bytes[i] for i in b]) == spelt == b"".join([self.a_bytes[i] for i in a])
        return (a, b) if whole else ([], [])

    def _learn(self, chunks: list[str]) -> None:
        # Chunks that end in white space are encoded alone, all others as one text, whose tokens end with them.
        alone = [c for c in chunks if c[-1].isspace() or "▁" in c]
        rest = list(set(chunks).difference(alone))
        joined, sides, sizes = [], [], []
        for first in range(0, len(rest), CHUNKS_AT_ONCE):
            some = rest[first : first + CHUNKS_AT_ONCE]
            ends = np.cumsum([0, *[len(c.encode()) for c in some]])
            a, b = map(np.array, self._encoded("".join(some)))
            if not len(a):  # one of them cannot be spelt, the others can
                alone += some
                continue
            joined += some
            sides.append((a, b))
            sizes.append([np.diff(np.searchsorted(np.cumsum(size[ids]), ends, "right")) for ids, size in ((a, self.a_sizes), (b, self.b_sizes))])
        for text in alone:
            sides.append(self._encoded(text))
            sizes.append([[len(ids)] for ids in sides[-1]])
        chunks = joined + alone
        a, b = (np.concatenate(side).astype(np.int64) for side in zip(*sides, strict=True))
        chunk_a, chunk_b = (np.concatenate([[0], np.cumsum(np.concatenate(side))]).astype(np.int64) for side in zip(*sizes, strict=True))
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        groups = np.concatenate([[0], np.searchsorted(cuts, np.concatenate([[0], ends_a])[chunk_a[1:]], "right")])

        # Distinct ids of each group with their numbers, then all pairs of them.
        found_a, times_a = np.unique(group_a * len(self.a_bytes) + a, return_counts=True)
        found_b, times_b = np.unique(group_b * len(self.b_bytes) + b, return_counts=True)
        owner = found_a // len(self.a_bytes)
        at, ends = _index(np.searchsorted(found_b // len(self.b_bytes), np.arange(len(cuts) + 1)), owner)
        width = np.diff(ends)
        pairs = np.repeat(found_a % len(self.a_bytes), width) * len(self.b_bytes) + found_b[at] % len(self.b_bytes)
        weights = np.repeat(times_a, width) * times_b[at]
        bounds = np.searchsorted(np.repeat(owner, width), groups)

        numbers = np.stack([np.diff(chunk_a), np.diff(chunk_b), np.diff(groups), stretch_sums(weights, bounds)], 1)
        self.places.update(zip(chunks, range(len(self.places), len(self.places) + len(chunks)), strict=True))
        self.written += self._writing(a, b, group_a, group_b, chunk_a + chunk_b)
        self.spelt = np.concatenate([self.spelt, np.diff(chunk_a) > 0])
        self.numbers = np.concatenate([self.numbers, numbers])
        self.pairs, self.weights = np.concatenate([self.pairs, pairs]), np.concatenate([self.weights, weights])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])

    def _writing(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The groups of each chunk as text: ids of a side joined by commas, a bar after A and a semicolon after B."""
        out = np.empty(len(a) + len(b), object)
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
        out[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = np.where(last_a, self.names["|"][a], self.names[","][a])
        out[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = np.where(last_b, self.names[";"][b], self.names[","][b])
        tokens, cuts = out.tolist(), bounds.tolist()
        return ["".join(tokens[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """(counts, digest of the groups) of each text, and (text, pair, links) for its distinct pairs, by text and pair."""
        if len(self.places) > REMEMBERED_CHUNKS:
            self._forget()
        chunks = [_BEFORE_SPACE.split(f" {t}") if t else [] for t in texts]
        new = list(set(chain.from_iterable(chunks)).difference(self.places))
        if new:
            self._learn(new)
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(chunks)), np.int64)
        bounds = np.cumsum([0, *map(len, chunks)])
        whole = stretch_sums((~self.spelt[at]).astype(np.int64), bounds) == 0
        sizes = np.diff(bounds) * whole
        at, bounds = at[np.repeat(whole, np.diff(bounds))], np.concatenate([[0], np.cumsum(sizes)])
        chosen, digests = at.tolist(), []
        for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            groups = "".join([self.written[c] for c in chosen[i:j]])
            digests.append(hashlib.sha256(groups[:-1].encode()).hexdigest() if groups else "")
        places, ends = _index(self.bounds, at)
        span = len(self.a_bytes) * len(self.b_bytes)
        owner = np.repeat(np.arange(len(texts)), np.diff(ends[bounds]))
        keys = owner * span + self.pairs[places]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        links = np.add.reduceat(self.weights[places][order], first) if len(first) else first
        text, pair = np.divmod(keys[first], span)
        return stretch_sums(self.numbers[at], bounds), digests, text, pair, links


@lru_cache(maxsize=1)
def _aligner(rank_file: str, piece_file: str) -> Aligner:
    return Aligner(rank_file, piece_file)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length, not empty, as a compressed frame: first values, then differences."""
    rows = np.stack(columns).astype("<i8")
    steps = np.diff(rows, axis=1)
    small = int(np.abs(steps).max(initial=0) < 1 << 31)
    return bytes([len(columns), small]) + zstandard.compress(rows[:, 0].tobytes() + steps.astype("<i4" if small else "<i8").tobytes(), 1)


def unpack(frame: bytes) -> np.ndarray:
    width, data = frame[0], zstandard.decompress(memoryview(frame)[2:])
    steps = np.frombuffer(data, "<i4" if frame[1] else "<i8", offset=8 * width).reshape(width, -1)
    return np.cumsum(np.concatenate([np.frombuffer(data, "<i8", width)[:, None], steps], axis=1), axis=1)


def merge(runs: Iterable[Iterable[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(pairs, summed counts) of many runs in ascending order of pairs. A run is a sequence of frames; the heap holds
    the last pair of each run's open frame, and everything up to the smallest of them is complete."""
    readers, heads, heap = [iter(r) for r in runs], {}, []

    def advance(i: int) -> None:
        heads.pop(i, None)
        if frame := next(readers[i], None):
            heads[i] = unpack(frame)
            heapq.heappush(heap, (int(heads[i][0, -1]), i))

    for i in range(len(readers)):
        advance(i)
    while heap:
        limit, ready = heap[0][0], []
        for i, head in heads.items():
            cut = np.searchsorted(head[0], limit, "right")
            ready.append(head[:, :cut])
            heads[i] = head[:, cut:]
        while heap and heap[0][0] == limit:
            advance(heapq.heappop(heap)[1])
        both = np.concatenate(ready, axis=1)
        pairs, at = np.unique(both[0], return_inverse=True)
        yield pairs, np.bincount(at, both[1]).astype(np.int64)


def with_best(merged: Iterator[tuple[np.ndarray, np.ndarray]], per_token: int) -> Iterator[bytes]:
    """Frames of (pair, count, whether no pair of the same A token has a higher count)."""
    pairs = counts = np.zeros(0, np.int64)
    for more in chain(merged, [None]):
        if more is not None:
            pairs, counts = np.concatenate([pairs, more[0]]), np.concatenate([counts, more[1]])
        token = pairs // per_token
        # The last token may go on in what is still to come.
        end = len(pairs) if more is None else int(np.searchsorted(token, token[-1])) if len(token) else 0
        if end and (more is None or end >= FRAME):
            starts = np.flatnonzero(np.diff(token[:end], prepend=-1))
            highest = np.repeat(np.maximum.reduceat(counts[:end], starts), np.diff(np.append(starts, end)))
            best = (counts[:end] == highest).astype(np.int64)
            for i in range(0, end, FRAME):
                yield pack(pairs[i : min(i + FRAME, end)], counts[i : min(i + FRAME, end)], best[i : min(i + FRAME, end)])
            pairs, counts = pairs[end:], counts[end:]


def _runs(rows: list[np.ndarray], pairs: list[np.ndarray], links: list[np.ndarray], per_token: int) -> Iterator[tuple[int, int, bytes]]:
    """(part, kind, frame) of one full buffer: its records by pair, and how many documents each pair has."""
    row, pair, times = map(np.concatenate, (rows, pairs, links))
    part = pair // per_token % RADIX
    for p in range(RADIX):
        mine = np.flatnonzero(part == p)
        mine = mine[np.argsort(pair[mine], kind="stable")]
        for i in range(0, len(mine), FRAME):
            some = mine[i : i + FRAME]
            distinct, counts = np.unique(pair[some], return_counts=True)
            yield p, _COUNTS, pack(distinct, counts)
            yield p, _RECORDS, pack(pair[some], row[some], times[some])


def _stored(docs: DataFrame, rank_file: str, piece_file: str, folder: str, salts: int, held_records: int) -> DataFrame:
    """Aligned documents and the runs of their pairs, as rows of one table."""
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"kind int, row long, doc_id {key}, {', '.join(f'{n} long' for n in _NUMBERS)}, groups_sha256 string, part int, salt int, run binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(rank_file, piece_file)
        task = TaskContext.get().partitionId()
        row, salt, held = task << 33, task, ([], [], [])
        names, types = zip(*[(f.name, f.type) for f in target], strict=True)
        # Rows of one kind leave the columns of the other empty.
        full = lambda n, **given: pa.RecordBatch.from_arrays(
            [pa.array(given[c], t) if c in given else pa.nulls(n, t) for c, t in zip(names, types, strict=True)], list(names)
        )

        def spilled() -> pa.RecordBatch:
            part, kind, frames = zip(*_runs(*held, len(aligner.b_bytes)), strict=True)
            for column in held:
                column.clear()
            return full(len(part), part=part, kind=kind, run=frames, salt=[salt % salts] * len(part))

        for batch in batches:
            for first, end, _, _ in blocks(batch.column(1)):
                some = batch.slice(first, end - first)
                numbers, digests, text, pair, links = aligner.align(some.column(1).fill_null("").to_pylist())
                ids = np.arange(row, row + len(digests))
                counts = dict(zip(_NUMBERS, numbers.T, strict=True))
                yield full(len(ids), kind=np.full(len(ids), _DOCUMENT), row=ids, doc_id=some.column(0), groups_sha256=digests, **counts)
                for column, values in zip(held, (text + row, pair, links), strict=True):
                    column.append(values)
                row += len(ids)
                if sum(map(len, held[0])) >= held_records:
                    yield spilled()
                    salt += 1
        if sum(map(len, held[0])):
            yield spilled()

    target = to_arrow_schema(StructType.fromDDL(schema))
    docs.select("doc_id", "text").mapInArrow(run, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def _totals(runs: DataFrame, per_token: int) -> DataFrame:
    """``part, run``: every pair's number of documents over the whole corpus, and whether it is a best one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> Iterator[pa.RecordBatch]:
            for frame in with_best(merge(open_runs), per_token):
                yield pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([frame], pa.binary())], ["part", "run"])

        current, open_runs = None, []
        for part, frame in _rows(batches):
            if part != current:
                yield from finished()
                current, open_runs = part, []
            open_runs.append([frame])
            if len(open_runs) >= MERGED_RUNS:
                open_runs = [[pack(*both) for both in merge(open_runs)]]
        yield from finished()

    return runs.repartition(RADIX, "part").sortWithinPartitions("part").mapInArrow(run, "part int, run binary")


def _shares(dealt: DataFrame) -> DataFrame:
    """``row, n_best, count_sum``: what the pairs of each part add to a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, frames, table = None, [], None
        for part, salt, kind, frame in _rows(batches):
            if (part, salt) != current:
                current, frames, table = (part, salt), [], None
            if kind == _COUNTS:
                frames.append(unpack(frame))
                continue
            if table is None:
                table = np.concatenate(frames, axis=1)
                table = table[:, np.argsort(table[0])]
            pair, row, times = unpack(frame)
            _, counts, best = table[:, np.searchsorted(table[0], pair)]
            rows, at = np.unique(row, return_inverse=True)
            sums = [np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)]
            np.add.at(sums[0], at, times * best)
            np.add.at(sums[1], at, times * counts)
            yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, sums)], ["row", "n_best", "count_sum"])

    ordered = dealt.sortWithinPartitions("part", "salt", "kind")
    return ordered.mapInArrow(run, "row long, n_best long, count_sum long").groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align(docs: DataFrame, rank_file: str, piece_file: str, held_records: int = HELD_RECORDS) -> DataFrame:
    """For every row of `docs`: ``n_a, n_b`` tokens, ``n_groups``, ``n_links``, how many of the links are
    among the best of their A token (``n_best``), the sum over links of the documents that have them
    (``count_sum``), and ``groups_sha256``, a digest of the groups in writing."""
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salts = -(-tasks // RADIX)
    stored = _stored(docs, rank_file, piece_file, job_dir(spark, "token_alignment"), salts, held_records)
    per_token = sentencepiece.SentencePieceProcessor(model_file=piece_file).vocab_size()
    totals = _totals(stored.where(F.col("kind") == _COUNTS).select("part", "run"), per_token)
    copied = totals.select("part", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"), F.lit(_COUNTS).alias("kind"), "run")
    records = stored.where(F.col("kind") == _RECORDS).select("part", "salt", "kind", "run")
    shares = _shares(copied.unionByName(records).repartition(RADIX * salts, "part", "salt"))
    found = stored.where(F.col("kind") == _DOCUMENT).join(shares, "row", "left")
    share = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return found.select("doc_id", *_NUMBERS, share("n_best"), share("count_sum"), "groups_sha256")
