"""Shared pieces of the corpus operators: reading documents and hashing text in blocks.

Workers see texts as one flat UTF-8 byte array per block of documents, so words, shingles and
substrings of thousands of documents are found and hashed by a handful of NumPy passes. A block
holds whole documents: about `BLOCK_BYTES` of them, or a single longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 21

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The `documents` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def held_out(doc_id: Column, modulus: int, remainder: int) -> Column:
    """Whether a document belongs to the fold kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % modulus == remainder, F.lit(False))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive blocks of a text column; null is empty.
    Row i of a block is ``bytes[offsets[i]:offsets[i + 1]]``."""
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, n + 1, texts.offset * 8)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, end, flat[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte as it is."""
    return _LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


class Substrings:
    """64-bit hashes of any substrings of a block, from one running polynomial sum."""

    def __init__(self, data: np.ndarray):
        self.powers = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.powers[0][: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.powers[1][starts])

    def grams(self, length: int) -> np.ndarray:
        """Hashes of all substrings of `length` bytes, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.powers[1][:n])


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _POWERS[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)])) for b in (_BASE, _BASE_INVERSE)]
    return _POWERS[0], _POWERS[1]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, bounds): the words of a block, and where each document's words begin
    among them (one entry more than documents)."""
    inside = ~_IS_SPACE[data]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def packed(values: np.ndarray, bounds: np.ndarray, rows: int) -> pa.Array:
    """A binary column whose row i holds ``values[bounds[i]:bounds[i + 1]]`` as raw bytes."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        rows,
        [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64) * values.itemsize), pa.py_buffer(np.ascontiguousarray(values))],
    ).cast(pa.binary())


def per_document(docs: DataFrame, compute, schema: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of `docs` and those that `compute` makes of each text, without moving any row.

    `compute` gets the texts of a block of documents as an Arrow column, null texts as empty ones, and
    returns one Arrow array for each column of `schema`."""
    made = StructType.fromDDL(schema)
    kept = [docs.schema[c] for c in keep]
    names = [f.name for f in [*kept, *made]]
    # A text that is kept is sent once.
    place = keep.index("text") if "text" in keep else len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in blocks(batch.column(place)):
                part = batch.slice(first, end - first).columns
                yield pa.RecordBatch.from_arrays([*part[: len(keep)], *compute(part[place].fill_null(""))], names)

    sent = keep if "text" in keep else (*keep, "text")
    return docs.select(*sent).mapInArrow(run, StructType([*kept, *made]))


def with_row(docs: DataFrame) -> DataFrame:
    """``text`` and all other columns as one struct ``row``, so that columns added on the way clash with none of
    them; `as_before` takes them out again."""
    others = [c for c in docs.columns if c != "text"]
    return docs.select("text", F.struct(*others, F.lit(None).cast("int").alias("_" * (1 + max(map(len, docs.columns))))).alias("row"))


def as_before(docs: DataFrame) -> list[Column]:
    """The columns of `docs`, taken from rows that `with_row` made of it."""
    return [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]


def stretch_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of `values`; empty stretches are zero."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.diff(bounds) > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0)
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, chars: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels for training: `rows` of each class at most and `chars` characters in all,
    the same ones on every run. Rows without a label are ignored.

    The classes take turns. Texts longer than a hundredth of `chars` come after all others of their
    class, and one that no longer fits is passed over, so long texts do not shut out the rest. A text
    gives its first ``chars / 2`` characters at most, so there is always room for one of each class."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    texts = docs.select("doc_id", F.substring(F.coalesce("text", F.lit("")), 1, chars // 2).alias("text"))
    # Ids and lengths are chosen first, so that texts are sent only for the sample.
    sizes = texts.select("doc_id", F.length("text").alias("size")).join(known, "doc_id")
    late = F.greatest("size", F.lit(chars // 100))
    classes = [sizes.where(F.col("label") == value).orderBy(late, order, "doc_id").limit(rows).collect() for value in (0, 1)]
    chosen, left = [], chars
    for row in chain.from_iterable(zip_longest(*classes)):
        if row and row["size"] <= left:
            chosen.append(row)
            left -= row["size"]
    picked = texts.join(F.broadcast(docs.sparkSession.createDataFrame(chosen, sizes.schema)), "doc_id")
    found = picked.orderBy(order, "doc_id").collect()
    return [row["text"] for row in found], np.array([row["label"] for row in found], np.float32)
