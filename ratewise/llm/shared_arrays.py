"""Sorted hash arrays in the shared folder: written by Spark tasks, memory-mapped by workers.

A table of hashes is split into shards by the upper bits, one file for each array of a shard. Lookups take
sorted hashes, so they walk each shard once from front to back, and workers on one machine share its pages.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from ratewise.llm.corpus import blocks
from ratewise.sources.storage import job_dir


def array_folder(spark: SparkSession, job: str) -> str:
    """The address of a fresh folder for the arrays of one run of `job`."""
    path = job_dir(spark, job)
    if "://" in path:
        return path
    return f"file://{path.removeprefix('file:')}"


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def store(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays under their final names in one step each, so that a repeated task does no harm."""
    fs, root = pafs.FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)
    for key, values in arrays.items():
        part = f"{root}/.{name}.{key}.{uuid.uuid4().hex}"
        with fs.open_output_stream(part) as out:
            out.write(np.ascontiguousarray(values).data)
        fs.move(part, f"{root}/{name}.{key}")


#: Mapped arrays by folder. A job uses a few folders at once; those of finished jobs are let go.
_MAPPED: dict[str, dict[str, np.ndarray]] = {}


def mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A stored array, mapped into memory; from storage that is no file system, through a local copy."""
    if folder not in _MAPPED:
        while len(_MAPPED) >= 4:
            del _MAPPED[next(iter(_MAPPED))]
    arrays = _MAPPED[folder] = _MAPPED.pop(folder, {})  # the folder used last comes last
    if name not in arrays:
        if len(arrays) >= 1024:
            arrays.clear()
        arrays[name] = _open(folder, name, kind)
    return arrays[name]


def _open(folder: str, name: str, kind: str) -> np.ndarray:
    fs, root = pafs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if not fs.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with tempfile.TemporaryFile() as copy, fs.open_input_stream(path) as source:
        while piece := source.read(1 << 24):
            copy.write(piece)
        copy.flush()
        return np.memmap(copy, kind, "r")


def find(folder: str, shards: int, group: str, key: str, wanted: np.ndarray, values: str = "", width: int = 1) -> np.ndarray:
    """For sorted hashes, the stored `values` (or 1) of each, and 0 where there is none."""
    out = np.zeros((len(wanted), width), np.uint32)
    cuts = np.searchsorted(shard_of(wanted, shards), np.arange(shards + 1))
    for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        stored = mapped(folder, f"{group}-{shard}.{key}", "<u8") if b > a else ()
        if len(stored):
            at = np.minimum(np.searchsorted(stored, wanted[a:b]), len(stored) - 1)
            hit = np.flatnonzero(stored[at] == wanted[a:b])
            out[a + hit] = mapped(folder, f"{group}-{shard}.{values}", "<u4").reshape(-1, width)[at[hit]] if values else 1
    return out


#: Hashes that a task holds before it sends them.
HELD_HASHES = 3_000_000


@dataclass(frozen=True)
class Repeated:
    """Hashes that occur more than once in a corpus."""

    folder: str
    shards: int

    def hold(self, ranks: np.ndarray) -> np.ndarray:
        distinct, at = np.unique(ranks, return_inverse=True)
        return find(self.folder, self.shards, "repeated", "ranks", distinct)[:, 0].astype(bool)[at]


def repeated(docs: DataFrame, hashes_of: Callable[[np.ndarray, np.ndarray], np.ndarray], job: str) -> Repeated:
    """The hashes that `hashes_of` finds more than once in all blocks of `docs` together."""

    def read(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in blocks(batch.column(0)):
            yield hashes_of(data, offsets)

    return repeated_hashes(docs.select("text"), read, job)


def repeated_hashes(rows: DataFrame, read: Callable[[pa.RecordBatch], Iterator[np.ndarray]], job: str) -> Repeated:
    """The hashes that `read` yields more than once over all batches of `rows` together."""
    spark = rows.sparkSession
    folder, shards = array_folder(spark, job), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for hashes in read(batch):
                held.append(hashes)
                if sum(map(len, held)) >= HELD_HASHES:
                    yield dealt(np.concatenate(held))
                    held = []
        if held:
            yield dealt(np.concatenate(held))

    def dealt(ranks: np.ndarray) -> pa.RecordBatch:
        distinct, counts = np.unique(ranks, return_counts=True)
        once, often = distinct[counts == 1], distinct[counts > 1]
        sides = []
        for side in (once, often):
            cuts = np.searchsorted(shard_of(side, shards), np.arange(shards + 1))
            sides.append(pa.array([side[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int64()), *sides], ["shard", "once", "often"])

    def keep(group: pd.DataFrame) -> pd.DataFrame:
        read = lambda side: [np.frombuffer(b, "<u8") for b in group[side]]
        ranks = np.sort(np.concatenate([*read("once"), *read("often") * 2]))
        again = ranks[1:][ranks[1:] == ranks[:-1]]
        found = again[np.r_[True, again[1:] != again[:-1]]] if len(again) else again
        store(folder, f"repeated-{int(group['shard'].iloc[0])}", ranks=found)
        return pd.DataFrame({"n": [len(found)]})

    sent = rows.mapInArrow(run, "shard long, once binary, often binary")
    sent.groupBy("shard").applyInPandas(keep, "n long").agg({"n": "sum"}).collect()
    return Repeated(folder, shards)


class ArrayFile:
    """One file of a task to which arrays are appended; each is found again by its place and length.
    A repeated task writes a file of its own, so the rows of the one that counts name the right file."""

    def __init__(self, folder: str):
        self.name, self.length = uuid.uuid4().hex, 0
        fs, root = pafs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        self.stream = fs.open_output_stream(f"{root}/{self.name}")

    def append(self, values: np.ndarray) -> int:
        place = self.length
        self.stream.write(np.ascontiguousarray(values).data)
        self.length += len(values)
        return place

    def close(self) -> None:
        self.stream.close()
