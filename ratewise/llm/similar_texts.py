"""Near-duplicate documents: a Jaccard join over word shingles with PartEnum signatures.

The shingle domain is divided at random into partitions. Sets similar enough differ in so few shingles
that some partitions hold no difference at all, so a signature for each partition of a set, made of the
shingles in it, is shared by every similar pair. How many partitions that takes depends on the sizes, so
sets are grouped into size bands, and a set takes part in the bands where a partner can lie.

1.  All signatures are hashed and sorted in shards; those of one document only, the vast majority, are
    dropped. Sets with shared ones are candidates.
2.  Shingles found in no other candidate bound how similar a set can be to any. Sets that quote a common
    passage, but are otherwise their own, drop out here.
3.  In each group of equal signatures every set is compared with a few central ones, those whose signatures
    most others share. Large groups of copies thus become one component at a cost linear in their size.
4.  Groups whose sets are still apart are split by rare shingles: with its shingles sorted from rare to
    common, a set shares one of the first few with every similar set, so only such pairs are compared.

Comparisons are exact, on the whole sets, which lie as arrays in the shared folder. Equal sets are one set
throughout. Nothing is capped or left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.llm.corpus import Substrings, blocks, lower_ascii, mix, stretch_sums, words
from ratewise.llm.shared_arrays import HELD_HASHES, ArrayFile, Repeated, array_folder, mapped, repeated, repeated_hashes
from ratewise.operators.graph import connected_components
from ratewise.sources.storage import checkpoint_root

SHINGLE = 5
LEAST_PERCENT = 75

#: Expected number of signatures that a pair right at the threshold shares, at least. The chance that it
#: shares none is below exp(-SHARED).
SHARED = 20.0


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of each document of a block, bounds of documents)."""
    text = lower_ascii(data)
    starts, ends, bounds = words(text, offsets)
    word = Substrings(text).hashes(starts, ends)
    n = np.diff(bounds)
    size = np.minimum(n, SHINGLE)
    made = np.maximum(n - SHINGLE + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(n)), made)
    at = np.arange(made.sum()) + np.repeat(bounds[:-1] - (np.cumsum(made) - made), made)
    value = np.repeat(size, made).astype(np.uint64)
    for k in range(SHINGLE):
        inside = k < size[doc]
        value[inside] = mix(value[inside] * np.uint64(0x9E3779B97F4A7C15) + word[at[inside] + k])
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    first = np.ones(len(value), bool)
    first[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    return value[first], np.searchsorted(doc[first], np.arange(len(n) + 1))


def size_band(size: np.ndarray) -> np.ndarray:
    """The band of a set size: each ends where a set similar to its first one could still reach."""
    return np.floor(np.log(np.maximum(size, 1)) / -math.log(LEAST_PERCENT / 100) + 1e-9).astype(np.int64)


@lru_cache(maxsize=None)
def plan(band: int) -> tuple[int, int]:
    """(partitions, repetitions) for pairs whose larger set lies in `band`."""
    largest = math.ceil((100 / LEAST_PERCENT) ** (band + 1))
    smallest = max(1.0, (100 / LEAST_PERCENT) ** (band - 1))
    differences = math.floor(2 * largest * (100 - LEAST_PERCENT) / (100 + LEAST_PERCENT))
    shared = lambda n: n * (1 - 1 / n) ** differences * (1 - (1 - 1 / n) ** smallest) if n > 1 else float(not differences)
    if not differences:
        return 1, 1
    parts = next((n for n in range(2, differences + 1) if shared(n) >= SHARED), differences + 1)
    return parts, math.ceil(SHARED / shared(parts)) if shared(parts) < SHARED else 1


def signatures(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(signature, document) of every partition of every document that has shingles in it."""
    sizes = np.diff(bounds)
    own = size_band(sizes)
    out = []
    for up in (0, 1):  # a set is the larger of a pair in its own band, or the smaller in either
        for band in np.unique(own[sizes > 0]):
            docs = np.flatnonzero((own == band) & (sizes > 0))
            parts, repeats = plan(int(band) + up)
            owner = np.repeat(docs, sizes[docs])
            at = np.arange(len(owner)) + np.repeat(bounds[docs] - (np.cumsum(sizes[docs]) - sizes[docs]), sizes[docs])
            for seed in range(repeats):
                spread = mix(values[at] + np.uint64(1 + 2 * seed + 64 * (band + up)))
                part = ((spread >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                key = owner.astype(np.int64) * parts + part.astype(np.int64)
                order = np.argsort(key, kind="stable")
                key = key[order]
                starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
                total = np.add.reduceat(mix(spread[order]), starts)  # the order within a partition is of no matter
                label = np.uint64((int(band) + up) * 1000003 + seed * 7919)
                out.append((mix(total + (key[starts] % parts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + label), key[starts] // parts))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


#: Central sets of each group that all others are compared with first.
CHOSEN = 4


def _set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set of shingles; equal sets have equal ones."""
    return mix(stretch_sums(mix(values), bounds) + np.diff(bounds).astype(np.uint64)).astype(np.int64)


def _first_sets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The signatures of the distinct sets of a block."""
    values, bounds = shingles(data, offsets)
    found, doc = signatures(values, bounds)
    _, first = np.unique(_set_ids(values, bounds), return_index=True)
    return found[np.isin(doc, first)]


def _describe(docs: DataFrame, shared: Repeated, folder: str) -> DataFrame:
    """``doc_id, n_shingles, set_id`` of every row and, where a signature is shared, those signatures and
    where the set's shingles are stored."""
    key = docs.schema["doc_id"]
    made = StructType.fromDDL("n_shingles long, set_id long, file string, place long, signatures array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = ArrayFile(folder)
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                values, bounds = shingles(data, offsets)
                found, doc = signatures(values, bounds)
                kept = np.flatnonzero(shared.hold(found))
                kept = kept[np.argsort(doc[kept], kind="stable")]
                cuts = np.searchsorted(doc[kept], np.arange(end - first + 1))
                places = np.full(end - first, -1)
                for i in np.flatnonzero(np.diff(cuts)):
                    places[i] = file.append(values[bounds[i] : bounds[i + 1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.array(_set_ids(values, bounds)),
                        pa.array([file.name] * (end - first)),
                        pa.array(places, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found[kept].astype(np.int64))),
                    ],
                    ["doc_id", *made.names],
                )
        file.close()

    return docs.select("doc_id", "text").mapInArrow(run, StructType([key, *made]))


def _stored(batch: pa.RecordBatch, folder: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, shingles, sizes) of consecutive parts of a batch of sets."""
    names, places, sizes = (batch.column(c).to_pylist() for c in ("file", "place", "n_shingles"))
    first = 0
    while first < len(names):
        end = max(first + 1, int(np.searchsorted(np.cumsum(sizes[first:]), HELD_HASHES)) + first)
        parts = [mapped(folder, f, "<u8")[p : p + n] for f, p, n in zip(names[first:end], places[first:end], sizes[first:end], strict=True)]
        yield first, end, np.concatenate(parts), np.array(sizes[first:end])
        first = end


def _with_common(sets: DataFrame, folder: str) -> DataFrame:
    """`sets` with ``n_common``, the number of shingles that other sets have too: no two share more."""
    at = sets.select("file", "place", "n_shingles")
    found = repeated_hashes(at, lambda batch: (values for _, _, values, _ in _stored(batch, folder)), "shared_shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, values, sizes in _stored(batch, folder):
                common = stretch_sums(found.hold(values).astype(np.int64), np.r_[0, np.cumsum(sizes)])
                yield batch.slice(first, end - first).append_column("n_common", pa.array(common))

    return sets.mapInArrow(run, StructType([*sets.schema, *StructType.fromDDL("n_common long")]))


def _shingle_rows(sets: DataFrame, folder: str) -> DataFrame:
    """``set_id, shingle`` for every shingle of `sets`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("set_id").to_numpy()
            for first, end, values, sizes in _stored(batch, folder):
                owner = np.repeat(ids[first:end], sizes)
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(values.astype(np.int64))], ["set_id", "shingle"])

    return sets.select("set_id", "file", "place", "n_shingles").mapInArrow(run, "set_id long, shingle long")


def _enough(common: Column, sizes: Column) -> Column:
    """Whether sets of so many shingles in all reach the threshold with so many common ones."""
    return (100 + LEAST_PERCENT) * common >= LEAST_PERCENT * sizes


def _similar(pairs: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Those `pairs` (a, b) of set ids whose sets reach the threshold."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.struct("file", "place", "n_shingles", "n_common").alias(f"{name}_at"))
    placed = pairs.join(side("a"), "a").join(side("b"), "b")
    # The sizes and the numbers of shingles found elsewhere rule out many pairs.
    most = F.least("a_at.n_common", "b_at.n_common")
    placed = placed.where(_enough(most, F.col("a_at.n_shingles") + F.col("b_at.n_shingles")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("a_at", "b_at"):
                sides.append(list(zip(*[c.to_pylist() for c in batch.column(name).flatten()[:3]], strict=True)))
            links = []
            for (file_a, a, n_a), (file_b, b, n_b) in zip(*sides, strict=True):
                both = np.concatenate([mapped(folder, file_a, "<u8")[a : a + n_a], mapped(folder, file_b, "<u8")[b : b + n_b]])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                links.append(100 * common >= LEAST_PERCENT * (n_a + n_b - common))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    return placed.select("a", "b", "a_at", "b_at").mapInArrow(run, "a long, b long")


def _pair(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _rare_shingle_pairs(sets: DataFrame, folder: str) -> DataFrame:
    """Pairs (a, b) of `sets` of different components that can be similar by the place of their first common
    shingle, with the shingles of each set sorted from rare to common."""
    rows = _shingle_rows(sets, folder)
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("set_id").orderBy("n", "shingle"))
    # What is left from a shingle on, itself included, is all that two sets can share if it is their first.
    ranked = rows.join(counts, "shingle").withColumn("before", place - 1).where("n > 1")
    ranked = ranked.join(sets.select("set_id", "component", "n_shingles"), "set_id").withColumn("left", F.col("n_shingles") - F.col("before"))
    ranked = ranked.where(100 * F.col("left") >= LEAST_PERCENT * F.col("n_shingles")).select("shingle", "set_id", "component", "n_shingles", "left")
    ends = ranked.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    ranked = ranked.join(ends.select("shingle"), "shingle", "left_semi").checkpoint()
    a, b = ranked.alias("a"), ranked.alias("b")
    near = _enough(F.least("a.left", "b.left"), F.col("a.n_shingles") + F.col("b.n_shingles"))
    apart = (F.col("a.set_id") < F.col("b.set_id")) & (F.col("a.component") != F.col("b.component"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart & near)
    return pairs.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row: the number of distinct shingles and the smallest
    document id that similar texts lead to, step by step, the document itself included.

    A text of fewer words than a shingle has one, all of it; one without words, or null, has none and is
    linked to nothing. Rows with a null id keep a null component unless similar texts have ids."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = array_folder(spark, "similar_texts")
    described = _describe(docs, repeated(docs, _first_sets, "signatures"), folder).checkpoint()
    sets = described.where("place >= 0").groupBy("set_id").agg(F.first(F.struct("file", "place", "n_shingles", "signatures")).alias("one"))
    sets = _with_common(sets.select("set_id", "one.*").checkpoint(), folder)
    sets = sets.where(100 * F.col("n_common") >= LEAST_PERCENT * F.col("n_shingles")).checkpoint()
    places = sets.drop("signatures")

    members = sets.select("set_id", F.explode("signatures").alias("signature"))
    sizes = members.groupBy("signature").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(sizes, "signature").checkpoint()
    central = members.groupBy("set_id").agg(F.sum("size").alias("weight"))
    members = members.drop("size").join(central, "set_id").checkpoint()

    # Each order puts the same few sets first in most groups, so a set meets few others however many it shares.
    noise = lambda order: 1 + F.pmod(F.xxhash64("set_id", F.lit(order)), F.lit(1000)) / 1000
    first = [F.max(F.struct((F.col("weight") * noise(order)).alias("order"), "set_id"))["set_id"] for order in range(CHOSEN)]
    groups = members.groupBy("signature").agg(F.array_distinct(F.array(*first)).alias("chosen"))
    met = members.join(groups, "signature").select("set_id", "chosen").distinct()
    meetings = met.select("set_id", F.explode("chosen").alias("one")).where("set_id != one")
    links = _similar(meetings.select(*_pair("set_id", "one")).distinct(), places, folder).checkpoint()

    joined = connected_components(links).withColumnRenamed("node", "set_id").checkpoint()
    apart = members.join(joined, "set_id", "left").select(
        "signature", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    # Groups that are one component by now need no further look.
    open_groups = apart.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = apart.join(open_groups.select("signature"), "signature", "left_semi").select("set_id", "component").distinct().checkpoint()
    crossing = _similar(_rare_shingle_pairs(places.join(apart, "set_id").checkpoint(), folder), places, folder)
    side = lambda name: apart.select(F.col("set_id").alias(name), F.col("component").alias(f"{name}_component"))
    bridges = crossing.join(side("a"), "a").join(side("b"), "b").select("a_component", "b_component").distinct().checkpoint()
    merged = connected_components(bridges).select(F.col("node").alias("part"), F.col("component").alias("whole"))

    labelled = described.select("doc_id", "n_shingles", "set_id").join(joined, "set_id", "left").withColumn("part", F.coalesce("component", "set_id"))
    labelled = labelled.join(merged, "part", "left").withColumn("group", F.coalesce("whole", "part"))
    smallest = labelled.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    with_words = labelled.where("n_shingles > 0").join(smallest, "group").select("doc_id", "n_shingles", "component_id")
    return with_words.unionAll(labelled.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near copies: of each group, the document with the smallest id stays, once.
    Rows without an id cannot be told apart and all stay."""
    groups = similar_groups(docs.where("doc_id is not null"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionAll(docs.where("doc_id is null"))
