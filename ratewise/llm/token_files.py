"""Token ids of a corpus as ORC files that readers can split, prune and address.

The files follow each other in ascending document id. ORC stores the ids with its integer
run-length encoding; stripes can be read in parallel, and row indexes and Bloom filters on the
document id let a lookup skip stripes. Each row also has the number of ids before it in its file,
so a document's place in the whole corpus needs only one total per file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.corpus import blocks
from ratewise.llm.vocabulary import chunk_encoder

STRIPE_BYTES = 16 << 20
INDEX_STRIDE = 1_000


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode every row of `docs` and write ``doc_id, before, ids``; a null text is only `end_id`. Repeated rows are
    stored as often as they occur, one after the other."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = chunk_encoder(tokenizer_file), 0
        for batch in batches:
            for first, end, _, _ in blocks(batch.column(1)):
                texts = batch.column(1).slice(first, end - first).fill_null("").to_pylist()
                ids, bounds = encoder.encode(texts, end_id)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                places = pa.array(bounds[:-1] + before, pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), places, lists], ["doc_id", "before", "ids"])
                before += len(ids)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select("doc_id", "text")
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(run, f"doc_id {key}, before long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", INDEX_STRIDE)
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: the stored ids, and how many ids of the corpus stand before them."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    rows = spark.read.orc(path).select("doc_id", "before", "ids", part.alias("file"))
    # One row for each file; their numbers ascend as the document ids do.
    ends = rows.groupBy("file").agg(F.max(F.col("before") + F.size("ids")).alias("total"))
    earlier = F.coalesce(F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = ends.select("file", earlier.alias("offset"))
    return rows.join(F.broadcast(offsets), "file").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of stored documents: the checksum is taken over the
    ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            bounds = np.asarray(lists.offsets)
            data = np.asarray(lists.values).astype("<u4", copy=False)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            sizes = pa.array(np.diff(bounds), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    key = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(run, f"doc_id {key}, start long, n_tokens long, ids_crc32 long")
