"""Byte-level BPE token ids of documents, and the bytes back from the ids.

Encoding uses the tiktoken library with a local rank file. A long text is handed over in parts
that end where the split pattern always ends a piece, so the ids are those of the whole text
while the regular expression never walks an unbounded string. Ids are kept as raw little-endian
unsigned 32-bit integers. A null text has no ids; documents are never moved between tasks.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from ratewise.llm.corpus import packed, per_document

#: How text is cut into pieces before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 50_000

#: White space after anything else, or an ASCII letter followed by a digit or mark, ends a piece.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\n\r])|(?<=[A-Za-z])(?=[0-9!-/:-@\[-`{-~])")


@lru_cache(maxsize=4)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a base64 token and its rank on each line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """`text` in order, cut at safe places at least `part_chars` apart."""
    start = 0
    while len(text) - start > part_chars:
        cut = _SAFE_CUT.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` (binary) for every row of `docs`; special tokens count as ordinary text."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        tokenizer = encoding(rank_file)
        rows = [np.array([i for part in parts(t) for i in tokenizer.encode_ordinary(part)], "<u4") for t in texts.to_pylist()]
        bounds = np.cumsum([0, *map(len, rows)])
        return [packed(np.concatenate(rows), bounds, len(rows))]

    return per_document(docs, compute, "ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, decoded``: the raw bytes that the ids stand for, which need not be valid UTF-8
    for ids cut out of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(rank_file)
        for batch in batches:
            ids = batch.column("ids")
            texts = [tokenizer.decode_bytes(np.frombuffer(x or b"", "<u4").tolist()) for x in ids.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {key}, ids binary, decoded binary")
