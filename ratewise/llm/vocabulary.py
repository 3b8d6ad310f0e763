"""Fast token ids from a tokenizer or rank file, for the jobs that store or pack whole corpora.

Neither kind of tokenizer file merges across the start of a run of white space, so a text is its
white-space-led chunks encoded one by one. Corpora repeat most chunks; each worker encodes a chunk
once and looks it up afterwards.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from ratewise.llm.tokens import encoding

#: Unicode white space, as the tokenizers' own patterns understand it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Chunks a worker remembers, about 60 MB; beyond it the memory starts anew, which only costs time.
REMEMBERED_CHUNKS = 500_000

#: New chunks encoded as one text.
CHUNKS_AT_ONCE = 10_000


class ChunkEncoder:
    """Token ids of texts, without special tokens; their strings in a text are ordinary text."""

    def __init__(self, tokenizer_file: str):
        if tokenizer_file.endswith(".tiktoken"):
            self.ranks = encoding(tokenizer_file)
            self.token_sizes = np.zeros(self.ranks.n_vocab, np.int64)
            for token in self.ranks.token_byte_values():
                self.token_sizes[self.ranks.encode_single_token(token)] = len(token)
            self._encode = self._encode_joined
        else:
            self.tokenizer = Tokenizer.from_file(tokenizer_file)
            self.tokenizer.encode_special_tokens = True
            self._encode = self._encode_alone
        self._forget()

    def _encode_alone(self, chunks: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(chunks, number of ids of each, all ids)."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return chunks, sizes, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))

    def _encode_joined(self, chunks: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """As `_encode_alone`, in another order of chunks. Those that white space leads and does not end are encoded
        many at a time; as tokens end where such a chunk does, their lengths tell whose they are."""
        joined = [c for c in chunks if c[0].isspace() and not c[-1].isspace()]
        alone = list(set(chunks).difference(joined))
        sizes, ids = [], []
        for first in range(0, len(joined), CHUNKS_AT_ONCE):
            some = joined[first : first + CHUNKS_AT_ONCE]
            ids.append(np.array(self.ranks.encode_ordinary("".join(some)), np.int32))
            ends = np.cumsum([0, *[len(c.encode()) for c in some]])
            sizes.append(np.diff(np.searchsorted(np.cumsum(self.token_sizes[ids[-1]]), ends, "right")))
        for text in alone:
            ids.append(np.array(self.ranks.encode_ordinary(text), np.int32))
            sizes.append([len(ids[-1])])
        return joined + alone, np.concatenate(sizes), np.concatenate(ids)

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        chunks, sizes, ids = self._encode(chunks)
        self.places.update(zip(chunks, range(len(self.places), len(self.places) + len(chunks)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i, closed by `end_id`, is ``ids[bounds[i]:bounds[i + 1]]``."""
        if len(self.places) > REMEMBERED_CHUNKS:
            self._forget()
        chunks = [_CHUNK.findall(t) for t in texts]
        flat = list(chain.from_iterable(chunks))
        new = list(set(flat).difference(self.places))
        if new:
            self._learn(new)
        at = np.fromiter(map(self.places.__getitem__, flat), np.int64, len(flat))
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(starts - before[:-1], sizes)]
        chunk_bounds = np.cumsum([0, *map(len, chunks)])
        bounds = before[chunk_bounds] + np.arange(len(texts) + 1)
        closed = np.full(bounds[-1], end_id, np.int32)
        inner = np.ones(len(closed), bool)
        inner[bounds[1:] - 1] = False
        closed[inner] = ids
        return closed, bounds


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_file)
