"""Aligned tokens against a plain count over whole texts. The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ratewise.llm import token_alignment

SCHEMA = "doc_id long, text string, row string, run int, part string"


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def groups_of(text: str, a_side: Tokenizer, b_side: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """The groups of one text, from the whole text at once."""
    whole = f" {text}".encode()
    a, b = a_side.encode(f" {text}", add_special_tokens=False), b_side.encode(text)
    # Visible stand-ins of the byte-level vocabulary, in the order of the bytes they stand for.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    stands = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in shown)}
    a_bytes = [bytes(stands[c] for c in token) for token in a.tokens]
    byte = lambda p: re.fullmatch("<0x(..)>", p)
    b_bytes = [bytes.fromhex(byte(p)[1]) if byte(p) else p.replace("▁", " ").encode() for p in map(b_side.id_to_piece, b)]
    if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return []
    ends_a, ends_b = np.cumsum([len(t) for t in a_bytes]).tolist(), np.cumsum([len(t) for t in b_bytes]).tolist()
    out, last = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        out.append(([i for i, e in zip(a.ids, ends_a, strict=True) if last < e <= end], [i for i, e in zip(b, ends_b, strict=True) if last < e <= end]))
        last = end
    return out


def expected(texts: list[str | None]) -> list[tuple]:
    a_side, b_side = Tokenizer.from_file(file("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    a_side.encode_special_tokens = True
    groups = [groups_of(t or "", a_side, b_side) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    rows = []
    for i, (g, found) in enumerate(zip(groups, links, strict=True)):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        best = sum(n for pair, n in found.items() if counts[pair] == most[pair[0]])
        total = sum(n * counts[pair] for pair, n in found.items())
        digest = hashlib.sha256(written.encode()).hexdigest() if g else ""
        rows.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()), best, total, digest))
    return rows


@pytest.mark.parametrize("held", [1 << 21, 40])
def test_equals_plain_count(spark, held):
    rng = random.Random(4)
    letters = [*"aabeinrst  .,\n\té日語😀\x00\x85\xa0'0<", "the ", " s>", "  ", "don't"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 90))) for _ in range(150)]
    texts += [None, "", " ", "  ", "x ", "same text"] + ["same text"] * 30
    texts += ["<|endoftext|> and <s> are plain here", "a ▁ b", "ab" * 3000, "word " * 3000, "<0x41> A"]
    docs = spark.createDataFrame([(i, t, "clash", 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = token_alignment.align(docs, file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model"), held)
    assert sorted(map(tuple, found.collect())) == expected(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert token_alignment.align(docs, file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model")).count() == 0


def test_merge_adds_up_runs_of_many_frames(monkeypatch):
    monkeypatch.setattr(token_alignment, "FRAME", 7)
    rng, runs, total = random.Random(2), [], Counter()
    for _ in range(9):
        counts = Counter(rng.randrange(300) for _ in range(200))
        total += counts
        keys = sorted(counts)
        runs.append([token_alignment.pack(np.array(keys[i : i + 7]), np.array([counts[k] for k in keys[i : i + 7]])) for i in range(0, len(keys), 7)])
    frames = [token_alignment.unpack(f) for f in token_alignment.with_best(token_alignment.merge(runs), 10)]
    pairs, counts, best = np.concatenate(frames, axis=1).tolist()
    assert dict(zip(pairs, counts, strict=True)) == dict(total) and pairs == sorted(total)
    most = {k // 10: max(n for j, n in total.items() if j // 10 == k // 10) for k in total}
    assert best == [int(total[k] == most[k // 10]) for k in pairs]
