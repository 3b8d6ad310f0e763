"""The corpus operators against brute force, exact round trips and known answers.

All texts here are made up for the tests; the insults and the junk are deliberate.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewise.llm import (
    language_model, packing, quality_classifier, quality_rules, repeated_passages, similar_texts, spot_signatures,
    token_files, tokens, toxicity, vocabulary,
)
from ratewise.llm.corpus import blocks, labelled_sample

SCHEMA = "doc_id long, text string, source string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n)]
    return " ".join(w if i % 4 else rng.choice(["the", "of", "and", "der", "la"]) for i, w in enumerate(made))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, a shared passage, and odd rows: null, empty, blank, one word, no spaces, long."""
    base = [prose(i, 120 + 15 * i) for i in range(12)]
    near = base[0].split()
    near[40:43] = ["changed", "these", "words"]
    passage = prose(99, 60)
    rows = [*base, base[3], base[3], " ".join(near), f"{base[5]} {passage}", f"{passage} {base[6]}", "ab" * 900, prose(7, 6000)]
    rows += [None, "", " \t\n", "word", "WORD", "é ß <|endoftext|> \x1c!  it's  12\n\n", "same line\nsame line\nother", "!!! ??? ###"]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 3 else "s", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_round_trip(docs, none, texts):
    ranks, library = file("byte_bpe_50k.tiktoken"), Tokenizer.from_file(file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    for row in tokens.decode(tokens.encode(docs, ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert bytes(row.decoded) == text.encode()
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert tokens.encode(none, ranks).count() == 0


def test_cutting_a_long_text_keeps_its_ids(texts):
    whole = tokens.encoding(file("byte_bpe_50k.tiktoken")).encode_ordinary
    for text in filter(None, texts.values()):
        cut = list(tokens.parts(text, 50))
        assert "".join(cut) == text and [i for part in cut for i in whole(part)] == whole(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_50k.tiktoken"])
def test_remembered_chunks_give_the_library_ids(texts, name):
    library = Tokenizer.from_file(file(name.replace(".tiktoken", ".json")))
    library.encode_special_tokens = True
    rows = [t or "" for t in texts.values()]
    ids, bounds = vocabulary.ChunkEncoder(file(name)).encode(rows, 1)
    for text, a, b in zip(rows, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == [*library.encode(text, add_special_tokens=False).ids, 1]


def test_packing_places_every_id_once(docs, none, texts):
    pieces = packing.pack(docs, file("byte_bpe_50k.tiktoken")).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == own.doc_tokens.iloc[0], doc_id
    assert set(pieces.doc_id) == set(texts)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024
    assert packing.pack(none, file("byte_bpe_50k.tiktoken")).count() == 0


def test_packing_leaves_little_padding():
    sizes = np.random.default_rng(1).lognormal(5.5, 1, 3000).astype(int) + 1
    sequences = packing.Pool().pack(sizes.tolist())
    lengths = np.array([sum(size for _, _, size in s) for s in sequences])
    room = np.where(np.isin(lengths, packing.TIERS), lengths, 1024)
    assert lengths.sum() == sizes.sum() and lengths.sum() / room.sum() > 0.99
    groups = packing.step_groups(lengths, room)
    assert Counter(groups.tolist()).most_common(1)[0][1] <= packing.STEP_SEQUENCES


def test_token_files_return_what_was_written(spark, docs, texts, tmp_path):
    token_files.write_tokens(docs, file("word_bpe_49k.json"), f"{tmp_path}/ids", end_id=1)
    rows = token_files.read_tokens(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(file("word_bpe_49k.json")), 0
    library.encode_special_tokens = True
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        assert row.start == start and row.ids == [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        start += len(row.ids)


def test_measures_match_a_plain_count(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.verdicts(docs).collect()}
    for doc_id, text in texts.items():
        words = WORD.findall(text or "")
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = rows[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_dup_lines, row.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")))


def test_rules_reject_junk_and_keep_prose(spark, none):
    good = [(i, prose(i, 80)) for i in range(80)]
    bad = [(100 + i, " ".join(w + "***" for w in prose(i, 80).split())) for i in range(10)]
    bad += [(200 + i, " ".join(w.upper() + "!!" for w in prose(i, 80).split())) for i in range(10)]
    kept = quality_rules.keep_good(spark.createDataFrame(good + bad, "doc_id long, text string")).collect()
    assert {r.doc_id for r in kept} == set(range(80))
    assert quality_rules.keep_good(none).count() == 0


def test_fingerprints(spark, docs, texts):
    found = docs.select("doc_id", spot_signatures.fingerprint(F.col("text")).alias("signatures")).cache()
    sets = {r.doc_id: r.signatures for r in found.collect()}
    assert sets[3] == sets[12] == sets[13] and sets[19] == sets[20] == []
    pairs = {(r.query_id, r.doc_id) for r in spot_signatures.similar_to(found, found, 0.6).collect()}
    jaccard = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b))
    assert pairs == {(i, j) for i, a in sets.items() for j, b in sets.items() if i != j and a and b and jaccard(a, b) >= 0.6}
    alike = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], [])], "a array<int>, b array<int>")
    assert [r[0] for r in alike.select(spot_signatures.likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0]


def test_fingerprints_of_lists_survive_an_edit(spark):
    """Texts with one common word or none: the last quarter is replaced and a word added near the start."""
    rows = []
    for seed in range(20):
        items = [f"item{random.Random(1000 * seed + i).random()}"[:12].replace(".", "") for i in range(400)]
        items[200] = "the" if seed % 2 else items[200]
        rows.append((" ".join(items), " ".join([*items[:5], "added", *items[5:300], *(f"new{seed}x{i}" for i in range(100))])))
    pairs = spark.createDataFrame(rows, "a string, b string").select(*[spot_signatures.fingerprint(F.col(c)).alias(c) for c in "ab"])
    found = pairs.select(F.size("a"), spot_signatures.likeness(F.col("a"), F.col("b"))).collect()
    assert all(size > 80 and alike > 0.4 for size, alike in found)


def test_similar_groups_match_all_pairs(docs, none, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {d: new if r == old else r for d, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(docs).collect()}
    assert found == {d: (len(s), root[d]) for d, s in sets.items()}
    left = similar_texts.one_of_each_group(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {d for d, r in root.items() if d == r}
    assert similar_texts.similar_groups(none).count() == 0


def test_repeated_passages_match_brute_force(docs, none, texts):
    raw = {d: (t or "").encode() for d, t in texts.items()}
    seen = Counter(b[i : i + 200] for b in raw.values() for i in range(len(b) - 199))
    for row in repeated_passages.remove_repeated(docs).collect():
        data = raw[row.doc_id]
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(data) else 0
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), gone.sum(), spans)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).digest()
    assert repeated_passages.without_repeated(docs).columns == docs.columns
    assert repeated_passages.remove_repeated(none).count() == 0


def _scores(model, rows: list[str]) -> np.ndarray:
    return np.concatenate([model.score(data, offsets) for _, _, data, offsets in blocks(pa.array(rows))])


def test_toxicity_finds_unseen_misspellings(docs):
    insults, vocabulary = ["moron", "idiot", "scumbag"], prose(5, 600).split()

    def prose_of(seed: int, n: int) -> str:
        return " ".join(random.Random(seed).choices(vocabulary, k=n))

    clean = [prose_of(i, 60) for i in range(150)]
    toxic = [f"{prose_of(500 + i, 30)} {insults[i % 3]} {prose_of(900 + i, 30)}" for i in range(150)]
    model = toxicity.train(clean + toxic, np.repeat([0.0, 1.0], 150).astype(np.float32))
    assert (_scores(model, [f"{prose_of(2000 + i, 50)} {w}" for i, w in enumerate(["morons", "idiott", "scumbags"])]) > 0.5).all()
    assert (_scores(model, [prose_of(3000 + i, 50) for i in range(50)]) < 0.5).mean() > 0.9
    once = [prose_of(3000, 50), f"{prose_of(3001, 50)} moron"]
    assert np.allclose(_scores(model, once), _scores(model, [" ".join([t] * 300) for t in once]))
    kept = toxicity.keep_clean(docs, model)
    assert kept.columns == docs.columns
    assert toxicity.score(docs, model).where("score is null or score < 0 or score > 1").count() == 0


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_toxicity_is_constant_without_labels_of_both_classes(spark, docs, texts, toxic):
    labels = spark.createDataFrame([(i, toxic) for i in range(12)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert toxicity.score(docs, model).select("score").distinct().count() == 1
    assert toxicity.keep_clean(docs, model).count() == (0 if toxic else len(texts))


def test_long_texts_leave_room_for_others_in_the_sample(spark):
    # Every second text is nearly as long as the whole sample may be; the only one of class 1 is longer.
    rows = [(i, "x" * (900 if i % 2 else 20), 0) for i in range(60)] + [(60, "y" * 5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts, labels = labelled_sample(docs.drop("toxic"), docs.drop("text"), "toxic", 40, 1000)
    assert labels.sum() == 1 and (labels == 0).sum() == 25 and sum(map(len, texts)) <= 1000


def test_quality_network_separates_junk(spark, none):
    good = [prose(i, 80) for i in range(120)]
    bad = [" ".join(f"{w} |" for w in prose(1000 + i, 60).split()) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 240, 2)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, docs, labels)
    rows = quality_classifier.score(docs, model).where("doc_id % 2 = 1").collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id < 120) for r in rows]) > 0.95
    assert quality_classifier.score(none, quality_classifier.fit(none, none, labels)).count() == 0


def test_language_model_is_a_distribution(spark, none):
    corpus = ["a b a b c", "b a b", "A a c d", None, "", "d d d b"] * 2
    model = language_model.train(spark.createDataFrame([(t,) for t in corpus], "text string"))
    known = ["a", "b", "c", "d", ""]
    # After any token, the known tokens and one unknown one share the whole probability.
    hashes, _ = language_model.token_stream(*next(blocks(pa.array(["a b c d unseen"])))[2:])
    for before in hashes:
        logs, counts = language_model.log_probabilities(model, hashes, np.full(len(hashes), before))
        assert abs((10**logs).sum() - 1) < 1e-6 and (counts > 0).sum() == len(known)
    rows = {r.doc_id: r for r in language_model.score(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), model).collect()}
    assert (rows[1].n_tokens, rows[2].n_tokens) == (3, 1) and rows[1].score > rows[1].base_score
    assert language_model.score(none, language_model.train(none)).count() == 0
