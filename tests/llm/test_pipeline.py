"""The stages of the corpus pipeline keep what they should keep, whatever else the rows hold.

All texts here are made up for the tests; the insults and the junk are deliberate.
"""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, quality double, kept string, measures int, "
    "base_failed string, _toxicity double, score string, row int, _ string, n_removed long"
)


def prose(seed: int, n: int = 90) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(3, 9))) for _ in range(n)]
    return " ".join(w if i % 4 else rng.choice(["the", "of", "and", "to"]) for i, w in enumerate(words)) + "."


SHARED = prose(500, 60)
TEXTS = {i: prose(i) for i in range(30)}
TEXTS |= {40: "Odd � character. " + prose(40), 41: f"{prose(41)} é{SHARED}é {prose(42)} �", 43: f"{prose(43)} ü{SHARED}ü", 44: TEXTS[3]}
TOXIC = {i: f"{prose(100 + i)} you vile grubworm {prose(200 + i)}" for i in range(60, 72)}


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="ratewise-corpus-")
    rows = [(i, t, "en", None, len(t), 0.125, "mine", 7, "no", 0.5, "a", 3, "b", 9) for i, t in (TEXTS | TOXIC).items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in TEXTS | TOXIC]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_filters_return_rows_as_they_were(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    given = {r.doc_id: r for r in docs.collect()}
    expected = {"toxicity": set(TEXTS), "quality rules": set(given), "near duplicates": set(given) - {44}}
    for name, stage in corpus_pipeline.STAGES[:3]:
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns
        assert {r.doc_id: r for r in found.collect()} == {i: given[i] for i in expected[name]}, name


def test_cut_passages_leave_whole_characters_and_other_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id != 44")
    given = {r.doc_id: r.asDict() for r in docs.collect()}
    found = {r.doc_id: r.asDict() for r in dict(corpus_pipeline.STAGES)["repeated passages"](spark, docs, tables).collect()}
    # The letters around the shared passage end in the same byte, which belongs to the repeated stretch or not.
    for i, before, after in ((41, prose(41), f" {prose(42)} �"), (43, prose(43), "")):
        row, text = found.pop(i), given[i]["text"]
        assert row["text"] in {f"{before} {a}{b}{after}" for a in ("", "é", "ü") for b in ("", "é", "ü")} | {before + after, f"{before}{after}"}
        assert row == given.pop(i) | {"text": row["text"], "n_chars": len(row["text"])} and SHARED not in row["text"] and SHARED in text
    assert found == given


def test_pipeline_packs_every_document_that_stays(spark, tables):
    pieces = corpus_pipeline.run(spark, tables)
    totals = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in totals} == set(TEXTS) - {44} and all(r.n == r["all"] for r in totals)


def test_pipeline_of_no_documents(spark, tables):
    folder = tempfile.mkdtemp(prefix="ratewise-corpus-")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
