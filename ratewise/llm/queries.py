"""The corpus jobs as functions of a session and a folder of tables.

Each job runs its operator over the whole `documents` table with the settings used in production,
and returns one row for each document or piece: ids, counts and digests, small enough to compare
between runs. The operators return the texts, ids, spans and files themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import exact_search, language_model, packing, quality_classifier, quality_rules, repeated_passages, similar_texts, token_alignment, token_files, tokens, toxicity
from ratewise.llm.corpus import held_out, read_documents
from ratewise.sources.storage import job_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes that they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = tokens.decode(tokens.encode(read_documents(spark, tables_dir), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1024 tokens."""
    return packing.packed_documents(spark, tables_dir, _tokenizer("byte_bpe_50k.tiktoken"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus written as token files and read back: each document's place, length and checksum."""
    path = f"{job_dir(spark, 'token_files')}/tokens"
    token_files.write_tokens(read_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"), path, end_id=1)
    return token_files.token_digests(token_files.read_tokens(spark, path))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, quality probability and verdict of every document."""
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality_rules.verdicts(read_documents(spark, tables_dir)).select(*base, "quality")


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def _with_fold(scores: DataFrame, fold: tuple[int, int], threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id"), *fold).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is kept from training to measure accuracy."""
    docs, fold = read_documents(spark, tables_dir), (3, 1)
    model = toxicity.fit(docs.where(~held_out(F.col("doc_id"), *fold)), _labels(spark, tables_dir))
    return _with_fold(toxicity.score(docs, model), fold, toxicity.TOXIC_FROM)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is kept from training to measure accuracy."""
    docs, fold = read_documents(spark, tables_dir), (5, 0)
    labelled = docs.where(~held_out(F.col("doc_id"), *fold))
    model = quality_classifier.fit(docs, labelled, _labels(spark, tables_dir))
    return _with_fold(quality_classifier.score(docs, model), fold, quality_classifier.GOOD_FROM)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs, fold = read_documents(spark, tables_dir), (7, 2)
    model = language_model.train(docs.where(~held_out(F.col("doc_id"), *fold)))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id"), *fold).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once passages that occur more than once are removed."""
    cut = repeated_passages.remove_repeated(read_documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_texts.similar_groups(read_documents(spark, tables_dir))


def closest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others, in steps of 1/256."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = table.where(F.forall("embedding", finite))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return exact_search.nearest(usable.select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0, 5)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how common that is in the corpus."""
    return token_alignment.align(read_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.tiktoken"), _tokenizer("piece_bpe_32k.model"))
