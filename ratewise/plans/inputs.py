"""Shared inputs of the jobs: encoded ratings, their split, and the saved factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.encode import encode_ids
from ratewise.operators.scoring import factor_table
from ratewise.operators.splitting import label_split
from ratewise.sources.storage import current_version
from ratewise.sources.tables import has_table, read_table

#: A retrained model's version is complete once this exists in it.
MODEL_MARKER = "_MODEL/_SUCCESS"

#: The (user_idx, item_idx) pairs that a retrained model has seen, beside its factor tables.
TRAINED_PAIRS = "rated_pairs"


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings_raw")


def encoded(spark: SparkSession, tables_dir: str, how: str = "inner", draw_seed: int | None = None, maps_dir: str | None = None) -> DataFrame:
    """Raw ratings encoded through the dictionaries of `maps_dir`, or the stored ones (NULL ratings kept). With
    `draw_seed`, each row has a uniform ``draw`` made on the scan, before any join can reorder rows."""
    rows = raw(spark, tables_dir)
    return encode_ids(
        rows if draw_seed is None else rows.withColumn("draw", F.rand(draw_seed)),
        read_table(spark, maps_dir or tables_dir, "user_index_map"),
        read_table(spark, maps_dir or tables_dir, "asin_index_map"),
        how=how,
        carry=() if draw_seed is None else ("draw",),
    )


def usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded rows with a numeric rating: the rows a model trains and is tested on."""
    return encoded(spark, tables_dir).where(F.col("rating").isNotNull())


def labelled(spark: SparkSession, tables_dir: str, train_percent: int = 80) -> DataFrame:
    """Usable rows with `split` = 'train' / 'test' by pair hash."""
    return label_split(usable(spark, tables_dir), train_percent)


def test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled(spark, tables_dir).where(F.col("split") == "test").drop("split")


def saved_model(spark: SparkSession, tables_dir: str, suffix: str = "") -> tuple[DataFrame, DataFrame]:
    """(user vectors ``user_idx, features``, item vectors ``item_idx, features``). The suffix ``_next`` names the
    model that is saved but not yet published."""
    users = factor_table(read_table(spark, tables_dir, f"user_factors{suffix}"), "user_index", "user_idx")
    items = factor_table(read_table(spark, tables_dir, f"item_factors{suffix}"), "item_index", "item_idx")
    return users, items


def product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``asin, product_name``, one row per code: the name of its smallest product number."""
    catalog = read_table(spark, tables_dir, "product_catalog").where(F.col("asin").isNotNull())
    return catalog.groupBy("asin").agg(F.min_by("product_name", "product_id").alias("product_name"))


def model_folders(spark: SparkSession, tables_dir: str, model_dir: str | None) -> tuple[str, str]:
    """(folder of the factor tables, folder of their dictionaries). `model_dir` may hold one
    model or versions of a retrained one, of which the newest complete one counts; a model
    without dictionaries of its own uses those of `tables_dir`."""
    if model_dir is None:
        return tables_dir, tables_dir
    model = current_version(spark, model_dir, marker=MODEL_MARKER) or model_dir
    return model, model if has_table(spark, model, "user_index_map") else tables_dir
