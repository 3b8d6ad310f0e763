"""Model diagnostics built from the same operators: where the saved model errs, which rated
products it cannot score, and how its recommendations spread over departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions import parse_rating, valid_star
from ratewise.operators import scoring, topk
from ratewise.plans import inputs
from ratewise.sources.tables import read_table

# Bands of a user's training-row count, as (label, lowest count, highest count).
ACTIVITY_BANDS = [("0", 0, 0), ("1", 1, 1), ("2-4", 2, 4), ("5-19", 5, 19), ("20+", 20, None)]


def _band(count: F.Column) -> F.Column:
    expr = None
    for label, low, high in ACTIVITY_BANDS:
        cond = count >= low if high is None else count.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def _error_by_band(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    """Holdout RMSE of the saved model per band of the training-row count of `key`."""
    users, items = inputs.saved_model(spark, tables_dir)
    rows = inputs.labelled(spark, tables_dir)
    train_counts = rows.where(F.col("split") == "train").groupBy(key).agg(F.count(F.lit(1)).alias("_n_train"))
    test = rows.where(F.col("split") == "test").drop("split")
    scored = scoring.score_pairs(test, users, items).join(train_counts, key, "left")
    sq = F.pow(F.col("rating") - F.col("prediction"), 2)
    return (
        scored.withColumn("band", _band(F.coalesce("_n_train", F.lit(0))))
        .groupBy("band")
        .agg(
            F.count_distinct(key).alias("n_users" if key == "user_idx" else "n_items"),
            F.count(F.lit(1)).alias("n_scored"),
            F.sqrt(F.avg(sq)).alias("rmse"),
        )
    )


def holdout_error_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSE of the saved model per band of the user's training-row count.

    ``band, n_users, n_scored, rmse``: scorable test rows (both ids have factors) grouped by
    how many training rows their user has, to show whether sparse users drive the error.
    """
    return _error_by_band(spark, tables_dir, "user_idx")


def holdout_error_by_item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSE of the saved model per band of the product's training-row count.

    ``band, n_items, n_scored, rmse``: the item-side twin of the activity breakdown, to show
    whether rarely rated products drive the error.
    """
    return _error_by_band(spark, tables_dir, "item_idx")


def item_cold_start_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with valid ratings and a dictionary index but no factor vector.

    ``asin, item_idx, n_ratings, n_users``: the products a retrain should cover first,
    with their valid-rating count and distinct raters.
    """
    _, items = inputs.saved_model(spark, tables_dir)
    codes = read_table(spark, tables_dir, "asin_index_map").where(F.col("asin").isNotNull()).select(
        "asin", F.col("item_index").cast("int").alias("item_idx")
    )
    valid = (
        inputs.raw(spark, tables_dir)
        .withColumn("_v", parse_rating("rating"))
        .where(valid_star("_v") & F.col("asin").isNotNull())
    )
    per_pair = valid.groupBy("asin", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_item = per_pair.groupBy("asin").agg(
        F.sum("_n").cast("long").alias("n_ratings"), F.count("user_id").alias("n_users")
    )
    return (
        per_item.join(codes, "asin")
        .join(items.select("item_idx"), "item_idx", "left_anti")
        .select("asin", "item_idx", "n_ratings", "n_users")
    )


def category_recommendation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the saved model's positive top-3 lists spread over catalogue departments.

    ``category, n_recommendations, n_users, share``; products without a code or catalogue
    entry form the NULL department. `share` is the department's part of all rows.
    """
    users, items = inputs.saved_model(spark, tables_dir)
    recs = topk.positive_scores(topk.top_k_items(users, items, 3))
    codes = read_table(spark, tables_dir, "asin_index_map").select(
        F.col("item_index").cast("int").alias("item_idx"), "asin"
    )
    departments = read_table(spark, tables_dir, "product_catalog").where(F.col("asin").isNotNull()).select(
        "asin", "category"
    )
    per_category = (
        recs.join(codes, "item_idx", "left")
        .join(departments, "asin", "left")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_recommendations"), F.count_distinct("user_idx").alias("n_users"))
    )
    # One row per department: the unpartitioned total is over a catalogue-sized table.
    total = F.sum("n_recommendations").over(Window.partitionBy())
    return per_category.withColumn("share", F.col("n_recommendations") / total)
