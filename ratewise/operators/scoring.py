"""Scoring labelled and unlabelled pairs with a factor model, and error metrics.

A factor model is two tables ``id, features ARRAY<FLOAT>``; a score is the dot product of
a user's and an item's vectors, computed with higher-order array functions in the JVM.
Both factor tables are joined by key and never forced into a broadcast: user vectors grow
with the data, and adaptive execution broadcasts the item table when it is small.
Metrics come from one aggregate, so a count and an RMSE never re-run the scoring twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import dot


def factor_table(df: DataFrame, id_col: str, as_col: str) -> DataFrame:
    """Normalise a factor table to ``as_col INT, features``."""
    return df.select(F.col(id_col).cast("int").alias(as_col), F.col("features"))


def score_pairs(
    pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, out: str = "prediction"
) -> DataFrame:
    """Add `out` = dot(user vector, item vector) to rows keyed by (user_idx, item_idx);
    rows whose user or item has no vector are dropped (cold start)."""
    uf = user_factors.select("user_idx", F.col("features").alias("_uf"))
    itf = item_factors.select("item_idx", F.col("features").alias("_if"))
    return pairs.join(uf, "user_idx").join(itf, "item_idx").withColumn(out, dot("_uf", "_if")).drop("_uf", "_if")


def predict_distinct_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Score each distinct (user_idx, item_idx) once, however often it repeats."""
    distinct = pairs.select("user_idx", "item_idx").distinct()
    return score_pairs(distinct, user_factors, item_factors)


def align_actual_predicted(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One row per scorable labelled row: a pair repeated m times gives m rows, not m^2."""
    scored = score_pairs(rows, user_factors, item_factors, "predicted")
    return scored.select("user_idx", "item_idx", F.col("rating").alias("actual"), "predicted")


def error_metrics(scored: DataFrame, actual: str = "rating", predicted: str = "prediction") -> DataFrame:
    """``n, mse, rmse`` over scored rows; mse and rmse are NULL (never 0) over no rows."""
    sq = F.pow(F.col(actual) - F.col(predicted), 2)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse")).withColumn(
        "rmse", F.sqrt("mse")
    )


def evaluate_with_fallback(
    labelled: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """RMSE on scorable test rows, or on scorable training rows when no test row scores.

    `labelled` has user_idx, item_idx, rating, split. The test rows are scored first; the
    training rows (most of the data) are scored only when not one test row could be, so the
    usual case joins just the test side with the factor tables. Returns one row
    ``eval_set, n_scored, rmse``.
    """

    def side_metrics(side: str):
        rows = labelled.where(F.col("split") == side).drop("split")
        return error_metrics(score_pairs(rows, user_factors, item_factors)).first()

    side, metrics = "test", side_metrics("test")
    if metrics["n"] == 0:
        side, metrics = "train", side_metrics("train")
    return labelled.sparkSession.createDataFrame(
        [(side, metrics["n"], metrics["rmse"])], "eval_set string, n_scored long, rmse double"
    )


def cold_start_counts(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Rows the model cannot score, by reason 'user', 'item' or 'both'."""
    users = user_factors.select("user_idx", F.lit(True).alias("_hu"))
    items = item_factors.select("item_idx", F.lit(True).alias("_hi"))
    flags = rows.join(users, "user_idx", "left").join(items, "item_idx", "left")
    reason = (
        F.when(F.col("_hu").isNull() & F.col("_hi").isNull(), "both")
        .when(F.col("_hu").isNull(), "user")
        .when(F.col("_hi").isNull(), "item")
    )
    return (
        flags.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def per_user_error(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    scored = score_pairs(rows, user_factors, item_factors)
    sq = F.pow(F.col("rating") - F.col("prediction"), 2)
    return scored.groupBy("user_idx").agg(
        F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(sq)).alias("rmse")
    )


def mean_baseline(labelled: DataFrame) -> DataFrame:
    """Error of predicting the training mean for every test rating, from one aggregate:
    sum((r - m)^2) = sum(r^2) - 2 m sum(r) + n m^2 over the test rows."""
    is_test = F.col("split") == "test"
    r = F.col("rating")
    stats = labelled.agg(
        F.avg(F.when(~is_test, r)).alias("train_mean"),
        F.count(F.when(is_test, 1)).alias("n_test"),
        F.sum(F.when(is_test, r)).alias("_s1"),
        F.sum(F.when(is_test, r * r)).alias("_s2"),
    )
    m, n = F.col("train_mean"), F.col("n_test")
    sse = F.col("_s2") - 2 * m * F.col("_s1") + n * m * m
    rmse = F.when(n > 0, F.sqrt(F.greatest(sse, F.lit(0.0)) / n))
    return stats.select("train_mean", "n_test", rmse.alias("rmse"))
