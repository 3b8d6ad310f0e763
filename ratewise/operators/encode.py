"""Replace string ids by dictionary indexes and coerce ratings to numbers.

Both joins are plain equi-joins: NULL ids never match. Neither dictionary is forced into a
broadcast, because the user dictionary grows with the data; adaptive execution picks a
broadcast when a side is small at run time and splits the hot product's partition
(adaptive skew-join handling) when one product dominates the ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import parse_rating


def encode_ids(
    raw: DataFrame,
    users: DataFrame,
    items: DataFrame,
    how: str = "inner",
    user_index: str = "user_index",
    item_index: str = "item_index",
    carry: Sequence[str] = (),
) -> DataFrame:
    """``user_idx INT, item_idx INT, rating DOUBLE`` for each raw row.

    how="inner" drops rows whose ids are not both in the dictionaries; how="left" keeps every
    row with NULL indexes where unmapped. Repeated rows are kept.
    The columns `carry` of `raw` are passed through.
    """
    u = users.select("user_id", F.col(user_index).alias("_user_idx")).where(F.col("user_id").isNotNull())
    i = items.select("asin", F.col(item_index).alias("_item_idx")).where(F.col("asin").isNotNull())
    joined = raw.join(u, "user_id", how).join(i, "asin", how)
    return joined.select(
        F.col("_user_idx").cast("int").alias("user_idx"),
        F.col("_item_idx").cast("int").alias("item_idx"),
        parse_rating("rating").alias("rating"),
        *carry,
    )


def to_triples(df: DataFrame, user: str = "user_id", item: str = "product_id", rating: str = "rating") -> DataFrame:
    """Integer-keyed ratings as model triples: INT indexes and a DOUBLE rating (no range check)."""
    return df.select(
        F.col(user).cast("int").alias("user_idx"),
        F.col(item).cast("int").alias("item_idx"),
        F.col(rating).cast("double").alias("rating"),
    )


def collapse_pairs(triples: DataFrame) -> DataFrame:
    """One row per (user_idx, item_idx) holding the highest non-NULL rating of the pair."""
    return (
        triples.where(F.col("rating").isNotNull())
        .groupBy("user_idx", "item_idx")
        .agg(F.max("rating").alias("rating"))
    )
