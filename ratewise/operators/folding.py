"""Vectors for users whom a trained model does not know, from their ratings and the model's item vectors.

A user's vector x in weighted-lambda ALS solves (Y'Y + reg * n * I) x = Y'r over the user's n ratings r and the
vectors Y of the rated items. With the item vectors fixed, that is one small system per user. Y'Y and Y'r are
sums over ratings, so Spark adds them up before and after the shuffle, and a user with many ratings costs one row
per task. Only the finished systems reach Python, where NumPy solves a batch of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_in(ratings: DataFrame, item_factors: DataFrame, reg: float = 0.1) -> DataFrame:
    """``user_idx, features`` (doubles) for every user of `ratings` (user_idx, item_idx, rating) with at least one
    rated item among `item_factors`. Ratings of other items do not count; repeated rows count each time."""
    first = item_factors.select(F.size("features")).first()
    rank = first[0] if first else 0
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    rows = ratings.join(item_factors.select("item_idx", "features"), "item_idx").select("user_idx", "rating", *[c.alias(f"y{i}") for i, c in enumerate(y)])
    sums = [F.sum(F.col(f"y{i}") * F.col(f"y{j}")) for i, j in upper] + [F.sum(F.col(f"y{i}") * F.col("rating")) for i in range(rank)]
    systems = rows.groupBy("user_idx").agg(F.count(F.lit(1)).alias("n"), *[s.alias(f"s{k}") for k, s in enumerate(sums)])
    packed = systems.select("user_idx", "n", F.array(*[F.col(f"s{k}") for k in range(len(sums))]).cast("array<double>").alias("sums"))
    rows_of, columns_of = (np.array([p[side] for p in upper], int) for side in (0, 1))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column("n").to_numpy()
            known = batch.column("sums").flatten().to_numpy().reshape(len(n), -1)
            gram = np.zeros((len(n), rank, rank))
            gram[:, rows_of, columns_of] = gram[:, columns_of, rows_of] = known[:, : len(upper)]
            gram[:, range(rank), range(rank)] += reg * n[:, None]
            x = np.linalg.solve(gram, known[:, len(upper) :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays([batch.column("user_idx"), pa.array(list(x), pa.list_(pa.float64()))], ["user_idx", "features"])

    return packed.mapInArrow(solve, "user_idx int, features array<double>")
