"""Confidence intervals of an error by a Poisson bootstrap over users, in one scan.

Ratings of one user are not independent, so whole users are resampled. Drawing n of n users with replacement takes
each about Poisson(1) times. These draws are made per user from a hash of seed, user and resample, so tasks need not
know of each other, and the interval depends on the rows alone. A task turns its users into one total per resample;
only these totals are shuffled.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shipped by value, so that executors need NumPy but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Users whose draws are held at once.
_USERS_AT_ONCE = 2_048

#: Chance of at most 0, 1, 2, ... draws.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(20)])


def _scrambled(x: np.ndarray) -> np.ndarray:
    """The finishing steps of a 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draws(users: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each resample (column) takes each user (row)."""
    key = _scrambled(users.astype(np.uint64) + _scrambled(np.uint64([seed + 1])))
    step = np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    uniform = (_scrambled(key[:, None] + step) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(_POISSON, uniform, "right").astype(np.float64)


def rmse_interval(
    rows: DataFrame, actual: str = "actual", predicted: str = "predicted", user: str = "user_idx",
    confidence: float = 0.95, resamples: int = 2_000, seed: int = 42,
) -> DataFrame:
    """One row ``n_users, n_scored, rmse, rmse_low, rmse_high`` over all rows; the last three are NULL over none."""
    per_user = rows.groupBy(F.col(user).cast("long").alias("user")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.pow(F.col(actual) - F.col(predicted), 2)).alias("squares")
    )

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, resamples + 1))
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for first in range(0, batch.num_rows, _USERS_AT_ONCE):
                users, n, squares = (c[first : first + _USERS_AT_ONCE] for c in columns)
                # Resample 0 takes every user once: the error itself.
                taken = np.concatenate([np.ones((len(users), 1)), draws(users, resamples, seed)], axis=1)
                totals += np.stack([np.ones(len(users)), n, squares]) @ taken
        yield pa.RecordBatch.from_arrays([pa.array(range(resamples + 1), pa.int32()), *map(pa.array, totals)], ["resample", "users", "n", "squares"])

    sums = per_user.mapInArrow(resample, "resample int, users double, n double, squares double").groupBy("resample").agg(
        *[F.sum(c).alias(c) for c in ("users", "n", "squares")]
    )
    error = F.when(F.col("n") > 0, F.sqrt(F.col("squares") / F.col("n")))
    itself = F.col("resample") == 0
    tail = (1 - confidence) / 2
    quantile = lambda p: F.percentile(F.when(~itself, error), p)
    return sums.agg(
        F.coalesce(F.max(F.when(itself, F.col("users"))), F.lit(0)).cast("long").alias("n_users"),
        F.coalesce(F.max(F.when(itself, F.col("n"))), F.lit(0)).cast("long").alias("n_scored"),
        F.max(F.when(itself, error)).alias("rmse"),
        quantile(tail).alias("rmse_low"),
        quantile(1 - tail).alias("rmse_high"),
    )
