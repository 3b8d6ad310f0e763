"""Train/test splits, samples and subsets.

The default split hashes the (user, item) pair (see ``ratewise.functions.hashing``): it is
a per-row expression, needs no shuffle, does not depend on partitioning, and keeps all rows
of a pair on one side. Spark's seeded ``sample``/``randomSplit`` remain available for
experiments that want independent Bernoulli draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import split_bucket
from ratewise.functions.hashing import DEFAULT_SEED
from ratewise.operators.ordering import first_rows


def label_split(
    df: DataFrame,
    train_percent: int = 80,
    seed: int = DEFAULT_SEED,
    user: str = "user_idx",
    item: str = "item_idx",
) -> DataFrame:
    """Add `split` = 'train' when the pair's bucket is below `train_percent`, else 'test'."""
    bucket = split_bucket(user, item, seed)
    return df.withColumn("split", F.when(bucket < train_percent, "train").otherwise("test"))


def hash_split(
    df: DataFrame, train_percent: int = 80, seed: int = DEFAULT_SEED, user: str = "user_idx", item: str = "item_idx"
) -> tuple[DataFrame, DataFrame]:
    """(train, test) by pair hash."""
    bucket = split_bucket(user, item, seed)
    return df.where(bucket < train_percent), df.where(bucket >= train_percent)


def except_holdout(df: DataFrame, train: DataFrame) -> DataFrame:
    """All rows minus training rows with set semantics (``EXCEPT DISTINCT``)."""
    return df.subtract(train)


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = DEFAULT_SEED) -> list[DataFrame]:
    """Spark's seeded random split; the same seed and input partitioning give the same split."""
    return df.randomSplit(list(weights), seed)


def label_drawn(df: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Every row once, labelled 'train' or 'test' by its uniform ``draw``, which is dropped. Draw on the
    scan: a draw after a join depends on the join strategy and on retried tasks."""
    return df.withColumn("split", F.when(F.col("draw") < train_fraction, "train").otherwise("test")).drop("draw")


def bernoulli_sample(df: DataFrame, fraction: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each row kept independently with probability `fraction` (no replacement)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def ordered_subset(df: DataFrame, n: int, columns: Sequence[str]) -> DataFrame:
    """The first `n` rows ordered by `columns` ascending, binary string order, NULLs first."""
    return first_rows(df, n, columns)
