"""Seeded, partitioning-independent train/test split by (user, item) pair.

bucket = (first 8 hex digits of md5('<seed>:<user>:<item>'), read base 16) mod 100.
Every row of a pair lands in the same bucket, so a pair never straddles train and test,
and the split needs no shuffle: it is a per-row expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def split_bucket(user: Column | str, item: Column | str, seed: int | str = DEFAULT_SEED) -> Column:
    u = F.col(user) if isinstance(user, str) else user
    i = F.col(item) if isinstance(item, str) else item
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), u.cast("string"), i.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(100)).cast("int")
