"""Splits do not depend on how a cluster happens to run them."""

from __future__ import annotations

from collections import Counter

from ratewise.plans import preparation


def test_random_split_does_not_depend_on_the_join(spark, tables_small):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before, found = spark.conf.get(key), []
    try:
        for limit in ("-1", "100m"):
            spark.conf.set(key, limit)
            found.append(Counter(map(tuple, preparation.random_split(spark, tables_small).collect())))
    finally:
        spark.conf.set(key, before)
    assert found[0] == found[1] and {row[-1] for row in found[0]} == {"train", "test"}
