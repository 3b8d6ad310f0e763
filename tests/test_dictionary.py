"""Dense dictionaries and global positions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from ratewise.operators.ordering import first_rows, with_global_position


def _ids(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    alphabet = "ABCabc019 ééZ"
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6))) for _ in range(n)]


def test_global_position_many_partitions(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 500) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(13)
    rows = with_global_position(df, [F.col("v")], "pos", start=10, partitions=32).collect()
    assert sorted(r.pos for r in rows) == list(range(10, 10 + len(values)))
    ordered = sorted(rows, key=lambda r: r.pos)
    assert [r.v for r in ordered] == sorted(values)


def test_first_rows_distributed_path(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["b", "a", None]), rng.randint(0, 9)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = first_rows(df, 777, ["k", "v"]).collect()
    def key(r):
        return ((r[0] is not None, r[0] or ""), r[1])

    assert sorted(map(tuple, got), key=key) == sorted(rows, key=key)[:777]


def test_positions_beyond_limit_raise(spark):
    import pytest

    df = spark.createDataFrame([(i,) for i in range(10)], "v int")
    with pytest.raises(ValueError):
        with_global_position(df, [F.col("v")], "pos", start=5, max_position=10)


def test_first_rows_small_path_across_partitions(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["b", "a", None, "c"]), rng.randint(0, 30)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(37)

    def key(r):
        return ((r[0] is not None, r[0] or ""), r[1])

    for n in (1, 250, 6000):
        got = first_rows(df, n, ["k", "v"]).collect()
        assert sorted(map(tuple, got), key=key) == sorted(rows, key=key)[:n]


def test_first_rows_sort_only_what_lies_below_the_cut(spark, monkeypatch):
    import ratewise.operators.ordering as ordering

    sorted_rows = []
    positions = ordering.with_global_position
    monkeypatch.setattr(ordering, "with_global_position", lambda df, *a: sorted_rows.append(df.count()) or positions(df, *a))
    df = spark.range(100_000).select((F.col("id") * 7919 % 100_000).alias("v"))
    assert sorted(r.v for r in first_rows(df, 500, ["v"]).collect()) == list(range(500))
    assert 500 <= sorted_rows[0] < 5_000


def test_global_position_with_more_partitions_than_inputs(spark):
    values = list(range(3000, 0, -1))
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    rows = with_global_position(df, [F.col("v")], "pos", partitions=16).collect()
    assert sorted((r.pos, r.v) for r in rows) == list(enumerate(sorted(values)))
