"""Exact search against all pairs. The vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import exact_search

SCHEMA = "vec_id long, vector array<long>, query string, row int"


def best(rows: dict[int, list[int]], queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        score = {i: sum(a * b for a, b in zip(rows[q], v, strict=False)) for i, v in rows.items() if i != q}
        out += [(q, rank, i, score[i]) for rank, i in enumerate(sorted(score, key=lambda i: (-score[i], i))[:k], 1)]
    return out


def search(spark, rows, k=5):
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, exact_search.nearest(table, F.col("vec_id") % 10 == 0, k).collect()))


@pytest.mark.parametrize("scale", [40, 1 << 25])
def test_equals_all_pairs(spark, scale, monkeypatch):
    monkeypatch.setattr(exact_search, "LEAST_BLOCK", 200)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, scale, (6, 12))
    rows = {i: np.clip(centres[i % 6] + rng.normal(0, scale / 20, 12), -scale, scale).astype(int).tolist() for i in range(900)}
    rows |= {i: rows[7] for i in range(900, 1300)}  # many equal vectors, so many ties
    rows |= {1300: [0] * 12, 1301: [], 1302: rows[3][:5]}
    expected = best(rows, [i for i in rows if i % 10 == 0], 5)
    assert search(spark, rows.items()) == sorted(expected)


def test_odd_rows(spark):
    rows = [(10, [1, 2]), (10, [1, 2]), (1, [3, 3]), (1, [3, 3]), (2, None), (3, [None, 9]), (None, [9, 9])]
    assert search(spark, rows) == [(10, 1, 1, 9)] * 2 + [(10, 2, 1, 9)] * 2
    assert search(spark, [(10, [5])]) == []
    assert search(spark, []) == []


def test_bounds_never_fall_below_the_score():
    rng = np.random.default_rng(5)
    rows = rng.integers(-300, 300, (400, 8)).astype(float)
    pivots = exact_search.choose_pivots(rows[:100], 10)
    to_pivots = exact_search._distances(rows, pivots)
    assert (exact_search._upper_bounds(rows, to_pivots, rows, to_pivots) >= rows @ rows.T).all()
