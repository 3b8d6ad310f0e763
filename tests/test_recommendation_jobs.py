"""Jobs from raw tables to recommendations, against plain NumPy over the same tables."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratewise.operators.bootstrap import draws, rmse_interval
from ratewise.operators.folding import fold_in
from ratewise.plans import inputs, recommendations
from ratewise.sources.tables import read_table


def vectors(df) -> dict:
    return {r[0]: np.array(r[1], np.float64) for r in df.collect()}


def solved(y: np.ndarray, r: np.ndarray, reg: float = 0.1) -> np.ndarray:
    return np.linalg.solve(y.T @ y + reg * len(r) * np.eye(y.shape[1]), y.T @ r)


def pairs_seen(spark, tables) -> set[tuple[str, str]]:
    raw, feed = inputs.raw(spark, tables), read_table(spark, tables, "rating_updates")
    return {(r.user_id, r.asin) for r in raw.select("user_id", "asin").union(feed.select("user_id", "asin")).collect()}


def test_fold_in_solves_each_users_equations(spark):
    rng = np.random.default_rng(1)
    items = {i: rng.normal(size=4) for i in range(30)}
    ratings = [(int(u), int(i), float(rng.integers(1, 6))) for u in range(20) for i in rng.choice(40, 6)]
    ratings += [(99, 35, 4.0), (0, 3, 2.0), (0, 3, 2.0)]  # an item without a vector; a repeated rating
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "item_idx int, features array<double>")
    found = vectors(fold_in(spark.createDataFrame(ratings, "user_idx int, item_idx int, rating double"), factors))
    counting = {}
    for u, i, r in ratings:
        if i in items:
            counting.setdefault(u, []).append((items[i], r))
    assert set(found) == set(counting)
    for u, rows in counting.items():
        assert np.allclose(found[u], solved(np.stack([y for y, _ in rows]), np.array([r for _, r in rows])))


def test_interval_covers_the_true_error(spark):
    # Made-up errors: each user has a level of their own, so ratings of one user are alike.
    rng, covered, runs = np.random.default_rng(8), 0, 40
    level = lambda n: rng.gamma(2, 1, n)
    truth = np.sqrt(np.mean(level(2_000_000) ** 2))
    for _ in range(runs):
        rows = [(u, 0.0, float(e)) for u, e in enumerate(level(300)) for _ in range(4)]
        (r,) = rmse_interval(spark.createDataFrame(rows, "user_idx int, actual double, predicted double").coalesce(2), resamples=500).collect()
        assert (r.n_users, r.n_scored) == (300, 1200) and r.rmse_low < r.rmse < r.rmse_high
        covered += r.rmse_low <= truth <= r.rmse_high
    assert covered >= 0.85 * runs


def test_interval_equals_resampling_and_ignores_order(spark):
    rng = np.random.default_rng(2)
    n, squares = rng.integers(1, 9, 400), rng.gamma(1, 2, 400)
    rows = [(u, 0.0, float(np.sqrt(squares[u]))) for u in range(400) for _ in range(n[u])]
    df = spark.createDataFrame(rows, "user_idx int, actual double, predicted double")
    (a,), (b,) = (rmse_interval(d).collect() for d in (df, df.orderBy(F.rand(1)).repartition(7)))
    assert a[3:] == pytest.approx(b[3:], rel=1e-12)
    taken = rng.integers(0, 400, (20_000, 400))
    exact = np.quantile(np.sqrt((n * squares)[taken].sum(1) / n[taken].sum(1)), [0.025, 0.975])
    assert np.abs(np.array(a[3:]) - exact).max() < 0.1 * (exact[1] - exact[0])
    assert draws(np.arange(1000), 1000, 42).mean() == pytest.approx(1, abs=0.01)


def test_interval_of_one_user_and_of_none(spark):
    one = spark.createDataFrame([(1, 2.0, 4.0), (1, 2.0, 4.0)], "user_idx int, actual double, predicted double")
    assert tuple(rmse_interval(one).first()) == (1, 2, 2.0, 2.0, 2.0)
    assert tuple(rmse_interval(one.where("user_idx > 5")).first()) == (0, 0, None, None, None)
