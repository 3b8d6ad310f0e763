"""Exact top-k against brute force, with ties, tiny catalogues and forced block splits."""

from __future__ import annotations

import re

import numpy as np
import pytest

from ratewise.operators.reach import group_users
from ratewise.operators.topk import _COPIED_BYTES, nest, recommend_unrated, top_k_items, user_block_count, with_rated


def _factors(spark, n_users=60, n_items=45, rank=4, seed=1):
    rng = np.random.default_rng(seed)
    # Multiples of 1/8 so dot products are exact and ties are frequent.
    users = rng.integers(-8, 9, size=(n_users, rank)) / 8.0
    items = rng.integers(-8, 9, size=(n_items, rank)) / 8.0
    if n_items > 30:
        items[5] = items[17]  # identical vectors tie for every user
        items[30] = items[17]
    users[0] = 0.0  # every item ties for this user
    uf = spark.createDataFrame(
        [(int(i * 3), [float(x) for x in v]) for i, v in enumerate(users)], "user_idx int, features array<float>"
    )
    itf = spark.createDataFrame(
        [(int(1000 - i), [float(x) for x in v]) for i, v in enumerate(items)], "item_idx int, features array<float>"
    )
    return users, items, uf, itf


def _brute(users, items, k, excluded=frozenset()):
    out = {}
    for u, uv in enumerate(users):
        scores = [(-(float(uv @ iv)), 1000 - j) for j, iv in enumerate(items) if (u * 3, 1000 - j) not in excluded]
        out[u * 3] = [(item, -s) for s, item in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("blocks", [{}, {"user_block": 7, "item_block": 8}])
def test_top_k_matches_brute_force(spark, blocks):
    users, items, uf, itf = _factors(spark)
    got = top_k_items(uf, itf, 3, **blocks).collect()
    want = _brute(users, items, 3)
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_idx, []).append((r.rank, r.item_idx, r.score))
    assert set(by_user) == set(want)
    for u, rows in by_user.items():
        rows.sort()
        assert [r[0] for r in rows] == [1, 2, 3]
        assert [(i, s) for _, i, s in rows] == want[u]


def test_k_above_catalogue_returns_every_item_once(spark):
    users, items, uf, itf = _factors(spark, n_users=5, n_items=2)
    got = top_k_items(uf, itf, 3).collect()
    assert len(got) == 10
    assert {(r.user_idx, r.item_idx) for r in got} == {(u * 3, 1000 - j) for u in range(5) for j in range(2)}


def test_nested_lists_best_first(spark):
    users, items, uf, itf = _factors(spark)
    nested = {r.user_idx: r.recommendations for r in nest(top_k_items(uf, itf, 3)).collect()}
    want = _brute(users, items, 3)
    for u, recs in nested.items():
        assert [(e.item_idx, float(e.rating)) for e in recs] == [(i, float(np.float32(s))) for i, s in want[u]]


@pytest.mark.parametrize("blocks", [{}, {"user_block": 9, "item_block": 10}])
def test_unrated_refill_matches_brute_force(spark, blocks):
    users, items, uf, itf = _factors(spark)
    rng = np.random.default_rng(4)
    rated = {(u * 3, 1000 - j) for u in range(len(users)) for j in range(len(items)) if rng.random() < 0.3}
    # A heavy rater who rated all but two items.
    rated |= {(6, 1000 - j) for j in range(len(items) - 2)}
    rated_df = spark.createDataFrame(sorted(rated) + sorted(rated)[:5], "user_idx int, item_idx int")
    got = recommend_unrated(uf, itf, rated_df, 3, **blocks).collect()
    want = _brute(users, items, 3, frozenset(rated))
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_idx, []).append((r.rank, r.item_idx, r.score))
    for u, expected in want.items():
        rows = sorted(by_user.get(u, []))
        assert [(i, s) for _, i, s in rows] == expected
        assert [r[0] for r in rows] == list(range(1, len(expected) + 1))


def test_long_lists_match_brute_force(spark):
    users, items, uf, itf = _factors(spark)
    rng = np.random.default_rng(9)
    rated = {(u * 3, 1000 - j) for u in range(len(users)) for j in range(len(items)) if rng.random() < 0.5}
    rated_df = spark.createDataFrame(sorted(rated), "user_idx int, item_idx int")
    got = recommend_unrated(uf, itf, rated_df, 20, item_block=16).collect()
    want = _brute(users, items, 20, frozenset(rated))
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_idx, []).append((r.rank, r.item_idx, r.score))
    for u, expected in want.items():
        rows = sorted(by_user.get(u, []))
        assert [(i, s) for _, i, s in rows] == expected


def test_many_block_pairs(spark):
    users, items, uf, itf = _factors(spark)
    got = top_k_items(uf, itf, 3, user_block=7, item_block=8).collect()
    want = _brute(users, items, 3)
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_idx, []).append((r.rank, r.item_idx, r.score))
    assert {u: [(i, s) for _, i, s in sorted(v)] for u, v in by_user.items()} == want


def test_item_copies_are_bounded_whatever_the_cores():
    n_users, n_items, rank = 500_000_000, 1_700_000, 10
    needed = -(-n_users // (1 << 16))
    assert user_block_count(n_users, n_items, rank, cores=5_000) == user_block_count(n_users, n_items, rank, cores=50_000) == needed
    blocks = user_block_count(3_000_000, n_items, rank, cores=50_000)
    assert 46 < blocks and blocks * n_items * (4 * rank + 24) <= _COPIED_BYTES
    assert user_block_count(10_000, 100, rank, cores=8) == 16


def test_scaled_scores(spark):
    users, items, uf, itf = _factors(spark)
    scaled = itf.selectExpr("*", "if(item_idx % 2 = 0, 0.5D, 2D) as weight")
    weights = np.array([0.5 if (1000 - j) % 2 == 0 else 2.0 for j in range(len(items))])
    want = _brute(users, items * weights[:, None], 3)
    got = {(r.user_idx, r.rank): (r.item_idx, r.score) for r in top_k_items(uf, scaled, 3, scale="weight").collect()}
    assert got == {(u, rank): pair for u, rows in want.items() for rank, pair in enumerate(rows, 1)}


@pytest.mark.parametrize("rated_share", [0, 0.3])
def test_large_tables_are_narrowed_without_losing_an_item(spark, rated_share):
    rng = np.random.default_rng(3)
    users, items = (np.round((rng.normal(size=(n, 4)) + [2, 0, 0, 0]) * 8) / 8 for n in (400, 2000))
    users[0], users[1], items[7] = 0, [-3, 0, 0, 1], items[1500]
    table = lambda name, ids, vectors: spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], f"{name} int, features array<float>")
    uf, itf = table("user_idx", range(0, 1200, 3), users), table("item_idx", range(1000, -1000, -1), items)
    best = np.argsort(-(users @ items.T), axis=1)[:, :20]
    rated = {(u * 3, 1000 - int(j)) for u in range(400) for j in best[u] if rng.random() < rated_share}
    pairs = spark.createDataFrame(sorted(rated), "user_idx int, item_idx int")
    got = {}
    for r in recommend_unrated(uf, itf, pairs, 3, narrow_from=0).orderBy("rank").collect():
        got.setdefault(r.user_idx, []).append((r.item_idx, r.score))
    assert got == _brute(users, items, 3, frozenset(rated))
    asked = group_users(uf, itf, 400, 2000, 3).needing(items)
    assert np.mean([len(groups) == 1 for groups in asked]) > 0.5  # most items only go to users of no group


def test_vectors_of_large_tables_are_spread_before_they_are_measured(spark):
    _, _, uf, itf = _factors(spark, n_users=60, n_items=300)
    found = top_k_items(uf.coalesce(1), itf.coalesce(1), 3, narrow_from=0, user_block=20)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"RepartitionByExpression \[(\w+_idx)#\d+\], (\d+)", plan) == [("user_idx", "3"), ("item_idx", "15")]


def test_users_without_ratings_have_an_empty_list(spark):
    _, _, uf, _ = _factors(spark, n_users=3)
    rated = spark.createDataFrame([(3, 7)], "user_idx int, item_idx int")
    assert {r.user_idx: r._rated for r in with_rated(uf, rated).collect()} == {0: [], 3: [7], 6: []}
    assert [r._rated for r in with_rated(uf, None).collect()] == [[], [], []]


def test_scores_that_single_precision_cannot_tell_apart(spark):
    # The best items of the first user are the shortest, so they are scored last.
    items = [(j, [1 + j * 2.0**-30, 0.0, (-1) ** j * (900 - j) / 100]) for j in range(900)]
    itf = spark.createDataFrame(items, "item_idx int, features array<double>")
    uf = spark.createDataFrame([(0, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0])], "user_idx int, features array<double>")
    got = top_k_items(uf, itf, 3).where("user_idx = 0").orderBy("rank").collect()
    assert [(r.item_idx, r.score) for r in got] == [(j, 1 + j * 2.0**-30) for j in (899, 898, 897)]


def test_groups_know_how_many_items_they_need(spark):
    rng = np.random.default_rng(3)
    users, items = (rng.normal(size=(n, 4)) + [2, 0, 0, 0] for n in (400, 2000))
    table = lambda name, vectors: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], f"{name} int, features array<double>")
    groups = group_users(table("user_idx", users), table("item_idx", items), 400, 2000, 3)
    asked = np.bincount(np.concatenate(groups.needing(items).to_list()), minlength=len(groups.floors))
    assert groups.needed.tolist() == (asked / 2000).tolist()
    assert groups.needed[0] == 1 and groups.needed[1:].max() < 0.9
