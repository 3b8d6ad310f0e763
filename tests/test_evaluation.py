"""Scoring, metrics and the evaluation fallback on small hand-made inputs."""

from __future__ import annotations

from ratewise.operators.encode import encode_ids
from ratewise.operators.scoring import align_actual_predicted, error_metrics, evaluate_with_fallback
from ratewise.operators.splitting import except_holdout
from ratewise.operators.topk import positive_scores, rank_per_user

FACTORS = "user_idx int, features array<float>"
ITEMS = "item_idx int, features array<float>"


def test_except_has_set_semantics(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (2,)], "x int")
    assert [r.x for r in except_holdout(df, spark.createDataFrame([(2,)], "x int")).collect()] == [1]


def test_fallback_to_training_when_no_test_row_scores(spark):
    uf = spark.createDataFrame([(1, [1.0]), (2, [2.0])], FACTORS)
    itf = spark.createDataFrame([(10, [1.0])], ITEMS)
    only_train = spark.createDataFrame([(1, 10, 2.0, "train")], "user_idx int, item_idx int, rating double, split string")
    r = evaluate_with_fallback(only_train, uf, itf).first()
    assert (r.eval_set, r.n_scored, r.rmse) == ("train", 1, 1.0)
    cold_test = only_train.unionByName(
        spark.createDataFrame([(99, 10, 5.0, "test")], "user_idx int, item_idx int, rating double, split string")
    )
    r = evaluate_with_fallback(cold_test, uf, itf).first()
    assert (r.eval_set, r.n_scored) == ("train", 1)
    nothing = spark.createDataFrame([(99, 10, 5.0, "test")], "user_idx int, item_idx int, rating double, split string")
    r = evaluate_with_fallback(nothing, uf, itf).first()
    assert r.n_scored == 0 and r.rmse is None


def test_repeated_test_pair_aligns_once_per_row(spark):
    uf = spark.createDataFrame([(1, [1.0])], FACTORS)
    itf = spark.createDataFrame([(10, [3.0])], ITEMS)
    rows = spark.createDataFrame([(1, 10, 4.0), (1, 10, 4.0)], "user_idx int, item_idx int, rating double")
    aligned = align_actual_predicted(rows, uf, itf)
    assert aligned.count() == 2
    m = error_metrics(aligned, "actual", "predicted").first()
    assert (m.n, m.mse, m.rmse) == (2, 1.0, 1.0)
    empty = error_metrics(aligned.where("false"), "actual", "predicted").first()
    assert (empty.n, empty.mse, empty.rmse) == (0, None, None)


def test_score_boundary_and_tie_order(spark):
    recs = spark.createDataFrame(
        [(1, 1, -1.0), (1, 2, 0.0), (1, 3, 0.5), (2, 7, 1.0), (2, 2, 1.0)], "user_idx int, item_idx int, score double"
    )
    assert [r.item_idx for r in positive_scores(recs).where("user_idx = 1").collect()] == [3]
    ranked = {(r.user_idx, r.item_idx): r.rank for r in rank_per_user(recs, 3).collect()}
    assert ranked[(2, 2)] == 1 and ranked[(2, 7)] == 2


def test_short_list_without_refill_and_full_list_with_it(spark):
    from ratewise.operators.topk import exclude_rated, recommend_unrated, top_k_items

    uf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], FACTORS)
    itf = spark.createDataFrame([(i, [float(10 - i), float(i)]) for i in range(6)], ITEMS)
    # User 1 rated exactly the three items it scores highest (0, 1, 2).
    rated = spark.createDataFrame([(1, 0), (1, 1), (1, 2)], "user_idx int, item_idx int")
    top = top_k_items(uf, itf, 3)
    assert exclude_rated(top, rated).where("user_idx = 1").count() == 0
    refilled = recommend_unrated(uf, itf, rated, 3).where("user_idx = 1").orderBy("rank").collect()
    assert [(r.item_idx, r.rank) for r in refilled] == [(3, 1), (4, 2), (5, 3)]
