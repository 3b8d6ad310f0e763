"""Physical plans: no row-at-a-time Python, pruned scans, and Python only in the block
scorer of the top-k jobs."""

from __future__ import annotations

import pytest

from ratewise.plans import feed, preparation, recommendations

BATCH_JOBS = [
    preparation.user_activity,
    preparation.item_rating_summary,
    preparation.encode_ids_inner,
    preparation.hash_split,
    preparation.conflicting_pair_ratings,
    preparation.category_rating_summary,
    recommendations.predict_ratings,
    recommendations.mse_pairs,
    recommendations.evaluate_with_fallback,
    feed.ratings_as_of,
    feed.late_update_report,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_relational_jobs(spark, tables_small, job):
    plan = _plan(job(spark, tables_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas"):
        assert node not in plan


def test_top_k_python_is_the_block_scorer_only(spark, tables_small):
    plan = _plan(recommendations.flatten_recommendations(spark, tables_small))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, tables_small):
    plan = _plan(preparation.distinct_users(spark, tables_small))
    assert "ReadSchema: struct<user_id:string>" in plan or "struct<user_id:string>" in plan


@pytest.mark.parametrize(
    "job",
    [preparation.user_activity, preparation.item_rating_summary, preparation.duplicate_rows_report, preparation.orphan_ratings],
    ids=lambda j: j.__name__,
)
def test_aggregations_combine_before_the_shuffle(spark, tables_small, job):
    plan = _plan(job(spark, tables_small))
    assert "partial_" in plan
    assert "SortAggregate" not in plan
