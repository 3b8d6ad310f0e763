"""Exact per-user top-k recommendation from factor tables.

Scoring every user against every item is a dense matrix product, so it is done block by
block: users are hashed into blocks of at most about `user_block` rows, and each user
block meets the item vectors in one co-grouped task where NumPy multiplies the block
matrices (Arrow moves the vectors; no Python runs per row). Each task keeps, per user, only the best
candidates, so the output is k rows per user rather than users x items. Items are split
into blocks of about `item_block` rows only when there are more than that; then
a per-user window merges the block winners.

Most items have vectors too short, or too far from a user's direction, to be among the best. Large tables are
therefore not multiplied as a whole: see ``ratewise.operators.reach``.

Spark's ``ALSModel.recommendForAllUsers`` does the same blocked product but breaks equal
scores arbitrarily; here ties are broken by the smaller item index, so lists are
reproducible.

To recommend only items a user has not rated, each user's rated items travel with their vector, and their scores
are masked out before the best k are taken, so the lists come out full without widening or re-ranking.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.reach import SLACK, TRIAL_ITEMS, flat_lists, group_users, highest_scores, mean_axis, polar

# The block scorer runs in Python workers; shipping this module's functions by value means
# executors need NumPy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Score-matrix cells computed at once inside a task: 2 MB of doubles, which a core's own cache can hold.
_CELLS_PER_CHUNK = 1 << 18

# Items scored at once: at first, and at most.
_FIRST_ITEMS, _MOST_ITEMS = 256, 1024

# Lists up to this length are found by repeated argmax rather than argpartition.
_ARGMAX_ROUNDS = 16

# Smallest user block worth a matrix product of its own.
_MIN_USER_BLOCK = 256

# Item vectors sent to user blocks, in bytes, up to which more blocks are made to keep all cores busy.
_COPIED_BYTES = 16 << 30

_BLOCK_SCHEMA = "user_idx int, item_idx int, score double, rank int"


def _empty() -> pd.DataFrame:
    return pd.DataFrame(
        {
            "user_idx": pd.Series([], dtype="int32"),
            "item_idx": pd.Series([], dtype="int32"),
            "score": pd.Series([], dtype="float64"),
            "rank": pd.Series([], dtype="int32"),
        }
    )


def _chunk_top(scores: np.ndarray, k: int):
    """Per row of `scores`, the k best columns by (score desc, column asc), skipping
    masked (-inf) entries.

    Short lists take k rounds of ``argmax``, which returns the first (smallest) column among
    equal maxima, so ties resolve exactly as required. Long lists use ``argpartition``.
    """
    k = min(k, scores.shape[1])
    rows, cols, vals, rank = _top_by_argmax(scores, k) if k <= _ARGMAX_ROUNDS else _top_by_partition(scores, k)
    keep = vals > -np.inf
    return rows[keep], cols[keep], vals[keep], rank[keep]


def _top_by_argmax(scores: np.ndarray, k: int):
    """k rounds of row-wise argmax; overwrites `scores`."""
    all_rows = np.arange(scores.shape[0])
    rows, cols, vals, rank = [], [], [], []
    for j in range(k):
        best = scores.argmax(axis=1)
        rows.append(all_rows)
        cols.append(best)
        vals.append(scores[all_rows, best])
        rank.append(np.full(len(all_rows), j + 1))
        scores[all_rows, best] = -np.inf
    return np.concatenate(rows), np.concatenate(cols), np.concatenate(vals), np.concatenate(rank)


def _top_by_partition(scores: np.ndarray, k: int):
    """``argpartition`` picks candidates in linear time; a row whose cut-off score is
    shared by a column outside the candidates (a tie at the cut) is redone over all its
    columns."""
    n_rows, n_cols = scores.shape
    idx = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < n_cols else np.broadcast_to(np.arange(n_cols), scores.shape)
    vals = np.take_along_axis(scores, idx, axis=1)
    kth = -np.sort(-vals, axis=1)[:, k - 1]
    tied = (scores >= kth[:, None]).sum(axis=1) > (vals >= kth[:, None]).sum(axis=1)
    rows = np.repeat(np.arange(n_rows), idx.shape[1])
    fast = ~tied[rows]
    r, c, v = rows[fast], idx.reshape(-1)[fast], vals.reshape(-1)[fast]
    if tied.any():
        tied_rows = np.nonzero(tied)[0]
        sub_r, sub_c = np.nonzero(scores[tied_rows] >= kth[tied_rows][:, None])
        r = np.concatenate([r, tied_rows[sub_r]])
        c = np.concatenate([c, sub_c])
        v = np.concatenate([v, scores[tied_rows[sub_r], sub_c]])
    order = np.lexsort((c, -v, r))
    r, c, v = r[order], c[order], v[order]
    rank = np.arange(len(r)) - np.searchsorted(r, r, side="left") + 1
    keep = rank <= k
    return r[keep], c[keep], v[keep], rank[keep]


def _merge_best(scores: np.ndarray, columns: np.ndarray, values: np.ndarray, items: np.ndarray):
    """The best of the lists `values`, `items` and of new `scores`, whose columns are the items `columns`."""
    k = values.shape[1]
    new_values, new_items = np.full(values.shape, -np.inf), np.full(items.shape, np.iinfo(np.int64).max)
    rows, cols, vals, rank = _chunk_top(scores, k)
    new_values[rows, rank - 1], new_items[rows, rank - 1] = vals, columns[cols]
    values, items = np.hstack([values, new_values]), np.hstack([items, new_items])
    order = np.lexsort((items, -values), axis=1)[:, :k]
    return np.take_along_axis(values, order, axis=1), np.take_along_axis(items, order, axis=1)


def _block_top_k(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
    """Best `_k` items per user of one user block against one item block, without the user's `_rated` items.

    Items are scored in the order of the highest score they can have with any user of the block, and a user is done
    when no later item can reach their list. Order is by score descending, then item index ascending: items are
    numbered by index, so among equal scores the smaller number is the smaller item index.
    """
    if users.empty or items.empty:
        return _empty()
    k = min(int(users["_k"].iloc[0]), len(items))
    items = items.sort_values("item_idx", kind="stable")
    item_ids, user_ids = (df[c].to_numpy(dtype=np.int64) for df, c in ((items, "item_idx"), (users, "user_idx")))
    y = np.stack(items["features"].to_numpy()).astype(np.float64)
    x = np.stack(users["features"].to_numpy()).astype(np.float64)
    scale = items["_scale"].to_numpy(dtype=np.float64)
    scaled = not np.isnan(scale).all()

    weighted = y * scale[:, None] if scaled else y
    axis = mean_axis(weighted)
    length, angle = polar(x, axis)
    bound = highest_scores(*polar(weighted, axis), angle.min(), angle.max())
    order = np.argsort(-bound, kind="stable")

    # Rated items as (user row, item number), in the order in which items are scored.
    p_row, p_item = flat_lists(users["_rated"])
    at = np.minimum(np.searchsorted(item_ids, p_item), len(item_ids) - 1)
    p_row, p_item = p_row[item_ids[at] == p_item], at[item_ids[at] == p_item]
    turn = np.empty(len(order), dtype=np.int64)
    turn[order] = np.arange(len(order))
    by_turn = np.argsort(turn[p_item], kind="stable")
    p_row, p_item = p_row[by_turn], p_item[by_turn]
    p_turn = turn[p_item]

    # Whether a user's list can change is seen in single precision, which takes a third of the time. Vectors are brought to
    # a length of at most 1 for that, so the error has one bound; scores themselves are always computed in double.
    longest = np.linalg.norm(weighted, axis=1).max() or 1.0
    unit = np.where(length > 0, length, 1.0)
    x_short, y_short = (x / unit[:, None]).astype(np.float32), (weighted / longest).astype(np.float32)
    error = (x.shape[1] + 4) * 2.0**-23

    values, best = np.full((len(x), k), -np.inf), np.full((len(x), k), np.iinfo(np.int64).max)
    open_users, start, size = np.arange(len(x)), 0, _FIRST_ITEMS
    while start < len(order) and len(open_users):
        chunk = np.sort(order[start : start + size])
        part, part_short = y[chunk].T, np.ascontiguousarray(y_short[chunk].T)
        p_from, p_to = np.searchsorted(p_turn, [start, start + size])
        by_row = p_from + np.argsort(p_row[p_from:p_to], kind="stable")
        known_row, known_item = p_row[by_row], np.searchsorted(chunk, p_item[by_row])
        step = max(1, _CELLS_PER_CHUNK // len(chunk))
        for lo in range(0, len(open_users), step):
            rows = open_users[lo : lo + step]
            if start:
                highest = (x_short[rows] @ part_short).max(axis=1)
                rows = rows[~(highest < values[rows, -1] / (unit[rows] * longest) - error)]
                if not len(rows):
                    continue
            scores = x[rows] @ part
            if scaled:
                scores *= scale[chunk]
            known = slice(*np.searchsorted(known_row, [rows[0], rows[-1] + 1]))
            place = np.searchsorted(rows, known_row[known])
            here = rows[place] == known_row[known]
            scores[place[here], known_item[known][here]] = -np.inf
            if start:
                better = scores.max(axis=1) >= values[rows, -1]
                rows, scores = rows[better], scores[better]
            if len(rows):
                values[rows], best[rows] = _merge_best(scores, chunk, values[rows], best[rows])
        start, size = start + size, min(2 * size, _MOST_ITEMS)
        if start < len(order):
            limit = length[open_users] * (bound[order[start]] + SLACK * abs(bound[order[start]]))
            open_users = open_users[values[open_users, -1] <= limit]
    row, rank = np.nonzero(values > -np.inf)
    return pd.DataFrame(
        {
            "user_idx": user_ids[row].astype(np.int32),
            "item_idx": item_ids[best[row, rank]].astype(np.int32),
            "score": values[row, rank],
            "rank": (rank + 1).astype(np.int32),
        }
    )


# Thread-count variables of the BLAS libraries NumPy may be built with.
_BLAS_THREADS = ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS")


def single_threaded_blas(spark) -> None:
    """Each task already owns a core, so the Python workers' BLAS must not start a thread per
    core on top (that oversubscribes the executor several times over). Settings the user
    made for the executors' environment are kept."""
    env = spark.sparkContext.environment
    for name in _BLAS_THREADS:
        env.setdefault(name, "1")


def user_block_count(n_users: int, n_items: int, rank: int, cores: int, user_block: int = 1 << 16) -> int:
    """Blocks into which users are hashed: about two a core, but none under `_MIN_USER_BLOCK` users, and
    beyond what `user_block` asks for only as long as the items' copies stay below `_COPIED_BYTES`."""
    affordable = _COPIED_BYTES // (n_items * (4 * rank + 24))
    return max(math.ceil(n_users / user_block), min(2 * cores, math.ceil(n_users / _MIN_USER_BLOCK), affordable), 1)


def with_rated(users: DataFrame, rated: DataFrame | None) -> DataFrame:
    """`users` with ``_rated``, the items that each has rated; an empty list where there are none. It is never NULL: Arrow
    writes a run of NULL lists in time that grows with the square of its length."""
    none = F.array().cast("array<int>")
    if rated is None:
        return users.withColumn("_rated", none)
    lists = rated.select(F.col("user_idx").cast("int").alias("user_idx"), F.col("item_idx").cast("int").alias("_rated"))
    lists = lists.groupBy("user_idx").agg(F.collect_set("_rated").alias("_rated"))
    return users.join(lists, "user_idx", "left").withColumn("_rated", F.coalesce("_rated", none))


def top_k_items(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int,
    rated: DataFrame | None = None,
    user_block: int = 1 << 16,
    item_block: int = 1 << 18,
    scale: str | None = None,
    narrow_from: int = 1 << 32,
) -> DataFrame:
    """``user_idx, item_idx, score, rank`` with the k best items per user.

    Item vectors are copied to the user blocks, so these are large (memory stays
    bounded because scores are computed a chunk of users at a time); see `user_block_count`. From `narrow_from`
    pairs of a user and an item on, users are grouped, and each group gets only the items that can be among
    its users' best.

    `user_factors` has user_idx, features; `item_factors` has item_idx, features. With
    `rated` (user_idx, item_idx pairs) those pairs are never recommended. Ranks run 1..m
    per user; m < k only when fewer eligible items exist. `scale` names a column of
    `item_factors` by which an item's scores are multiplied.
    """
    n_users = user_factors.count()
    n_items = item_factors.count()
    spark = user_factors.sparkSession
    single_threaded_blas(spark)
    if n_users == 0 or n_items == 0:
        return spark.createDataFrame([], "user_idx int, item_idx int, score double, rank int")
    rank = len(item_factors.select("features").first()[0])
    narrow = n_users * n_items >= narrow_from and k <= TRIAL_ITEMS // 4 and n_items >= TRIAL_ITEMS
    sampled = user_factors
    if narrow:
        # Python measures every vector, which takes long in the few tasks that read a compact table.
        user_factors = user_factors.repartition(math.ceil(n_users / user_block), "user_idx")
        item_factors = item_factors.repartition(math.ceil(n_items / user_block), "item_idx")
    # The alias makes a new column: both tables may come from the same one, whose columns Spark could not tell apart.
    users = user_factors.select(F.col("user_idx").cast("int").alias("user_idx"), F.col("features").alias("features"))
    users = with_rated(users, rated)
    factor = (F.col(scale) if scale else F.lit(None)).cast("double")
    items = item_factors.select(F.col("item_idx").cast("int").alias("item_idx"), "features", factor.alias("_scale"))

    groups = None
    if narrow:
        weighted = items.withColumn("features", F.transform("features", lambda v: v * F.col("_scale"))) if scale else items
        groups = group_users(sampled, weighted, n_users, n_items, k)
    if groups is None:
        users, items = users.withColumn("_group", F.lit(0)), items.withColumn("_group", F.lit(0))
        user_blocks = [user_block_count(n_users, n_items, rank, spark.sparkContext.defaultParallelism, user_block)]
        needed = [n_items]
    else:
        vectors = lambda features: np.stack(features.to_numpy()).astype(np.float64)

        @F.pandas_udf("int")
        def group_of(features: pd.Series, rated: pd.Series) -> pd.Series:
            return pd.Series(groups.of_users(vectors(features), rated))

        @F.pandas_udf("array<int>")
        def needing(features: pd.Series) -> pd.Series:
            return groups.needing(vectors(features))

        users = users.withColumn("_group", group_of("features", "_rated"))
        by = F.transform("features", lambda v: v * F.col("_scale")) if scale else F.col("features")
        items = items.withColumn("_group", F.explode(needing(by)))
        needed = (groups.needed * n_items).tolist()
        # Every user block gets a copy of the group's items, so where these are many, blocks of users are larger.
        sizes = [max(user_block, min(n, item_block)) for n in needed]
        user_blocks = [max(1, math.ceil(share * n_users / size)) for share, size in zip(groups.shares, sizes)]

    item_blocks = [max(1, math.ceil(n / item_block)) for n in needed]
    first_task = [0, *np.cumsum(np.multiply(user_blocks, item_blocks)).tolist()]
    of_group = lambda numbers: F.array(*[F.lit(int(n)) for n in numbers])[F.col("_group")]
    every = lambda numbers: F.explode(F.sequence(F.lit(0), of_group(numbers) - 1))
    block = lambda c, numbers: F.pmod(F.xxhash64(c), of_group(numbers))

    # One task per pair of a user block and an item block of a group. The count is fixed because the work is
    # compute bound; adaptive execution must not merge blocks into fewer tasks by byte size.
    def keyed(df: DataFrame) -> DataFrame:
        key = (of_group(first_task) + F.col("_ub") * of_group(item_blocks) + F.col("_ib")).cast("int")
        return df.withColumn("_key", key).drop("_ub", "_ib", "_group").repartitionById(first_task[-1], F.col("_key"))

    left = users.withColumn("_k", F.lit(k)).withColumn("_ub", block("user_idx", user_blocks)).withColumn("_ib", every(item_blocks))
    right = items.withColumn("_ib", block("item_idx", item_blocks)).withColumn("_ub", every(user_blocks))
    winners = keyed(left).groupBy("_key").cogroup(keyed(right).groupBy("_key")).applyInPandas(_block_top_k, _BLOCK_SCHEMA)
    if max(item_blocks) > 1:
        order = Window.partitionBy("user_idx").orderBy(F.col("score").desc(), F.col("item_idx").asc())
        winners = winners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return winners


def nest(flat: DataFrame) -> DataFrame:
    """``user_idx, recommendations ARRAY<STRUCT<item_idx INT, rating FLOAT>>`` best first.

    Collects at most k small structs per user.
    """
    entries = F.struct(F.col("rank"), F.col("item_idx"), F.col("score").cast("float").alias("rating"))
    return flat.groupBy("user_idx").agg(
        F.transform(
            F.array_sort(F.collect_list(entries)),
            lambda e: F.struct(e["item_idx"].alias("item_idx"), e["rating"].alias("rating")),
        ).alias("recommendations")
    )


def flatten(nested: DataFrame) -> DataFrame:
    """One row per list element: ``user_idx, item_idx, score``; empty lists give no row."""
    return nested.select("user_idx", F.inline("recommendations")).select(
        "user_idx", "item_idx", F.col("rating").cast("double").alias("score")
    )


def positive_scores(recs: DataFrame, above: float = 0.0) -> DataFrame:
    """Recommendations scoring strictly above `above` (applied after the top-k cut)."""
    return recs.where(F.col("score") > above)


def exclude_rated(recs: DataFrame, rated: DataFrame) -> DataFrame:
    """Drop recommendations whose (user_idx, item_idx) the user has rated."""
    return recs.join(rated.select("user_idx", "item_idx"), ["user_idx", "item_idx"], "left_anti")


def rank_per_user(recs: DataFrame, n: int = 3) -> DataFrame:
    """Number each user's rows by score descending (ties: smaller item) and keep rank <= n."""
    order = Window.partitionBy("user_idx").orderBy(F.col("score").desc(), F.col("item_idx").asc())
    return recs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def rated_pairs(encoded: DataFrame) -> DataFrame:
    """Distinct (user_idx, item_idx) pairs with both indexes present."""
    return (
        encoded.select("user_idx", "item_idx")
        .where(F.col("user_idx").isNotNull() & F.col("item_idx").isNotNull())
        .distinct()
    )


def recommend_unrated(
    user_factors: DataFrame, item_factors: DataFrame, rated: DataFrame, k: int = 3, **blocks: int
) -> DataFrame:
    """Top-k items each user has not rated, exact, ranked 1..k (fewer only when fewer
    unrated items exist). Rated pairs are masked inside the scorer."""
    return top_k_items(user_factors, item_factors, k, rated=rated_pairs(rated), **blocks)


def coverage(flat: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Share of the modelled items that appear in at least one user's list."""
    n_items_model = item_factors.count()
    return flat.agg(
        F.count_distinct("user_idx").alias("n_users"), F.count_distinct("item_idx").alias("n_items_recommended")
    ).select(
        "n_users",
        "n_items_recommended",
        F.lit(n_items_model).cast("long").alias("n_items_model"),
        (F.col("n_items_recommended") / F.lit(n_items_model)).alias("coverage"),
    )
