"""Exact search for the vectors with the highest inner products, by elimination with a table of pivots.

A few vectors serve as pivots. Once the distances of all vectors to them are known, the triangle inequality bounds the
distance of a query to a candidate from below: it is at least the largest difference between their distances to a
pivot. With the lengths of both that bounds their inner product from above. Candidates are evaluated in the order of
their bounds, and a query is done when the next bound lies below the k-th best score so far. The pivots themselves
give every query a k-th best score to begin with.

Queries and candidates meet in blocks, one task for each pair of blocks, and every task returns k results for a query
at most. Rows are dealt to blocks by their position in the input, so equal vectors and equal ids do not pile up.

Vectors hold whole numbers; shorter ones count as filled up with zeros, and components are cut to
``MOST``, so that scores fit 64-bit integers. Rows without id or vector, or with a null component, take no
part. A candidate with the query's id is never its result; other repeated rows take places of their own,
and a repeated query gets its results again. Equal scores go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 64

#: Rows among which the pivots are chosen, far apart from each other.
PIVOT_SAMPLE = 1_000

MOST = 1 << 26

#: Rows of a block, at most, and the fewest candidates worth a task of their own.
QUERY_BLOCK, CANDIDATE_BLOCK, LEAST_BLOCK = 1 << 14, 1 << 16, 1 << 11

#: Pairs bounded at once, and candidates of a query evaluated before its bound is looked at again.
PAIRS_AT_ONCE, WAVE = 1 << 19, 128


def _matrix(vectors: pd.Series | list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return np.clip(out, -MOST, MOST, out=out)


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Rows of `sample` that lie far apart: each next one is the farthest from those chosen."""
    chosen, nearest = [], np.full(len(sample), np.inf)
    while len(chosen) < count and len(sample) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _upper_bounds(queries: np.ndarray, to_pivots: np.ndarray, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each query and candidate, a number that their inner product does not exceed."""
    apart = np.zeros((len(queries), len(rows)))
    for mine, theirs in zip(to_pivots.T, table.T, strict=True):
        np.maximum(apart, np.abs(mine[:, None] - theirs), out=apart)
    lengths = (queries**2).sum(1)[:, None] + (rows**2).sum(1)
    return (lengths - apart**2) / 2 + 1e-6 * lengths + 1  # the margin covers rounding


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, floor: np.ndarray, pivots: np.ndarray, k: int):
    """(query position, candidate position, score) of all candidates that may be among a query's best k.
    `floor` is a score that its k-th best result reaches in any case."""
    table, found = _distances(rows, pivots), []
    exact = np.float64 if np.abs(rows).max() * np.abs(queries).max() * rows.shape[1] < 2**53 else np.int64
    left, right = queries.astype(exact), rows.astype(exact)
    step = max(1, PAIRS_AT_ONCE // len(rows))
    for first in range(0, len(queries), step):
        part = np.arange(first, min(first + step, len(queries)))
        bounds = _upper_bounds(queries[part], _distances(queries[part], pivots), rows, table)
        order = np.argsort(-bounds, axis=1)
        for at in range(0, len(rows), WAVE):
            part = part[bounds[part - first, order[part - first, at]] >= floor[part]]
            if not len(part):
                break
            taken = order[part - first, at : at + WAVE]
            scores = np.einsum("qd,qcd->qc", left[part], right[taken])
            own = ids[taken] == query_ids[part][:, None]
            if taken.shape[1] > k:  # one place more, as the query itself may be among them
                reached = -np.partition(-np.where(own, -np.inf, scores), k - 1, axis=1)[:, k - 1]
                floor[part] = np.maximum(floor[part], reached)
            q, c = np.nonzero(~own & (scores >= floor[part][:, None]))
            found.append((part[q], taken[q, c], scores[q, c].astype(np.int64)))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 3


def _blocks(n: int, most: int) -> int:
    return max(1, math.ceil(n / most))


def nearest(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best rows of `vectors` for each one that `is_query` marks."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"query long, query_id {kind}, vec_id {kind}, score long"
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    sample = rows.orderBy(F.xxhash64("id", "vector")).limit(PIVOT_SAMPLE).collect()
    pivots = choose_pivots(_matrix([r["vector"] for r in sample], width))
    pivot_ids = np.array([r["id"] for r in sample])
    known = _matrix([r["vector"] for r in sample], width)

    # Small tables are dealt to fewer candidates a task, as far as the session has tasks to run.
    spread = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _blocks(size["n"], LEAST_BLOCK))
    across, down = _blocks(size["queries"], QUERY_BLOCK), max(_blocks(size["n"], CANDIDATE_BLOCK), spread)

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})
        queries, candidates = _matrix(asked["vector"], width), _matrix(block["vector"], width)
        query_ids, ids = asked["id"].to_numpy(), block["id"].to_numpy()
        floor = np.full(len(queries), -np.inf)
        if len(known) > k:
            first = np.where(pivot_ids == query_ids[:, None], -np.inf, queries @ known.T)
            floor = -np.partition(-first, k - 1, axis=1)[:, k - 1]
            floor -= np.abs(floor) * 1e-9  # the scores of very large vectors are rounded here
        q, c, score = search_block(queries, query_ids, candidates, ids, floor, pivots, k)
        made = pd.DataFrame({"query": asked["row"].to_numpy()[q], "query_id": query_ids[q], "vec_id": ids[c], "score": score})
        return made.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query").head(k)

    placed = rows.withColumn("row", F.monotonically_increasing_id())
    mine = lambda count: F.pmod(F.xxhash64("row"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = placed.where("query").select("row", "id", "vector", mine(across).alias("q"), every(down).alias("c"))
    block = placed.select("id", "vector", mine(down).alias("c"), every(across).alias("q"))
    keyed = lambda side: side.withColumn("task", (F.col("q") * down + F.col("c")).cast("int")).drop("q", "c").repartitionById(across * down, "task")
    found = keyed(asked).groupBy("task").cogroup(keyed(block).groupBy("task")).applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
