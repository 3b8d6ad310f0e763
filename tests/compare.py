"""Test helpers: multiset comparison of Spark and DuckDB results, and a union-find oracle."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

TABLES = [
    "ratings_raw",
    "rating_updates",
    "star_ratings",
    "product_catalog",
    "asin_index_map",
    "user_index_map",
    "user_factors",
    "item_factors",
    "user_factors_next",
    "item_factors_next",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows) -> None:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    raise AssertionError(
        f"{sum(a.values())} Spark rows vs {sum(b.values())} DuckDB rows;"
        f" only in Spark: {only_spark}; only in DuckDB: {only_duck}"
    )


def union_find_components(edges):
    """Smallest user of each user's connected component in a bipartite (user, item) graph."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, i in edges:
        a, b = find(("u", u)), find(("i", i))
        if a != b:
            parent[a] = b
    groups = {}
    for u, _ in edges:
        groups.setdefault(find(("u", u)), set()).add(u)
    return {u: min(g) for g in groups.values() for u in g}
