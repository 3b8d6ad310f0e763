"""The dataset manifest against a plain recomputation of all digests. The texts are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ratewise.llm import merkle

SCHEMA = "doc_id long, text string, lang string, tree string, slot0 long, node int"
COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over `nodes`, and the siblings on the way to it for each."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k - k % 8
            siblings[i] += [n for j, n in enumerate(nodes[run : run + 8], run) if j != k]
            at[i] = k // 8
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def rows_of(spark, rows):
    return spark.createDataFrame([(*r, "clash", 7, 3) for r in rows], SCHEMA).repartition(3)


def test_manifest_equals_plain_recomputation(spark):
    rows = [(i, f"Text é {i}", "en") for i in range(150)] + [(i, None if i % 2 else "", None) for i in range(200, 209)]
    rows += [(300, "alone", "zz"), (301, "same", "de"), (301, "same", "de"), (None, "no key", "de"), (302, "x" * 200_000, "de")]
    docs = rows_of(spark, rows)
    found = merkle.manifest(docs, merkle.leaf(*map(F.col, COLUMNS)), carry=["slot0"]).withColumn(
        "siblings", merkle.siblings_digest(F.col("proof"))
    )
    expected, subroots, ways = [], [], []
    for lang in [None, "de", "en", "zz"]:
        group = sorted((r for r in docs.collect() if r.lang == lang), key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r)))
        subroot, siblings = climb([leaf(r) for r in group])
        subroots.append(subroot)
        ways.append((group, siblings))
    root, above = climb(subroots)
    for (group, siblings), subroot, upper in zip(ways, subroots, above, strict=True):
        expected += [(r.doc_id, leaf(r), subroot, root, digest(*s, *upper), 7) for r, s in zip(group, siblings, strict=True)]
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.siblings, r.slot0) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_only_a_changed_row_misses_the_root(spark):
    docs = rows_of(spark, [(i, f"Row {i}", "en") for i in range(20)])
    copy = F.when(F.col("doc_id") == 4, F.lit("row 4")).otherwise(F.col("text"))
    stored = docs.withColumn("copied", merkle.leaf(F.col("doc_id"), F.col("lang"), copy))
    rows = merkle.manifest(stored, merkle.leaf(F.col("doc_id"), F.col("lang"), F.col("text")), carry=["copied"])
    changed = rows.where(merkle.folded(F.col("copied"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in changed.collect()] == [4]


def test_single_row_and_empty_table(spark):
    (row,) = merkle.manifest(rows_of(spark, [(1, "x", "en")]), merkle.leaf(F.col("text"))).collect()
    assert row.leaf == row.subroot == row.root == digest("1:x") and row.proof == []
    empty = merkle.manifest(spark.createDataFrame([], SCHEMA), merkle.leaf(F.col("text")))
    assert empty.columns == ["doc_id", "leaf", "subroot", "root", "proof"] and empty.count() == 0
