"""A Merkle manifest of a dataset: one root digest, and for every row the digests that lead to it.

A row's leaf digest covers its columns. The leaves of each group (such as a language), in key order, form
a tree in which every `FANOUT` neighbours make one parent; the roots of the groups form a tree of the same kind
above them. Whoever holds the root can check a single row with its proof, without reading any other row, and a
changed group shows in its own root.

Parents are made by a slot pivot: conditional aggregates spread the children of a parent into one column per
slot. The digest of all columns together is the parent's; the columns without a child's own are its siblings. Each
level is an eighth of the one below, and is written to the shared folder once. Going down again, a parent hands
its proof to its children, so proofs travel with parents and no text is ever moved.

Nulls have a digest of their own, which differs from that of an empty text. A null group comes before all others,
a null key before all other keys. Rows equal in key are ordered by leaf digest, so repeated rows take part
as often as they occur and the root does not depend on how rows are stored. An empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.ordering import with_global_position
from ratewise.sources.storage import job_dir

#: Children of a parent.
FANOUT = 8

#: Groups that may be sent to every task; a row of this table has three numbers and a group name.
BROADCAST_GROUPS = 10_000

_SLOTS = [f"slot{k}" for k in range(FANOUT)]


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts `parts`, one after the other; nulls are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf(*columns: Column) -> Column:
    """The digest of a row: every value as its length in UTF-8 bytes, a colon and the value, nulls as a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf_digest: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to. It equals the manifest's if the row is unchanged."""
    return F.aggregate(proof, leaf_digest, lambda h, level: digest(level["before"], h, level["after"]))


def siblings_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf's to those below the root."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def _above(size: int) -> int:
    return -(-size // FANOUT)


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per parent of ``tree, at, size, node``, with a column for each child; `size` counts the tree's
    nodes on a level. Trees with a single node left have no parents."""
    slot = F.col("at") % FANOUT
    spread = [F.max(F.when(slot == k, F.col("node"))).alias(name) for k, name in enumerate(_SLOTS)]
    up = (F.col("at") - slot) / FANOUT
    return (
        nodes.where("size > 1")
        .groupBy("tree", up.cast("long").alias("at"), F.ceil(F.col("size") / FANOUT).alias("size"))
        .agg(*spread)
    )


def _children(parents: DataFrame) -> DataFrame:
    """``tree, at, node, root, subroot, proof`` of every child of `parents`, which have their own proofs."""
    digests = [F.coalesce(F.col(s)["digest"], F.lit("")) for s in _SLOTS]

    def child(k: int) -> Column:
        siblings = F.struct(F.concat(F.lit(""), *digests[:k]).alias("before"), F.concat(F.lit(""), *digests[k + 1 :]).alias("after"))
        made = F.struct(
            (F.col("at") * FANOUT + k).alias("at"),
            F.col(_SLOTS[k]).alias("node"),
            F.concat(F.array(siblings), F.col("proof")).alias("proof"),
        )
        return F.when(F.col(_SLOTS[k]).isNotNull(), made)

    found = F.explode(F.array_compact(F.array(*map(child, range(FANOUT))))).alias("child")
    return parents.select("tree", "root", "subroot", found).select("tree", "child.*", "root", "subroot")


class _Tree:
    """The levels of all trees over `nodes` (``tree, at, size, node``), written below `folder`."""

    def __init__(self, nodes: DataFrame, largest: int, folder: str):
        self.spark, self.parents, self.tops = nodes.sparkSession, [], [nodes.where("size = 1")]
        while largest > 1:
            path = f"{folder}/{len(self.parents)}"
            _parents(nodes).write.parquet(path)
            self.parents.append(self.spark.read.parquet(path))
            made = F.struct(digest(*[F.col(s)["digest"] for s in _SLOTS]).alias("digest")).alias("node")
            nodes = self.parents[-1].select("tree", "at", "size", made)
            self.tops.append(nodes.where("size = 1"))
            largest = _above(largest)

    def roots(self) -> DataFrame:
        """``tree, level, digest``: the last node of each tree and the level at which it stands."""
        found = [t.select("tree", F.lit(level).alias("level"), F.col("node.digest").alias("digest")) for level, t in enumerate(self.tops)]
        out = found[0]
        for other in found[1:]:
            out = out.unionByName(other)
        return out

    def leaves(self, roots: DataFrame) -> DataFrame:
        """The lowest nodes with their proofs, given those of the roots (``tree, level, root, subroot, proof``)."""
        columns = ["tree", "at", "root", "subroot", "proof"]
        at_top = lambda level: roots.where(F.col("level") == level).withColumn("at", F.lit(0).cast("long")).select(*columns)
        down = at_top(len(self.parents))
        for level in reversed(range(len(self.parents))):
            made = _children(self.parents[level].drop("size").join(down, ["tree", "at"]))
            if level:
                down = made.select(*columns).unionByName(at_top(level))
        single = self.tops[0].drop("size").join(at_top(0), ["tree", "at"])
        return made.unionByName(single) if self.parents else single


def manifest(docs: DataFrame, leaf_digest: Column, group: str = "lang", key: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """`key`, ``leaf``, ``subroot`` (of the row's group), ``root``, ``proof`` and the columns `carry` of every row.

    `proof` holds the digests before and after the row's own branch on each level, from the leaf up; see
    `folded`. `leaf_digest` is what makes a row's digest, usually `leaf` of the columns to protect."""
    spark = docs.sparkSession
    folder = job_dir(spark, "merkle")
    node = F.struct(leaf_digest.alias("digest"), F.col(key).alias("key"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    rows = docs.select(F.col(group).alias("group"), node.alias("node"))
    order = [F.col("group").asc_nulls_first(), F.col("node.key").asc_nulls_first(), F.col("node.digest").asc()]
    placed = with_global_position(rows, order, "position")
    groups = placed.groupBy("group").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    groups = with_global_position(groups, [F.col("tree").asc()], "place").withColumnRenamed("group", "_group")
    sizes = groups.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max("size"), F.lit(0)).alias("largest")).first()
    named = F.broadcast(groups) if sizes["n"] <= BROADCAST_GROUPS else groups
    nodes = placed.join(named, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("at"), "size", "node"
    )
    lower = _Tree(nodes, sizes["largest"], f"{folder}/groups")
    subroots = lower.roots().join(groups.select("tree", "place"), "tree")
    above = F.struct(F.col("digest"), F.struct("tree", "level").alias("key")).alias("node")
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("place").alias("at"), F.lit(sizes["n"]).alias("size"), above)
    upper = _Tree(tops, sizes["n"], f"{folder}/root")
    root = upper.roots().select("tree", "level", F.col("digest").alias("root"), F.col("digest").alias("subroot"), _no_proof())
    found = upper.leaves(root).select("node.key.*", "root", F.col("node.digest").alias("subroot"), "proof")
    made = lower.leaves(found)
    return made.select(
        F.col("node.key").alias(key),
        F.col("node.digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
        *[F.col("node.carried")[c].alias(c) for c in carry],
    )


def _no_proof() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>").alias("proof")
