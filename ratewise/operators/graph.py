"""Connected components of graphs that do not fit one machine.

Links are repeatedly replaced by shorter ones with the same components: every node links its larger
neighbours to its smallest one, then its smaller neighbours and itself likewise. Chains halve with each
round and every component ends as a star around its smallest node, whatever the order of its numbers.
Each round is two grouped minimums (combined inside each task, so a hub is no single task's work) joined
back to the links, and a checkpoint that cuts the lineage, so the job survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.sources.storage import checkpoint_root


def _star(links: DataFrame) -> DataFrame:
    """For links (node, other): every `other` and the node itself linked to the smallest of them all."""
    least = links.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    near = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return near.unionAll(least.select("node", F.col("least").alias("other")))


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one link at most, to a smaller node that has none itself."""
    ends = links.select("node", F.lit(1).alias("links"), F.lit(0).alias("centre")).unionAll(
        links.select(F.col("other").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("centre"))
    )
    seen = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("centre").alias("centre"))
    return seen.where(F.col("links") + F.col("centre") > 1).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of `links`, whose two columns name linked nodes; the component
    is its smallest node. Links with a null end are ignored; a node may be linked to itself."""
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    nodes = links.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    stars = nodes.where(F.col("node") > F.col("other")).distinct().checkpoint()
    while not _only_stars(stars):
        both = stars.unionAll(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # Only larger neighbours move in the first half; what is left in place keeps the graph connected.
        large = _star(both).where(F.col("node") > F.col("other")).distinct().checkpoint()
        stars = _star(large).where(F.col("node") > F.col("other")).distinct().checkpoint()
    everyone = nodes.select("node").unionAll(nodes.select("other")).distinct()
    return everyone.join(stars, "node", "left").select("node", F.coalesce("other", "node").alias("component"))


def user_components(edges: DataFrame) -> DataFrame:
    """``user_idx, component`` for every user of `edges` (user_idx, item_idx): users who rated a common
    item are linked, each to the item's smallest user."""
    checkpoint_root(edges.sparkSession)
    usable = edges.select("user_idx", "item_idx").where(F.col("user_idx").isNotNull() & F.col("item_idx").isNotNull())
    rated = usable.distinct().checkpoint()
    hubs = rated.groupBy("item_idx").agg(F.min("user_idx").alias("hub"))
    found = connected_components(rated.join(hubs, "item_idx").select("user_idx", "hub").distinct())
    return found.select(F.col("node").alias("user_idx"), F.col("component").cast("int").alias("component"))
