"""Document fingerprints from spot signatures: what content words follow common words.

Common words such as articles and prepositions occur all over natural text but rarely in page
furniture. Each run of them is an anchor, as is the start of the text, and the chain of content words
that follows it is one signature. A long stretch without anchors, such as a list or a table, gives further
chains, one for every few words. Their own hashes choose them, so words added before them do not
matter. A document's fingerprint is the set of its chains, each as a 32-bit hash, so it does not
depend on layout, case or punctuation, and an edit changes only the chains it touches.

Two fingerprints are compared by the Jaccard similarity of the sets. Sets whose sizes differ too much
cannot be similar, so `similar_to` only compares documents of neighbouring size classes that share
one of the few chains which any similar pair must share.

Everything is a Spark SQL expression. A null text counts as an empty one; a text without two content
words in a row is represented by its words, and one without words by the empty set, which equals only itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish, in natural order.
COMMON_WORDS = (
    "the a an of and to in is it that for on was be with as at by from or are this his he she not but have had "
    "der die das und den dem des ein eine ist zu mit von auf für nicht sich auch im es als "
    "le la les un une et est du dans qui que pour sur pas au avec ce il elle ne se plus "
    "el los las y o en por con para su al lo como más del si no de"
).split()

#: Content words of a chain; shorter chains are too common to tell texts apart.
CHAIN = 3
SHORTEST_CHAIN = 2



def _any_of(words: list[str]) -> str:
    """An expression for `words`, branching on the first letter so that most words fail at once."""
    initials = dict.fromkeys(w[0] for w in words)
    branch = lambda i: f"{i}(?:" + "|".join(dict.fromkeys(w[1:] for w in words if w[0] == i)) + ")(?= )"
    return "(?:" + "|".join(map(branch, initials)) + ")"


_ANCHOR = " " + _any_of(COMMON_WORDS)

#: ASCII characters other than letters and digits; all others belong to words.
_MARKS = r"[\x00-/:-@\[-`{-\x7F]+"


def fingerprint(text: Column) -> Column:
    """The sorted distinct chain hashes of a text, as an array of ints."""
    # Words stand between single spaces, so that one expression finds whole common words.
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _MARKS, " "), F.lit(" "))
    spaces = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))

    def first_chains(parts: Column) -> Column:
        chains = F.transform(parts, lambda part: F.substring_index(part, " ", CHAIN))
        return F.transform(F.filter(chains, lambda chain: spaces(chain) >= SHORTEST_CHAIN - 1), lambda chain: F.hash(chain))

    def further_chains(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - CHAIN)
        hashes = F.transform(starts, lambda i: F.hash(*[F.get(words, i + k) for k in range(CHAIN)]))
        return F.filter(hashes, lambda h: F.pmod(h, F.lit(CHAIN)) == 0)

    def all_chains(parts: Column) -> Column:
        long = F.transform(F.filter(parts, lambda part: spaces(part) >= CHAIN), lambda part: F.split(part, " "))
        return F.concat(first_chains(parts), F.flatten(F.transform(long, further_chains)))

    parts = F.transform(F.split(plain, _ANCHOR), lambda part: F.btrim(part))
    chains = F.transform(F.array(parts), all_chains)[0]
    words = F.transform(F.filter(F.split(plain, " "), lambda word: word != ""), lambda word: F.hash(word))
    found = F.transform(F.array(chains), lambda found: F.when(F.size(found) > 0, found).otherwise(words))[0]
    return F.array_sort(F.array_distinct(found))


def as_text(signatures: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each chain."""
    return F.array_join(F.transform(signatures, lambda h: F.substring(F.hex(h.cast("long") + (1 << 32)), 2, 8)), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, 1.0).otherwise(shared / total)


def similar_to(queries: DataFrame, docs: DataFrame, least: float = 0.6) -> DataFrame:
    """``query_id, doc_id, likeness`` of the documents at least `least` like each query document.

    Both inputs have ``doc_id`` and ``signatures``. Fingerprints are partitioned by set length, in
    classes so wide that a similar pair lies in the same or the next one. Within a class pair, both
    sets of a similar pair must share one of the first ``(1 - least) * size + 1`` hashes, so only those
    are joined; the exact similarity decides. Null ids never match."""
    step = -math.log(least)

    def keys(side: DataFrame, name: str, reach: tuple[int, ...]) -> DataFrame:
        size = F.size("signatures")
        prefix = F.slice("signatures", 1, size - F.ceil(size * least - 1e-9).cast("int") + 1)
        classes = F.array(*[F.floor(F.log(size) / step + 1e-9).cast("int") + r for r in reach])
        wide = side.where(size > 0).select(F.col("doc_id").alias(name), F.col("signatures").alias(f"{name}_set"), F.explode(prefix).alias("chain"), classes.alias("classes"))
        return wide.withColumn("size_class", F.explode("classes")).drop("classes")

    met = keys(queries, "query_id", (-1, 0, 1)).join(keys(docs, "doc_id", (0,)), ["size_class", "chain"]).where(F.col("query_id") != F.col("doc_id"))
    scored = met.withColumn("likeness", likeness(F.col("query_id_set"), F.col("doc_id_set"))).where(F.col("likeness") >= least)
    return scored.select("query_id", "doc_id", "likeness").distinct()
