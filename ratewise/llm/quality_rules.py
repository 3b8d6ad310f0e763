"""Document quality by weak supervision: rules vote, a model learns how far to trust each.

Every rule looks at one measure of a text and votes good, bad or abstains. No labels are needed:
expectation-maximisation over the counts of vote patterns estimates how often each rule gives each
vote on good and on bad documents, and a document is kept when the posterior probability that it is
good is high enough. A single unreliable rule therefore cannot reject a document that the others
trust, as it would if all had to pass.

Everything runs as Spark SQL expressions. The driver sees only the vote patterns with their counts,
of which there are at most three to the power of the number of rules however large the corpus is.
A null text counts as an empty one. Rows are judged one by one, so repeats get equal verdicts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.corpus import SPACES, as_before, with_row
from ratewise.sources.storage import checkpoint_root

WINDOW = 8
SYMBOLS = "#*$%&|<>"
GOOD, ABSTAIN, BAD = 1, 0, -1
KEEP_FROM = 0.5

#: A document fails outright below this many words, or with a larger share of repeated words.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with `value` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more in `windows`, one hash per start.

    Windows are sorted by hash so that equal ones are neighbours; the positions of those are then
    sorted, and each adds the words up to the next one, a whole window at most."""

    def spread(ordered: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, j)["h"], F.lit(False))
        repeats = F.filter(ordered, lambda _, i: same(i, i - 1) | same(i, i + 1))
        return _let(
            F.sort_array(F.transform(repeats, lambda w: w["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0),
                lambda total, width: total + width,
            ),
        )

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(F.sort_array(placed), spread)).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with a struct `measures` of each text; words are what ASCII white space
    separates."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    # Each step is a projection of its own, so that Spark computes a shared value once.
    steps = docs.withColumn("_words", words).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = F.transform(
        F.slice("_hashes", 1, F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + k) for k in range(1, WINDOW)]),
    )
    steps = steps.withColumn("_windows", windows).withColumn("_marks", F.regexp_replace(text, f"[^{SYMBOLS}!?A-Z]+", ""))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": _count(F.col("_marks"), SYMBOLS),
        "n_dup_lines": _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": _covered(F.col("_windows")),
        "n_capitals": F.length(F.regexp_replace("_marks", "[^A-Z]+", "")),
        "n_shouts": _count(F.col("_marks"), "!?"),
        "n_distinct_words": F.size(F.array_distinct("_hashes")),
    }
    made = F.struct(*[v.cast("long").alias(k) for k, v in measures.items()])
    return steps.withColumn("measures", made).drop("_words", "_hashes", "_windows", "_marks")


def _vote(share: Column, good_to: float, bad_from: float) -> Column:
    return F.when(share >= bad_from, BAD).when(share <= good_to, GOOD).otherwise(ABSTAIN)


def votes() -> dict[str, Column]:
    """The vote of each rule, from the measures of a document."""
    n = F.greatest(F.col("measures.n_words"), F.lit(1))
    chars = F.greatest(F.col("measures.word_chars"), F.lit(1))
    return {
        "symbols": _vote(F.col("measures.n_symbols") / n, 0.02, 0.2),
        "symbol_density": _vote(F.col("measures.n_symbols") / chars, 0.004, 0.035),
        "capitals": _vote(F.col("measures.n_capitals") / chars, 0.08, 0.3),
        "shouting": _vote(F.col("measures.n_shouts") / n, 0.02, 0.2),
        "repeated_words": _vote(F.col("measures.n_repeat_words") / n, 0.05, 0.2),
        "variety": _vote(1 - F.col("measures.n_distinct_words") / n, 0.5, 0.8),
    }


#: What a rule is expected to do before any document is seen: the chance of each vote on a good and
#: on a bad document. It counts as much as this share of the corpus.
EXPECTED = {GOOD: (0.8, 0.3), ABSTAIN: (0.18, 0.4), BAD: (0.02, 0.3)}
BELIEF = 0.05


def learn(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """(log prior odds, for each rule the log odds that a vote adds) for a document being good.

    `patterns` are the distinct vote combinations with their counts. The first guess calls a
    document bad if any rule does; each round re-estimates every rule's votes on either kind from
    the current posteriors."""
    if not patterns:
        return 0.0, []
    n = sum(c for _, c in patterns)
    belief = BELIEF * n
    good = [0.1 if BAD in p else 0.95 for p, _ in patterns]
    for _ in range(rounds):
        n_good = sum(g * c for g, (_, c) in zip(good, patterns, strict=True))
        prior = math.log((n_good + 1) / (n - n_good + 1))
        weights = []
        for j in range(len(patterns[0][0])):
            weight = {}
            for vote, (if_good, if_bad) in EXPECTED.items():
                on_good = sum(g * c for g, (p, c) in zip(good, patterns, strict=True) if p[j] == vote)
                on_bad = sum(c for p, c in patterns if p[j] == vote) - on_good
                weight[vote] = math.log(
                    (on_good + belief * if_good) / (n_good + belief) * (n - n_good + belief) / (on_bad + belief * if_bad)
                )
            weights.append(weight)
        odds = [prior + sum(w[v] for w, v in zip(weights, p, strict=True)) for p, _ in patterns]
        good = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in odds]
    return prior, weights


def judge(measured: DataFrame) -> DataFrame:
    """Measured rows with ``quality`` (posterior probability of being good), ``base_failed`` (too
    short or too repetitive) and ``kept``. The votes are counted over all rows first."""
    rules = votes()
    counted = measured.groupBy(*[v.alias(k) for k, v in rules.items()]).count().collect()
    prior, weights = learn(sorted((tuple(r[k] for k in rules), r["count"]) for r in counted))
    odds = F.lit(prior)
    for vote, weight in zip(rules.values(), weights, strict=False):
        odds += F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
    n, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    return (
        measured.withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("base_failed", (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM))
    )


def verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``quality``, ``base_failed`` and ``kept`` of every document. The
    measures are kept in the shared checkpoint folder between counting votes and judging."""
    checkpoint_root(docs.sparkSession)
    measured = measure(docs.select("doc_id", "text")).drop("text").checkpoint()
    return judge(measured).select("doc_id", "measures.*", "quality", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that are kept, with their columns as they were."""
    # Spark does not move a filter below a row number, so the measures are taken once, not for each rule.
    measured = measure(with_row(docs)).withColumn("number", F.monotonically_increasing_id())
    return judge(measured).where("kept and number >= 0").select(*as_before(docs))
