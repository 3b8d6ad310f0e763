"""Token counts and the score under smoothed token frequencies, against a plain count."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from ratewise.llm import language_model

# Made-up texts: other white space than a space, letters beyond ASCII, a null, an empty text and repeated rows.
TRAINING = ["The cat\tsat on the mat", "the\nCAT ran", "É é  the", None, "", "the cat ran", "the cat ran"]
SCORED = [*TRAINING, "an unseen CAT", " \x0b ", "the cat", "mat " * 3000]


def tokens(text: str | None) -> list[str | None]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_equals_plain_count(spark):
    model = language_model.train(spark.createDataFrame([(t,) for t in TRAINING], "text string"))
    seen = Counter(t for text in TRAINING for t in tokens(text))
    assert (model.tokens, model.types) == (seen.total(), len(seen))
    docs = spark.createDataFrame(list(enumerate(SCORED)), "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    assert len(rows) == len(SCORED)
    for i, text in enumerate(SCORED):
        found = tokens(text)
        base = sum(math.log10((seen[t] + 1) / (seen.total() + len(seen) + 1)) for t in found)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(found), sum(t in seen for t in found))
        assert rows[i].base_score == pytest.approx(base, rel=1e-9) and rows[i].score < 0
