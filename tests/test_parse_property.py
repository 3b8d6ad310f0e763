"""Rating parsing agrees with a plain Python statement of the rule on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.functions import parse_rating

ASCII_SPACE = " \t\n\r\x0b\x0c"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected(text):
    if text is None:
        return None
    core = text.strip(ASCII_SPACE)
    if not NUMBER.fullmatch(core):
        return None
    value = float(core)
    return value if math.isfinite(value) else None


texts = st.one_of(
    st.none(),
    st.text(alphabet=" \t\n+-.eE0123456789xN５", max_size=8),
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,3}(\.[0-9]{0,2})?([eE][+-]?[0-9]{1,3})?[ \t]{0,2}\Z"),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=200, max_size=400))
def test_parse_rating_matches_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(parse_rating("t")).collect()]
    assert got == [expected(t) for t in batch]
