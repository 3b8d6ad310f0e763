"""Laws of the jobs whose values depend on training or randomness."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from ratewise.operators.encode import encode_ids
from ratewise.plans import inputs, preparation
from ratewise.sources.tables import read_table


def test_sample_is_an_eighty_percent_sub_multiset(spark, tables_odd):
    raw = inputs.raw(spark, tables_odd)
    n = raw.count()
    got = preparation.sample_ratings(spark, tables_odd)
    m = got.count()
    assert n >= 10_000 and abs(m - 0.8 * n) <= 0.01 * 0.8 * n
    assert got.exceptAll(raw).count() == 0


def test_random_split_labels_every_row_once(spark, tables_odd):
    rows = inputs.usable(spark, tables_odd)
    split = preparation.random_split(spark, tables_odd).persist()
    assert split.count() == rows.count()
    assert split.drop("split").exceptAll(rows).count() == 0
    share = split.where(F.col("split") == "train").count() / split.count()
    assert abs(share - 0.8) <= 0.01
