"""CSV round trips keep every character; components match a union-find over the edges."""

from __future__ import annotations

import os
import random
import tempfile

from ratewise.operators.graph import user_components
from ratewise.plans import inputs
from ratewise.sources.csv import export_single_csv, read_csv_header, read_headerless, through_single_csv, write_csv
from tests.compare import union_find_components

# Awkward made-up values: delimiters, quotes, tabs, line breaks, padding, leading zeros.
AWKWARD = [
    ("A1", "0012345678", "5"),
    (" A2 ", "B0,comma", ' "quoted" '),
    ("A3\t", "line\nbreak", "4.5"),
    ("Ä4 ü", "trailing tab\t", "\\backslash"),
    ("A5", "  ", "five"),
    ("carriage\rreturn", "both\r\nends", "5\r"),
    (None, "B0X", None),
]


def test_headerless_round_trip_keeps_strings(spark):
    path = tempfile.mkdtemp(prefix="ratewise-csv-") + "/raw"
    df = spark.createDataFrame(AWKWARD, "user_id string, asin string, rating string")
    write_csv(df, path)
    write_csv(df, path)  # replacing, not appending
    back = read_headerless(spark, path, ["user_id", "asin", "rating"]).collect()
    assert sorted(map(tuple, back), key=str) == sorted(AWKWARD, key=str)


def test_large_files_are_split_unless_values_have_line_breaks(spark):
    path = tempfile.mkdtemp(prefix="ratewise-csv-") + "/raw"
    rows = spark.range(60_000).selectExpr("concat('A', id) as user_id", "concat('B', id) as asin", "'5' as rating")
    write_csv(rows.coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        names = ["user_id", "asin", "rating"]
        whole, split = (read_headerless(spark, path, names, multi_line=m) for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.exceptAll(rows).count() == 0 and split.count() == 60_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_single_file_export_with_header(spark):
    path = tempfile.mkdtemp(prefix="ratewise-csv-") + "/export"
    rows = [(1, 2, 0.5, "Name, with comma"), (3, 4, 1.25, 'He said "hi"\t'), (5, 6, 2.0, None)]
    df = spark.createDataFrame(rows, "item_idx int, user_idx int, rating double, product_name string").repartition(4)
    export_single_csv(df, path)
    data_files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(data_files) == 1
    with open(os.path.join(path, data_files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "item_idx,user_idx,rating,product_name"
    back = read_csv_header(spark, path, "item_idx int, user_idx int, rating double, product_name string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_single_file_is_read_back_by_many_tasks_unless_names_have_line_breaks(spark):
    path = tempfile.mkdtemp(prefix="ratewise-csv-") + "/export"
    rows = spark.range(60_000).selectExpr("cast(id % 7 as int) as item_idx", "cast(id as int) as user_idx", "concat('a, \"b\" ', id % 7) as name")
    broken = spark.createDataFrame([(1, -1, "line\nbreak"), (2, -2, "carriage\rreturn"), (3, -3, None)], rows.schema)
    schema = "item_idx int, user_idx int, name string"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        for df, n, many in ((rows, 60_000, True), (rows.unionByName(broken), 60_003, False), (rows.limit(0), 0, False)):
            back = through_single_csv(df, path, schema, "item_idx")
            assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
            assert (back.rdd.getNumPartitions() > 1) == many
            assert back.count() == n and back.exceptAll(df).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_components_match_union_find(spark, tables_small):
    rows = inputs.usable(spark, tables_small)
    edges = [(r.user_idx, r.item_idx) for r in rows.select("user_idx", "item_idx").collect()]
    got = {r.user_idx: r.component for r in user_components(rows).collect()}
    assert got == union_find_components(edges)


def test_components_on_a_long_chain(spark):
    # u0 - i0 - u1 - i1 - ... : one component labelled 0, needing pointer jumping to be fast.
    n = 300
    edges = [(u, u) for u in range(n)] + [(u + 1, u) for u in range(n - 1)] + [(1000, 5000)]
    df = spark.createDataFrame(edges, "user_idx int, item_idx int")
    got = {r.user_idx: r.component for r in user_components(df).collect()}
    assert got == union_find_components(edges)


def test_long_chain_in_random_order_is_one_component(spark):
    users = list(range(1000))
    random.Random(4).shuffle(users)
    edges = [(u, i + k) for i, u in enumerate(users) for k in (0, 1)]  # each user shares an item with the next
    found = user_components(spark.createDataFrame(edges, "user_idx int, item_idx int")).collect()
    assert {r.user_idx: r.component for r in found} == dict.fromkeys(users, 0)
