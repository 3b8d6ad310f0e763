"""Snapshot tables: readers see the newest committed version, never a partial one."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from ratewise.sources.storage import current_version, publish_snapshot, read_snapshot


def test_uncommitted_version_is_ignored(spark):
    table = tempfile.mkdtemp(prefix="ratewise-snapshot-")
    first = publish_snapshot(spark.createDataFrame([(1,), (2,)], "x int"), table)
    # An interrupted write: a newer version folder with data files but no commit marker.
    partial = os.path.join(table, "v-99999999999999999999-deadbeef")
    spark.createDataFrame([(7,)], "x int").write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert current_version(spark, table) == first
    assert sorted(r.x for r in read_snapshot(spark, table).collect()) == [1, 2]
    second = publish_snapshot(spark.createDataFrame([(3,)], "x int"), table)
    assert current_version(spark, table) == second
    assert [r.x for r in read_snapshot(spark, table).collect()] == [3]


def test_empty_table_reads_with_schema(spark):
    table = tempfile.mkdtemp(prefix="ratewise-snapshot-")
    assert read_snapshot(spark, table, schema="x int").count() == 0


def test_plain_read_never_mixes_versions(spark):
    table = tempfile.mkdtemp(prefix="ratewise-snapshot-")
    for x in (1, 2):
        publish_snapshot(spark.createDataFrame([(x,)], "x int"), table)
    with pytest.raises(AnalysisException):
        spark.read.parquet(table).collect()
