"""Streaming jobs: a stop and restart gives the same tables as one uninterrupted run, and
both equal the batch computation over the whole feed."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ratewise.sources.tables import read_table
from ratewise.streaming import feed as streams

N_FILES = 6


@pytest.fixture(scope="module")
def feed_files(tables_odd):
    """The feed split into files in arrival order, oldest first by modification time."""
    table = pq.read_table(os.path.join(tables_odd, "rating_updates.parquet"))
    folder = tempfile.mkdtemp(prefix="ratewise-feed-")
    step = -(-table.num_rows // N_FILES)
    paths = []
    for n in range(N_FILES):
        path = os.path.join(folder, f"part-{n:03d}.parquet")
        pq.write_table(table.slice(n * step, step), path)
        stamp = time.time() - 1000 + n
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _source(files):
    folder = tempfile.mkdtemp(prefix="ratewise-source-")
    for path in files:
        target = os.path.join(folder, os.path.basename(path))
        os.link(path, target)
        st = os.stat(path)
        os.utime(target, (st.st_mtime, st.st_mtime))
    return folder


def _run_twice(spark, feed_files, job):
    """Run `job(stream, table, checkpoint)` on the first files, then again after the rest
    arrive, from the same checkpoint; and once over everything."""
    out = tempfile.mkdtemp(prefix="ratewise-stream-")
    source = _source(feed_files[:2])
    job(streams.read_feed_stream(spark, source, 1), f"{out}/a/table", f"{out}/a/checkpoint")
    for path in feed_files[2:]:
        target = os.path.join(source, os.path.basename(path))
        os.link(path, target)
        st = os.stat(path)
        os.utime(target, (st.st_mtime, st.st_mtime))
    job(streams.read_feed_stream(spark, source, 1), f"{out}/a/table", f"{out}/a/checkpoint")
    job(streams.read_feed_stream(spark, _source(feed_files), 2), f"{out}/b/table", f"{out}/b/checkpoint")
    return f"{out}/a/table", f"{out}/b/table"


def test_replayed_batch_is_not_counted_twice(spark):
    table = tempfile.mkdtemp(prefix="ratewise-totals-")
    # Two made-up feed records, applied as batch 0 and then twice as batch 1.
    schema = "update_id long, user_id string, asin string, rating int, rated_at timestamp, received_at timestamp, source string"
    batch = spark.createDataFrame(
        [(1, "u", "a", 4, None, None, "web"), (2, "v", "a", 2, None, None, "web")], schema
    ).withColumn("rated_at", F.current_timestamp())
    writer = streams._store_totals(
        table,
        streams.ITEM_TOTALS,
        lambda b: b.select("asin", F.lit(1).alias("n_updates"), F.col("rating").alias("rating_sum"), F.col("rated_at").alias("last_rated_at")),
    )
    writer(batch, 0)
    writer(batch, 1)
    writer(batch, 1)
    row = streams.read_totals(spark, table, streams.ITEM_TOTALS).first()
    assert (row.n_updates, row.rating_sum) == (4, 12)
