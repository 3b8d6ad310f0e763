"""Streaming ingestion and running aggregates of the rating change feed.

Redelivered copies share ``update_id`` and every value. By default the stream is
de-duplicated exactly with ``dropDuplicates("update_id")``: the ids seen so far live in the
streaming state (partitioned over the shuffle partitions, on the executors' disks and kept in
the checkpoint), so a copy is dropped however late it arrives and
whatever order the feed comes in. When the feed is known to arrive in ``received_at``
order within a tolerance, passing ``tolerance`` switches to
``dropDuplicatesWithinWatermark``, which forgets ids once no copy can still arrive and
keeps the state bounded; records behind the watermark are then dropped.

Exactly-once output without a transactional table format:

* ingestion writes each micro-batch into its own ``batch_id=<n>`` folder with overwrite, so a
  batch replayed after a failure replaces its own earlier attempt;
* current ratings and running totals are stored as each batch's own winners or sums (``batch-<n>``),
  so a batch writes only what it changes, and are merged when read. Replaying a batch rewrites its own
  folder, so nothing is counted twice;
* every `FOLD_BATCHES` batches, all stored so far are merged into one (``folded-<n>``, up to batch n), so
  readers open a bounded number of folders however long the job has run.

Progress (source offsets and de-duplication state) lives in the checkpoint location, so a
stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratewise.functions import dot
from ratewise.operators.updates import merge_current, update_rejection_reason, utc_day
from ratewise.sources.storage import filesystem
from ratewise.sources.tables import RATING_UPDATES

FEED_COLUMNS = ["update_id", "user_id", "asin", "rating", "rated_at", "received_at", "source"]
_BATCH_PREFIX = "batch-"


def read_feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream with the declared schema. `feed_path` is a folder of Parquet
    files, or a single Parquet file (then its folder is watched for that file name)."""
    reader = spark.readStream.schema(RATING_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hpath, fs = filesystem(spark, feed_path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        return reader.parquet(hpath.getParent().toString())
    return reader.parquet(feed_path)


def _deduplicated(stream: DataFrame, tolerance: str | None) -> DataFrame:
    if tolerance is None:
        return stream.dropDuplicates(["update_id"])
    return stream.withWatermark("received_at", tolerance).dropDuplicatesWithinWatermark(["update_id"])


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB instead of on the executors' heaps,
    unless the session names a state store. A query resumed from a checkpoint keeps its store."""
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)


def _run(query_builder, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _state_on_disk(SparkSession.active()):
        query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def ingest_feed(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    tolerance: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append valid, de-duplicated records to ``<table_dir>/clean`` and invalid ones, with the
    first rule broken, to ``<table_dir>/quarantine``."""
    tagged = _deduplicated(stream, tolerance).withColumn("reason", update_rejection_reason())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNull()).select(*FEED_COLUMNS).write.mode("overwrite").parquet(
                f"{table_dir}/clean/batch_id={batch_id}"
            )
            batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
                f"{table_dir}/quarantine/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    return _run(tagged.writeStream.foreachBatch(write_batch), checkpoint_dir, available_now)


def read_ingested(spark: SparkSession, table_dir: str, part: str = "clean") -> DataFrame:
    """Rows appended so far by `ingest_feed` (``part`` 'clean' or 'quarantine')."""
    path = f"{table_dir}/{part}"
    hpath, fs = filesystem(spark, path)
    columns = FEED_COLUMNS if part == "clean" else FEED_COLUMNS + ["reason"]
    if not fs.exists(hpath):
        schema = RATING_UPDATES if part == "clean" else RATING_UPDATES.add("reason", "string")
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.option("basePath", path).parquet(path).select(*columns)


# ---------------------------------------------------------------------------------------
# Tables kept as one part per batch


#: Batches after which all earlier ones are merged into one part.
FOLD_BATCHES = 100
_FOLDED_PREFIX = "folded-"


def _committed(spark: SparkSession, table_dir: str, prefix: str) -> list[int]:
    hpath, fs = filesystem(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(prefix) :]))
    return sorted(out)


def _parts(spark: SparkSession, table_dir: str, before: int = 1 << 62) -> list[str]:
    """Folders that together hold all batches older than `before`."""
    folded = [n for n in _committed(spark, table_dir, _FOLDED_PREFIX) if n < before][-1:]
    batches = [n for n in _committed(spark, table_dir, _BATCH_PREFIX) if n < before and (not folded or n > folded[0])]
    names = [f"{_FOLDED_PREFIX}{n:012d}" for n in folded] + [f"{_BATCH_PREFIX}{n:012d}" for n in batches]
    return [f"{table_dir}/{name}" for name in names]


def _write_part(rows: DataFrame, table_dir: str, batch_id: int, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store the rows of one batch; every `FOLD_BATCHES` batches also `merge` all parts into one."""
    path = f"{table_dir}/{_BATCH_PREFIX}{batch_id:012d}"
    rows.write.mode("overwrite").parquet(path)
    if (batch_id + 1) % FOLD_BATCHES == 0:
        spark = rows.sparkSession
        stored = spark.read.schema(schema).parquet(path, *_parts(spark, table_dir, batch_id))
        merge(stored).write.mode("overwrite").parquet(f"{table_dir}/{_FOLDED_PREFIX}{batch_id:012d}")


@dataclass(frozen=True)
class Totals:
    """A running aggregate: its columns, and which of them are keys."""

    schema: str
    keys: tuple[str, ...]

    def add_up(self, rows: DataFrame) -> DataFrame:
        """Totals per key: the latest time of timestamp columns, the sum of all others."""
        types = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema) if f.name not in self.keys}
        totals = [(F.max(c) if kind == "timestamp" else F.sum(c)).cast(kind).alias(c) for c, kind in types.items()]
        return rows.groupBy(*self.keys).agg(*totals)


def read_totals(spark: SparkSession, table_dir: str, totals: Totals) -> DataFrame:
    """The totals of a running aggregate over all committed batches."""
    parts = _parts(spark, table_dir)
    return totals.add_up(spark.read.schema(totals.schema).parquet(*parts)) if parts else spark.createDataFrame([], totals.schema)


def _store_totals(table_dir: str, totals: Totals, rows_of: Callable[[DataFrame], DataFrame]):
    """A batch writer that adds up what `rows_of` makes of each record."""
    return lambda batch, batch_id: _write_part(totals.add_up(rows_of(batch)), table_dir, batch_id, totals.schema, totals.add_up)


CURRENT_SCHEMA = (
    "user_id string, asin string, rating double, rated_at timestamp, received_at timestamp, update_id long"
)


def maintain_current_ratings(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    tolerance: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Store the newest valid update per (reviewer, product) of every batch; `read_current`
    merges them. A batch replayed after a stop rewrites its own folder, and the checkpoint
    resumes after the last applied batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest = lambda rows: merge_current(batch.sparkSession.createDataFrame([], CURRENT_SCHEMA), rows)
        _write_part(newest(batch), table_dir, batch_id, CURRENT_SCHEMA, newest)

    source = _valid(_deduplicated(stream, tolerance))
    return _run(source.writeStream.foreachBatch(write_batch), checkpoint_dir, available_now)


def read_current(spark: SparkSession, table_dir: str, base: DataFrame) -> DataFrame:
    """`base` (``CURRENT_SCHEMA`` rows, usually the raw ratings' base values) overridden by
    what `maintain_current_ratings` has stored so far."""
    parts = _parts(spark, table_dir)
    return merge_current(base, spark.read.schema(CURRENT_SCHEMA).parquet(*parts)) if parts else base


def _valid(stream: DataFrame) -> DataFrame:
    return stream.where(update_rejection_reason().isNull())


ITEM_TOTALS = Totals("asin string, n_updates long, rating_sum long, last_rated_at timestamp", ("asin",))


def maintain_item_stats(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, tolerance: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Running per-product update count, rating sum and latest rating time."""

    def rows_of(batch: DataFrame) -> DataFrame:
        one = F.lit(1).alias("n_updates")
        return batch.select("asin", one, F.col("rating").alias("rating_sum"), F.col("rated_at").alias("last_rated_at"))

    writer = _store_totals(table_dir, ITEM_TOTALS, rows_of)
    source = _valid(_deduplicated(stream, tolerance))
    return _run(source.writeStream.foreachBatch(writer), checkpoint_dir, available_now)


def item_stats(totals: DataFrame) -> DataFrame:
    return totals.select(
        "asin", "n_updates", (F.col("rating_sum") / F.col("n_updates")).alias("avg_rating"), "last_rated_at"
    )


DAILY_TOTALS = Totals("day date, source string, n_updates long, rating_sum long", ("day", "source"))


def count_daily_updates(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, tolerance: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Valid updates per (UTC day of rated_at, source); a late record adds to its own day."""

    def rows_of(batch: DataFrame) -> DataFrame:
        return batch.select(utc_day("rated_at").alias("day"), "source", F.lit(1).alias("n_updates"), F.col("rating").alias("rating_sum"))

    writer = _store_totals(table_dir, DAILY_TOTALS, rows_of)
    source = _valid(_deduplicated(stream, tolerance))
    return _run(source.writeStream.foreachBatch(writer), checkpoint_dir, available_now)


def daily_counts(totals: DataFrame) -> DataFrame:
    return totals.select("day", "source", "n_updates", (F.col("rating_sum") / F.col("n_updates")).alias("avg_rating"))


ERROR_TOTALS = Totals("month date, n_updates long, n_scored long, squares double", ("month",))


def maintain_model_error(
    stream: DataFrame,
    user_map: DataFrame,
    item_map: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    tolerance: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running squared error of a model over the valid updates, per month of arrival.

    The maps and factor tables are read anew for each batch and joined by key, so the stream keeps no
    copy of the model in its state. An update whose user or product the model does not know is
    counted, but not scored."""

    def rows_of(batch: DataFrame) -> DataFrame:
        users = user_map.join(user_factors, F.col("user_index") == F.col("user_idx")).select("user_id", F.col("features").alias("_user"))
        items = item_map.join(item_factors, F.col("item_index") == F.col("item_idx")).select("asin", F.col("features").alias("_item"))
        miss = F.col("rating") - dot("_user", "_item")
        return batch.join(users, "user_id", "left").join(items, "asin", "left").select(
            F.trunc(utc_day("received_at"), "month").alias("month"),
            F.lit(1).alias("n_updates"),
            miss.isNotNull().cast("int").alias("n_scored"),
            (miss * miss).alias("squares"),
        )

    writer = _store_totals(table_dir, ERROR_TOTALS, rows_of)
    source = _valid(_deduplicated(stream, tolerance))
    return _run(source.writeStream.foreachBatch(writer), checkpoint_dir, available_now)


def monthly_error(totals: DataFrame) -> DataFrame:
    return totals.select("month", "n_updates", "n_scored", F.when(F.col("n_scored") > 0, F.sqrt(F.col("squares") / F.col("n_scored"))).alias("rmse"))


def count_daily_updates_with_watermark(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, lateness: str = "2 days", available_now: bool = True
) -> StreamingQuery:
    """Daily counts per source finalised once the event-time watermark passes the day;
    records arriving later than `lateness` behind the newest rating time are dropped.
    Rows are appended to a Parquet folder by Spark's exactly-once file sink."""
    valid = _valid(stream)
    deduped = valid.withWatermark("rated_at", lateness).dropDuplicatesWithinWatermark(["update_id"])
    counts = deduped.groupBy(F.window("rated_at", "1 day").alias("w"), "source").agg(
        F.count(F.lit(1)).alias("n_updates"), F.avg(F.col("rating").cast("double")).alias("avg_rating")
    )
    rows = counts.select(utc_day("w.start").alias("day"), "source", "n_updates", "avg_rating")
    return _run(rows.writeStream.format("parquet").outputMode("append").option("path", out_dir), checkpoint_dir, available_now)
