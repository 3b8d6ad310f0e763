"""Jobs over the rating change feed: batch reports, current ratings and streaming runs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import updates
from ratewise.plans import inputs
from ratewise.sources.storage import job_dir
from ratewise.sources.tables import read_table, table_path
from ratewise.streaming import feed as streams

# Arrival-time cut used to rebuild ratings as they stood at a past moment.
AS_OF = datetime(2024, 7, 1, tzinfo=timezone.utc)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_updates")


def update_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records failing validation, once per update id, with the first rule broken."""
    return updates.quarantined_updates(_feed(spark, tables_dir))


def late_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: records, late and early arrivals and the largest delay."""
    return updates.late_arrivals(_feed(spark, tables_dir))


def upsert_current_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the current ratings table: valid updates are merged per
    (reviewer, product) so each pair holds its latest rating. Progress is checkpointed, so a
    stopped run resumes after the last applied batch; re-applying a batch changes nothing.
    Returns the current table after the whole feed."""
    table, checkpoint = _stream_dirs(spark, "current_ratings", out_dir)
    base = updates.base_ratings(inputs.raw(spark, tables_dir))
    feed_stream = streams.read_feed_stream(spark, table_path(tables_dir, "rating_updates"))
    streams.maintain_current_ratings(feed_stream, table, checkpoint)
    return streams.read_current(spark, table, base).select(*updates.CURRENT_COLUMNS)


def ratings_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Current ratings as they stood when only updates received before `as_of` existed."""
    current = updates.current_ratings(inputs.raw(spark, tables_dir), _feed(spark, tables_dir), received_before=as_of)
    return current.select(*updates.CURRENT_COLUMNS)


def rating_bursts(spark: SparkSession, tables_dir: str, least_updates: int = 3, least_times: float = 5.0) -> DataFrame:
    """Spells in which a product was rated at least `least_times` as often as usual, to look into campaigns."""
    spells = updates.rating_spells(updates.valid_updates(_feed(spark, tables_dir)))
    return spells.where((F.col("n_updates") >= least_updates) & (F.col("times_usual") >= least_times))


def model_error_on_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the feed's ratings with the saved model as they stream in; returns its error per month of arrival,
    which tells when a retrain is due. A stopped run resumes without counting a record twice."""
    table, checkpoint = _stream_dirs(spark, "model_error", out_dir)
    users, items = inputs.saved_model(spark, tables_dir)
    maps = [read_table(spark, tables_dir, name) for name in ("user_index_map", "asin_index_map")]
    feed_stream = streams.read_feed_stream(spark, table_path(tables_dir, "rating_updates"))
    streams.maintain_model_error(feed_stream, *maps, users, items, table, checkpoint)
    return streams.monthly_error(streams.read_totals(spark, table, streams.ERROR_TOTALS))


def _stream_dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or job_dir(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_ingest_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingestion stream over the whole feed and return the clean table."""
    table, checkpoint = _stream_dirs(spark, "feed_ingest", out_dir)
    streams.ingest_feed(streams.read_feed_stream(spark, table_path(tables_dir, "rating_updates")), table, checkpoint)
    return streams.read_ingested(spark, table, "clean")


def stream_item_rating_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the running per-product statistics stream over the whole feed; return its totals."""
    table, checkpoint = _stream_dirs(spark, "item_rating_stats", out_dir)
    streams.maintain_item_stats(streams.read_feed_stream(spark, table_path(tables_dir, "rating_updates")), table, checkpoint)
    return streams.item_stats(streams.read_totals(spark, table, streams.ITEM_TOTALS))


def daily_update_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily counts stream (late records update their own day); return its totals."""
    table, checkpoint = _stream_dirs(spark, "daily_update_counts", out_dir)
    streams.count_daily_updates(streams.read_feed_stream(spark, table_path(tables_dir, "rating_updates")), table, checkpoint)
    return streams.daily_counts(streams.read_totals(spark, table, streams.DAILY_TOTALS))


def daily_counts_with_watermark(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the watermarked daily counts stream; return the days it has finalised."""
    table, checkpoint = _stream_dirs(spark, "daily_counts_watermarked", out_dir)
    streams.count_daily_updates_with_watermark(
        streams.read_feed_stream(spark, table_path(tables_dir, "rating_updates")), table, checkpoint
    )
    return spark.read.schema("day date, source string, n_updates long, avg_rating double").parquet(table)
