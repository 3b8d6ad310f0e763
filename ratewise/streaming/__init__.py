"""Structured Streaming jobs over the rating change feed."""

from ratewise.streaming.feed import (
    count_daily_updates,
    count_daily_updates_with_watermark,
    ingest_feed,
    maintain_item_stats,
    read_feed_stream,
)

__all__ = [
    "read_feed_stream",
    "ingest_feed",
    "maintain_item_stats",
    "count_daily_updates",
    "count_daily_updates_with_watermark",
]
