"""Streaming entry points that incrementally update stored tables from the input logs.

They take the same arguments as the batch jobs. Results are independent of delivery order, duplicates
and micro-batch boundaries. A stream restarted on the same store resumes from its checkpoint.
"""

from clipshelf.streaming.collect import stream_collect_products, stream_collect_videos
from clipshelf.streaming.offers import (
    stream_daily_rejections,
    stream_latest_offers,
    stream_page_acceptance,
)
from clipshelf.streaming.publish import (
    stream_attempt_favorites,
    stream_mark_uploaded,
    stream_publish_sessions,
)
from clipshelf.streaming.responses import stream_collect_responses

__all__ = [
    "stream_attempt_favorites",
    "stream_collect_products",
    "stream_collect_responses",
    "stream_collect_videos",
    "stream_daily_rejections",
    "stream_latest_offers",
    "stream_mark_uploaded",
    "stream_page_acceptance",
    "stream_publish_sessions",
]
