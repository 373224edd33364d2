"""Structured Streaming jobs over the capture store."""

from pagesift.streaming.alerts import stream_missing_details, stream_silent_crawls
from pagesift.streaming.captures import (
    stream_capture_counts,
    stream_detail_records,
    stream_ingest_captures,
    stream_stuck_urls,
)

__all__ = [
    "stream_capture_counts", "stream_detail_records", "stream_ingest_captures", "stream_missing_details",
    "stream_silent_crawls", "stream_stuck_urls",
]
