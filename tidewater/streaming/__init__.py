"""Structured Streaming: continuous ingest of arriving landing files and live fleet counts."""
from tidewater.streaming.live import (
    file_status_counts_stream,
    records_per_hour_stream,
    ships_per_minute_stream,
    ships_per_minute_total,
)

__all__ = [
    "file_status_counts_stream",
    "records_per_hour_stream",
    "ships_per_minute_stream",
    "ships_per_minute_total",
]
