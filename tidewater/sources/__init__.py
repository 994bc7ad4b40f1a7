"""Readers and writers: landing zone, notifications, warehouse tables."""

from tidewater.sources.landing import landing_stream, landing_table, read_landing
from tidewater.sources.notifications import parse_notifications
from tidewater.sources.tables import path_exists, read_table, table_path

__all__ = [
    "landing_stream",
    "landing_table",
    "read_landing",
    "parse_notifications",
    "path_exists",
    "read_table",
    "table_path",
]
