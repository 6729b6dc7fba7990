"""Readers for the tower feed, its hourly capture archive and the reference lists."""

from cellflow.sources.capture import read_capture, read_capture_hour, truncate_to_hour
from cellflow.sources.dimensions import read_dimension
from cellflow.sources.feed import read_event_stream, read_feed, read_table, table_path

__all__ = [
    "read_capture",
    "read_capture_hour",
    "truncate_to_hour",
    "read_dimension",
    "read_event_stream",
    "read_feed",
    "read_table",
    "table_path",
]
