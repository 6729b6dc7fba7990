"""Column-level helpers: decoding message bodies, UTC time arithmetic, JSON payloads."""

from cellflow.functions.decode import decode_body, decode_cdrs, is_undecodable, parse_event_time
from cellflow.functions.timeutil import (
    format_utc_millis,
    utc_date,
    utc_hour_parts,
    utc_hour_start,
    window_start,
)

__all__ = [
    "decode_body",
    "decode_cdrs",
    "is_undecodable",
    "parse_event_time",
    "format_utc_millis",
    "utc_date",
    "utc_hour_parts",
    "utc_hour_start",
    "window_start",
]
