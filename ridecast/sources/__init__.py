"""Readers for trip tables and hourly weather feed files."""

from ridecast.sources.feed import (
    HOURLY_HEADER,
    FeedHeaderError,
    data_lines,
    failing_headers,
    file_offsets,
    header_checks,
    load_weather_feed,
    parse_permissive,
    passing_files,
    read_feed_files,
    require_valid_headers,
)
from ridecast.sources.trips import REQUIRED_TRIP_COLUMNS, MissingColumnError, require_trip_columns, scan_trips

__all__ = [
    "HOURLY_HEADER",
    "REQUIRED_TRIP_COLUMNS",
    "FeedHeaderError",
    "MissingColumnError",
    "data_lines",
    "failing_headers",
    "file_offsets",
    "header_checks",
    "load_weather_feed",
    "parse_permissive",
    "passing_files",
    "read_feed_files",
    "require_trip_columns",
    "require_valid_headers",
    "scan_trips",
]
