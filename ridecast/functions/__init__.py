"""Reusable column expressions: time normalization and rule tagging."""

from ridecast.functions.rules import REASONS_COLUMN, failed_rules, is_accepted, is_finite, is_rejected
from ridecast.functions.times import (
    LABEL_PATTERN,
    at_fixed_offset,
    elapsed_seconds,
    floor_hour,
    local_midnight,
    local_to_utc,
    strict_label,
    utc_to_local,
    wall_clock,
)

__all__ = [
    "LABEL_PATTERN",
    "REASONS_COLUMN",
    "at_fixed_offset",
    "elapsed_seconds",
    "failed_rules",
    "floor_hour",
    "is_accepted",
    "is_finite",
    "is_rejected",
    "local_midnight",
    "local_to_utc",
    "strict_label",
    "utc_to_local",
    "wall_clock",
]
