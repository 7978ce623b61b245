"""Helpers for comparing result rows, where NaN must equal NaN."""

from __future__ import annotations

import math
from collections import Counter


def _plain(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, list):
        return tuple(_plain(item) for item in value)
    if hasattr(value, "asDict"):
        return tuple(_plain(item) for item in value)
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of plain tuples (order ignored, repeats counted)."""
    return Counter(tuple(_plain(value) for value in row) for row in rows)
