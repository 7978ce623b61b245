"""Run parameters: the analysis period, the trip plausibility limits and the zone.

Both are checked when they are built, before any Spark work starts, so a bad
argument fails fast instead of halfway through a job over a large table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

# The city whose wall clock the trip meters and the weather feed describe.
DEFAULT_ZONE = "America/New_York"


def _canonical_date(name: str, value: object) -> None:
    try:
        parsed = date.fromisoformat(str(value)) if isinstance(value, str) else None
    except ValueError as error:
        raise ValueError(f"{name}: {value!r} is no calendar date") from error
    if parsed is None or parsed.isoformat() != value:
        raise ValueError(f"{name}: write {value!r} as year-month-day, such as 2024-01-31")


def _positive_finite(name: str, value: object) -> float:
    number = value if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if number is None or not math.isfinite(number) or number <= 0:
        raise ValueError(f"{name}: a limit has to be a positive number, not {value!r}")
    return float(number)


@dataclass(frozen=True)
class Period:
    """Half-open range [start, end) of local calendar dates in ``zone``."""

    start: str = "2024-01-01"
    end: str = "2024-02-01"
    zone: str = DEFAULT_ZONE

    def __post_init__(self) -> None:
        _canonical_date("start_date", self.start)
        _canonical_date("end_date", self.end)
        if self.start >= self.end:
            raise ValueError(f"the period {self.start} to {self.end} holds no day")
        if not isinstance(self.zone, str) or not self.zone:
            raise ValueError(f"zone: {self.zone!r} is no time zone name")
        # Trips and readings meet in whole UTC hours, so local hours must start with them.
        zone = ZoneInfo(self.zone)
        days = (datetime.fromisoformat(day).replace(tzinfo=zone) for day in (self.start, self.end))
        if any(day.utcoffset() % timedelta(hours=1) for day in days):
            raise ValueError(f"zone: hours of {self.zone} do not start with the hours of UTC")


@dataclass(frozen=True)
class TripLimits:
    """Upper plausibility limits; a value exactly at a limit passes."""

    max_distance_miles: float = 200.0
    max_duration_hours: float = 24.0
    max_speed_mph: float = 100.0

    def __post_init__(self) -> None:
        for name in ("max_distance_miles", "max_duration_hours", "max_speed_mph"):
            object.__setattr__(self, name, _positive_finite(name, getattr(self, name)))
