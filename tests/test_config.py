from datetime import date, timedelta

import pytest

from ridecast.config import Period, TripLimits


def test_only_written_out_calendar_days_open_a_period():
    """Every spelling of a day but year-month-day is refused, as is a day that does not exist."""
    day = date(2024, 7, 9)
    assert Period(day.isoformat(), "2024-07-10").start == "2024-07-09"
    for spelling in (day.strftime("%d.%m.%Y"), day.strftime("%G-W%V-%u"), "2024-7-9", "2024-07-09T00:00", day, 20240709):
        with pytest.raises(ValueError):
            Period(spelling, "2024-07-10")
    for month in (4, 6, 9, 11):
        with pytest.raises(ValueError):
            Period("2024-01-01", f"2024-{month:02}-31")


def test_a_period_holds_at_least_one_day():
    first = date(2025, 3, 9)
    for days in range(-2, 3):
        end = (first + timedelta(days=days)).isoformat()
        if days > 0:
            assert Period(first.isoformat(), end).end == end
        else:
            with pytest.raises(ValueError):
                Period(first.isoformat(), end)


def test_zone_hours_must_start_with_utc_hours():
    assert Period(zone="Asia/Tokyo").zone == "Asia/Tokyo"
    for zone in ("Asia/Kolkata", "Asia/Kathmandu", "Australia/Adelaide"):
        with pytest.raises(ValueError, match="hours"):
            Period(zone=zone)


def test_limits_are_positive_numbers():
    assert TripLimits(max_speed_mph=65).max_speed_mph == 65.0
    for field in vars(TripLimits()):
        for value in (-0.5, 0.0, float("inf"), float("nan"), "90 mph", False):
            with pytest.raises(ValueError, match=field):
                TripLimits(**{field: value})
