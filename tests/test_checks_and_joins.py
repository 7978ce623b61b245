from bisect import bisect_right
from collections import Counter
from datetime import datetime, timedelta

import pytest

from ridecast.config import Period
from ridecast.operators import checks, enrich
from ridecast.plans import jobs
from support import bag

OBS_SCHEMA = "time_utc timestamp_ntz, temperature_2m double, weather_code int, precipitation double"


def _january(spark, drop=()):
    start = datetime(2024, 1, 1, 5)  # local midnight of 2024-01-01 in New York, as UTC
    hours = [start + timedelta(hours=h) for h in range(-1, 31 * 24 + 1)]
    rows = [(h, 1.0, 3, 0.0) for h in hours if h not in drop]
    return spark.createDataFrame(rows, OBS_SCHEMA)


def test_full_calendar_passes(spark):
    assert checks.calendar_gaps(_january(spark), Period()).count() == 0
    checks.require_full_calendar(_january(spark), Period())


def test_gaps_are_the_hours_left_without_their_reading(spark):
    """Take out every seventh observation: each leaves its own hour without an instant and the hour before without a total."""
    first, last = datetime(2024, 1, 1, 5), datetime(2024, 2, 1, 4)  # pickup hours of January, in UTC
    dropped = [first + timedelta(hours=h) for h in range(0, 31 * 24 + 1, 7)]
    obs = _january(spark, drop=dropped)
    gaps = checks.calendar_gaps(obs, Period()).collect()
    for kind, shift in (("instant", 0), ("interval", 1)):
        expected = {hour - timedelta(hours=shift) for hour in dropped}
        assert {r.pickup_hour_utc for r in gaps if r.gap_kind == kind} == {hour for hour in expected if first <= hour <= last}
    with pytest.raises(checks.CalendarGapError, match=str(len(gaps))):
        checks.require_full_calendar(obs, Period())


def test_calendar_hours_follow_clock_changes(spark):
    march = checks.period_hours(spark, Period("2024-03-01", "2024-04-01"))
    november = checks.period_hours(spark, Period("2023-11-01", "2023-12-01"))
    assert march.count() == 743 and november.count() == 721


def test_empty_observations_fail(spark):
    with pytest.raises(checks.EmptyObservationsError):
        checks.calendar_gaps(spark.createDataFrame([], OBS_SCHEMA), Period())


def test_duplicates_equal_or_not(spark):
    rows = [(datetime(2024, 1, 1, 10), 1.0, 3, 0.0), (datetime(2024, 1, 1, 10), 2.0, 3, 0.5), (datetime(2024, 1, 1, 11), 1.0, 3, 0.0), (datetime(2024, 1, 1, 11), 1.0, 3, 0.0), (datetime(2024, 1, 1, 12), 1.0, 3, 0.0)]
    obs = spark.createDataFrame(rows, OBS_SCHEMA)
    assert sorted((r.time_utc.hour, r.row_count) for r in checks.duplicate_hours(obs).collect()) == [(10, 2), (11, 2)]
    with pytest.raises(checks.DuplicateHourError):
        checks.require_unique_hours(obs)


def _trips(spark, pickups):
    rows = [(f"t{i}", p, p) for i, p in enumerate(pickups)]
    return spark.createDataFrame(rows, "trip_id string, tpep_pickup_datetime timestamp_ntz, pickup_utc timestamp_ntz")


def test_readings_match_a_look_up_by_hour(spark):
    """Over a day with holes, each trip finds what a dictionary by hour finds, and the single joins agree."""
    day = datetime(2024, 1, 18)
    stamped = {day + timedelta(hours=h): (h - 6.5, h % 4, h / 8) for h in range(24) if h % 5}
    obs = spark.createDataFrame([(hour, *values) for hour, values in stamped.items()], OBS_SCHEMA)
    pickups = [day + timedelta(minutes=37 * k) for k in range(-3, 42)]
    trips = _trips(spark, pickups)
    rows = {r.trip_id: r for r in enrich.enrich_trips(trips, obs).collect()}
    instant = {r.trip_id: (r.temperature_2m, r.weather_code) for r in enrich.join_instant_readings(trips, obs).collect()}
    interval = {r.trip_id: r.precipitation for r in enrich.join_interval_readings(trips, obs).collect()}
    assert len(rows) == len(pickups)
    for k, pickup in enumerate(pickups):
        hour, row = pickup.replace(minute=0), rows[f"t{k}"]
        later = stamped.get(hour + timedelta(hours=1))
        assert (row.temperature_2m, row.weather_code) == stamped.get(hour, (None, None, None))[:2] == instant[f"t{k}"]
        assert row.precipitation == (later and later[2]) == interval[f"t{k}"]
        assert row.precipitation_interval_start == (hour if later else None)


def test_readings_are_built_without_a_join(spark):
    plan = enrich.hourly_readings(_january(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_last_hour_needs_next_month(spark):
    trips = _trips(spark, [datetime(2024, 2, 1, 4, 59, 59)])
    without = spark.createDataFrame([(datetime(2024, 2, 1, 4), 1.0, 3, 0.0)], OBS_SCHEMA)
    with_next = spark.createDataFrame([(datetime(2024, 2, 1, 4), 1.0, 3, 0.0), (datetime(2024, 2, 1, 5), 0.0, 3, 1.5)], OBS_SCHEMA)
    assert enrich.enrich_trips(trips, without).first().precipitation is None
    assert enrich.enrich_trips(trips, with_next).first().precipitation == 1.5


def test_duplicate_hours_stop_the_join(spark):
    obs = spark.createDataFrame([(datetime(2024, 1, 1, 10), 1.0, 3, 0.0)] * 2, OBS_SCHEMA)
    with pytest.raises(checks.DuplicateHourError):
        enrich.enrich_trips(_trips(spark, [datetime(2024, 1, 1, 10, 5)]), obs)


def test_enrichment_is_one_broadcast_hash_join(spark):
    obs = _january(spark)
    trips = _trips(spark, [datetime(2024, 1, 1, 10, 5)] * 3)
    plan = enrich.enrich_trips(trips, obs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert enrich.enrich_trips(trips, obs).count() == 3


def test_large_readings_are_not_broadcast(spark):
    frame = spark.range(3)
    assert enrich.bounded_broadcast(frame, enrich.MAX_BROADCAST_HOURS + 1) is frame
    assert enrich.bounded_broadcast(frame, None) is frame
    assert enrich.bounded_broadcast(frame, 10) is not frame


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("max_age_hours", [0, 3])
def test_last_known_reading_of_every_trip(spark, request, which, max_age_hours):
    """Against a search in sorted readings, with gaps of up to six hours cut into the feed."""
    tables = request.getfixturevalue(which)
    trips = jobs.clean_trips(spark, tables)
    observations = jobs.clean_observations(spark, tables).where("hour(time_utc) not in (3, 9, 10, 14, 15, 16, 17, 18, 19)")
    readings = sorted((row.time_utc, row.temperature_2m, row.weather_code) for row in observations.collect())
    expected, ages = Counter(), Counter()
    for trip in enrich.with_pickup_hour(trips).collect():
        place = bisect_right(readings, trip.pickup_hour, key=lambda reading: reading[0]) - 1
        found = (None,) * 4
        if place >= 0 and (age := (trip.pickup_hour - readings[place][0]) // timedelta(hours=1)) <= max_age_hours:
            found = (*readings[place][1:], readings[place][0], age)
        ages[found[3]] += 1
        expected.update(bag([(*trip, *found)]))
    assert bag(enrich.last_known_readings(trips, observations, max_age_hours).collect()) == expected
    assert set(ages) == {None, *range(max_age_hours + 1)}


def test_last_known_reading_without_observations_or_with_a_bad_limit(spark, tiny):
    trips, observations = jobs.clean_trips(spark, tiny), _january(spark)
    found = enrich.last_known_readings(trips, observations.where("false"), 3)
    assert found.count() == found.where("observed_utc is null and reading_age_hours is null").count() == trips.count()
    with pytest.raises(ValueError, match="-1 hours"):
        enrich.last_known_readings(trips, observations, -1)
    with pytest.raises(checks.DuplicateHourError):
        enrich.last_known_readings(trips, observations.union(observations), 3)


def test_missing_hours_of_the_feed_are_bridged(spark, small):
    """Trips of all months: only those in hours that the feed lacks get an older reading."""
    rows = jobs.last_known_weather(spark, small)
    hours = {row.time_utc for row in jobs.clean_observations(spark, small).collect()}
    ages = {(row.pickup_hour in hours, row.reading_age_hours == 0) for row in rows.select("pickup_hour", "reading_age_hours").distinct().collect()}
    assert ages == {(True, True), (False, False)}
