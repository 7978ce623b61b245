"""Validation held against a plain-Python reading of the rules, over a grid of values around every limit."""

import math
from datetime import datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from ridecast.config import Period, TripLimits
from ridecast.operators import validation
from ridecast.sources.trips import MissingColumnError
from support import bag

SCHEMA = (
    "id int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, total_amount double"
)
WEEK = Period("2024-03-04", "2024-03-12")  # holds the spring clock change of 10 March
TIGHT = TripLimits(max_distance_miles=30.0, max_duration_hours=3.0, max_speed_mph=45.0)
NEW_YORK = ZoneInfo("America/New_York")


def broken_rules(pickup, dropoff, passengers, distance, amount):
    """The rules in words: null passes every test but those for missing times, distance and amount."""
    def finite(x):
        return x is not None and math.isfinite(x)

    broken = ["invalid_pickup_timestamp"] if pickup is None else []
    broken += ["invalid_dropoff_timestamp"] if dropoff is None else []
    if pickup and not datetime(2024, 3, 4) <= pickup < datetime(2024, 3, 12):
        broken.append("pickup_outside_analysis_period")
    hours = None
    if pickup and dropoff:
        hours = (dropoff.replace(tzinfo=NEW_YORK).timestamp() - pickup.replace(tzinfo=NEW_YORK).timestamp()) / 3600
        broken += ["non_positive_duration"] if hours <= 0 else ["excessive_duration"] if hours > 3 else []
    if not finite(distance) or distance <= 0:
        broken.append("invalid_trip_distance")
    if finite(distance) and distance > 30:
        broken.append("excessive_distance")
    if finite(distance) and hours and hours > 0 and distance / hours > 45:
        broken.append("excessive_speed")
    if not finite(amount) or amount < 0:
        broken.append("invalid_total_amount")
    if passengers is not None and not (math.isfinite(passengers) and passengers >= 0):
        broken.append("invalid_passenger_count")
    return broken


def grid():
    """Trips around each limit: period ends, the clock change, duration, distance, speed and odd numbers."""
    pickups = [None, *(datetime(2024, 3, day, hour, 40) for day, hour in ((3, 23), (4, 0), (10, 1), (11, 23), (12, 0)))]
    lengths = [None, timedelta(minutes=-5), timedelta(0), timedelta(minutes=40), timedelta(hours=3), timedelta(hours=4, seconds=1)]
    numbers = [(2.0, 30.0, 0.0), (None, 30.5, 12.5), (0.0, 0.0, -0.01), (-2.0, math.nan, math.inf), (math.nan, -math.inf, None)]
    for pickup, length, (passengers, distance, amount) in product(pickups, lengths, numbers):
        dropoff = None if length is None else (pickup or datetime(2024, 3, 5)) + length
        yield pickup, dropoff, passengers, distance, amount


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame([(k, *values) for k, values in enumerate(grid())], SCHEMA)


def test_rules_match_their_reading_in_python(trips):
    got = {r.id: r.rejection_reasons for r in validation.validate_trips(trips, WEEK, TIGHT).collect()}
    expected = {k: broken_rules(*values) for k, values in enumerate(grid())}
    assert got == expected
    assert {rule for rules in expected.values() for rule in rules} == set(validation.TRIP_REASONS)


def test_a_trip_over_the_clock_change_is_an_hour_shorter(spark):
    row = (1, datetime(2024, 3, 10, 0, 30), datetime(2024, 3, 10, 4, 30), 1.0, 90.0, 50.0)
    trip = validation.validate_trips(spark.createDataFrame([row], SCHEMA), WEEK).first()
    assert (trip.trip_duration_seconds, trip.average_speed_mph, trip.rejection_reasons) == (3 * 3600.0, 30.0, [])
    assert trip.raw_pickup_datetime == row[1] and trip.pickup_utc == datetime(2024, 3, 10, 5, 30)


def test_split_tables_equal_the_tagged_one(trips):
    tagged = validation.validate_trips(trips, WEEK, TIGHT)
    accepted, rejected = validation.accepted_trips(trips, WEEK, TIGHT), validation.rejected_trips(trips, WEEK, TIGHT)
    assert bag(accepted.collect()) == bag(validation.clean_trips(tagged).collect())
    assert bag(rejected.collect()) == bag(validation.rejected_rows(tagged).collect())
    assert accepted.schema == tagged.schema
    for reason in (*validation.TRIP_REASONS, "unheard_of"):
        some = validation.rejected_trips(trips, WEEK, TIGHT, reason=reason)
        assert bag(some.collect()) == bag(validation.rejected_rows(tagged, reason).collect())


@pytest.mark.parametrize("split", [validation.accepted_trips, validation.rejected_trips])
def test_each_time_is_converted_once(trips, split):
    plan = split(trips, WEEK, TIGHT)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("convert_timezone") == 2


def test_zoned_timestamps_are_instants(new_york):
    instant = F.timestamp_seconds(F.lit(1709830800))  # 2024-03-07 17:00 UTC
    frame = new_york.range(1).select(
        instant.alias("tpep_pickup_datetime"), (instant + F.expr("interval 20 minutes")).alias("tpep_dropoff_datetime"),
        F.lit(2.0).alias("passenger_count"), F.lit(3.0).alias("trip_distance"), F.lit(18.0).alias("total_amount"),
    )
    trip = validation.validate_trips(frame, WEEK).first()
    assert (trip.tpep_pickup_datetime, trip.pickup_utc) == (datetime(2024, 3, 7, 12), datetime(2024, 3, 7, 17))


def test_a_table_without_needed_columns_is_refused(trips):
    for column in ("tpep_dropoff_datetime", "trip_distance", "total_amount"):
        with pytest.raises(MissingColumnError):
            validation.validate_trips(trips.drop(column))


def test_observations_break_each_rule_on_its_own_and_together(spark):
    """Every combination of sound and spoilt fields reports exactly the spoilt ones."""
    times = {"2024-03-08T21:00": None, "2024-03-08 21:00:00": None, "2024-03-08T21:45": "weather_not_on_hour", "2024-13-08T21:00": "invalid_weather_timestamp"}
    warmth = {-3.5: None, None: "invalid_temperature", math.inf: "invalid_temperature"}
    rain = {0.0: None, 7.25: None, -0.1: "invalid_precipitation", None: "invalid_precipitation", math.inf: "invalid_precipitation"}
    cases = list(product(times.items(), warmth.items(), rain.items()))
    rows = [(k, *(value for value, _ in case)) for k, case in enumerate(cases)]
    frame = spark.createDataFrame(rows, "id int, time string, temperature_2m double, precipitation double")
    tagged = validation.validate_observations(frame)
    got = {r.id: r.rejection_reasons for r in tagged.collect()}
    assert got == {k: [reason for _, reason in case if reason] for k, case in enumerate(cases)}
    assert validation.clean_observations(tagged).count() == sum(not reasons for reasons in got.values())
