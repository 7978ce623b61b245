"""Attach hourly weather to trips with exact hourly bucket matches.

A trip's pickup hour is its UTC pickup floored to the hour.  Two readings are
attached independently:

* the instant reading (temperature, weather code) stamped at the pickup hour;
* the interval reading (precipitation) stamped one hour later, because that
  stamp totals the preceding hour.

This is an exact bucket match, not an as-of join: an earlier reading is never
carried forward and a missing reading stays null.  :func:`last_known_readings`
is for those who want temperature and weather code carried over short gaps.

Plan: both alignments are folded into one small "hourly readings" table (one
row per hour, built from the observations alone), so the large trip table goes
through a single left hash join.  That table is broadcast only when its size,
measured by the uniqueness gate, is under :data:`MAX_BROADCAST_HOURS`; beyond it
Spark's shuffle join (with AQE skew handling) takes over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions.times import elapsed_seconds, floor_hour, one_hour
from ridecast.operators.checks import require_unique_hours
from ridecast.operators.validation import source_columns

# Readings tables up to this many hours (about 114 years of hourly data, a few
# tens of MB) are broadcast to every task; larger ones are shuffle-joined.
MAX_BROADCAST_HOURS = 1_000_000

INSTANT_COLUMNS = ("temperature_2m", "weather_code")
INTERVAL_COLUMNS = ("precipitation", "precipitation_interval_start")


def instant_readings(accepted: DataFrame) -> DataFrame:
    """Readings keyed by the hour they are stamped at: hour, temperature_2m, weather_code."""
    return accepted.select(F.col("time_utc").alias("hour"), "temperature_2m", "weather_code")


def interval_readings(accepted: DataFrame) -> DataFrame:
    """Precipitation keyed by the hour it totals (its stamp minus one hour)."""
    start = F.col("time_utc") - one_hour()
    return accepted.select(start.alias("hour"), "precipitation", start.alias("precipitation_interval_start"))


def hourly_readings(accepted: DataFrame) -> DataFrame:
    """One row per hour with an instant reading, an interval reading or both."""
    start = F.col("time_utc") - one_hour()
    # Each observation counts for the hour it is stamped at and for the hour it
    # totals; emitting it under both reads the feed once and needs no join.
    instant = F.struct(F.col("time_utc").alias("hour"), F.struct(*INSTANT_COLUMNS).alias("instant"), F.lit(None).alias("interval"))
    interval = F.struct(
        start.alias("hour"), F.lit(None).alias("instant"), F.struct("precipitation", start.alias("precipitation_interval_start")).alias("interval")
    )
    both = accepted.select(F.inline(F.array(instant, interval)))
    merged = both.groupBy("hour").agg(
        F.first("instant", ignorenulls=True).alias("instant"), F.first("interval", ignorenulls=True).alias("interval")
    )
    return merged.select("hour", "instant.*", "interval.*")


def bounded_broadcast(frame: DataFrame, rows: int | None, max_rows: int = MAX_BROADCAST_HOURS) -> DataFrame:
    """Mark ``frame`` for broadcast only when its measured row count is within bound."""
    if rows is not None and rows <= max_rows:
        return F.broadcast(frame)
    return frame


def with_pickup_hour(accepted_trips: DataFrame) -> DataFrame:
    """Source trip columns plus pickup_utc and pickup_hour (UTC pickup floored)."""
    keep = source_columns(accepted_trips)
    return accepted_trips.select(*keep, "pickup_utc", floor_hour("pickup_utc").alias("pickup_hour"))


def _attach(trips: DataFrame, readings: DataFrame, columns: tuple[str, ...], hours: int | None) -> DataFrame:
    right = bounded_broadcast(readings.withColumnRenamed("hour", "_reading_hour"), hours)
    joined = trips.join(right, trips.pickup_hour == right._reading_hour, "left")
    return joined.select(*trips.columns, *columns)


def join_instant_readings(accepted_trips: DataFrame, accepted_obs: DataFrame, *, hours: int | None = None) -> DataFrame:
    """Each accepted trip with temperature_2m and weather_code stamped at its pickup hour."""
    if hours is None:
        hours = require_unique_hours(accepted_obs)
    return _attach(with_pickup_hour(accepted_trips), instant_readings(accepted_obs), INSTANT_COLUMNS, hours)


def join_interval_readings(accepted_trips: DataFrame, accepted_obs: DataFrame, *, hours: int | None = None) -> DataFrame:
    """Each accepted trip with the precipitation total of its pickup hour (stamped an hour later)."""
    if hours is None:
        hours = require_unique_hours(accepted_obs)
    return _attach(with_pickup_hour(accepted_trips), interval_readings(accepted_obs), INTERVAL_COLUMNS, hours)


def enrich_trips(accepted_trips: DataFrame, accepted_obs: DataFrame, *, hours: int | None = None) -> DataFrame:
    """Uniqueness gate, then both readings: exactly one output row per accepted trip.

    Pass ``hours`` (the count returned by
    :func:`~ridecast.operators.checks.require_unique_hours`) when the gate has
    already run.  Columns: source trip columns, pickup_utc, pickup_hour,
    temperature_2m, weather_code, precipitation, precipitation_interval_start.
    """
    if hours is None:
        hours = require_unique_hours(accepted_obs)
    readings = hourly_readings(accepted_obs)
    return _attach(with_pickup_hour(accepted_trips), readings, INSTANT_COLUMNS + INTERVAL_COLUMNS, 2 * hours)


def readings_in_force(accepted: DataFrame, max_age_hours: int) -> DataFrame:
    """Per hour the latest reading stamped at it or at most ``max_age_hours`` before it.

    Columns: hour, temperature_2m, weather_code, observed_utc.  Each observation is
    emitted under every hour that it may serve and the latest of an hour wins, so
    neither a range join nor a pass through all hours in order is needed.
    """
    age = F.explode(F.sequence(F.lit(0), F.lit(max_age_hours))).alias("age")
    served = accepted.select("time_utc", F.struct(*INSTANT_COLUMNS, F.col("time_utc").alias("observed_utc")).alias("reading"), age)
    latest = served.groupBy((F.col("time_utc") + F.col("age") * one_hour()).alias("hour")).agg(
        F.max_by("reading", "time_utc").alias("reading")
    )
    return latest.select("hour", "reading.*")


def last_known_readings(
    accepted_trips: DataFrame, accepted_obs: DataFrame, max_age_hours: int, *, hours: int | None = None
) -> DataFrame:
    """Each accepted trip with the last temperature and weather code known at its pickup hour.

    A reading of the pickup hour itself is taken as it is, also without a weather
    code; where there is none, the latest one up to ``max_age_hours`` older stands
    in.  Precipitation is a total of its own hour and is not carried forward.
    Columns: source trip columns, pickup_utc, pickup_hour, temperature_2m,
    weather_code, observed_utc and reading_age_hours (0 for the own hour); the last
    four are null where no reading is recent enough.
    """
    if max_age_hours < 0:
        raise ValueError(f"The age of a reading cannot be limited to {max_age_hours} hours.")
    if hours is None:
        hours = require_unique_hours(accepted_obs)
    readings = readings_in_force(accepted_obs, max_age_hours)
    columns = (*INSTANT_COLUMNS, "observed_utc")
    trips = _attach(with_pickup_hour(accepted_trips), readings, columns, hours * (max_age_hours + 1))
    age = elapsed_seconds("observed_utc", "pickup_hour") / 3600
    return trips.withColumn("reading_age_hours", age.cast("int"))
