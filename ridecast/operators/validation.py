"""Row validation: normalize times, derive measures, tag every broken rule.

Validation never drops a row.  Each row gains its raw time values, normalized
times, UTC instants, measures and ``rejection_reasons``, the ordered list of
every rule it breaks (empty when it passes).  Accepted and rejected rows are two
filters of the same validated table.

All of it is one projection of built-in expressions: no shuffle, no Python
worker, and it stays inside whole-stage code generation, so it scales with the
scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.config import DEFAULT_ZONE, Period, TripLimits
from ridecast.functions.rules import (
    REASONS_COLUMN,
    Rule,
    empty_reasons,
    failed_rules,
    is_accepted,
    is_finite,
    is_rejected,
    passes_all,
)
from ridecast.functions.times import (
    at_fixed_offset,
    elapsed_seconds,
    floor_hour,
    local_midnight,
    local_to_utc,
    utc_to_local,
    wall_clock,
)
from ridecast.sources.feed import CORRUPT_COLUMN
from ridecast.sources.trips import DROPOFF, PICKUP, require_trip_columns

# Trip rule names, in the order they appear in rejection_reasons.
INVALID_PICKUP = "invalid_pickup_timestamp"
INVALID_DROPOFF = "invalid_dropoff_timestamp"
OUT_OF_PERIOD = "pickup_outside_analysis_period"
NON_POSITIVE_DURATION = "non_positive_duration"
EXCESSIVE_DURATION = "excessive_duration"
INVALID_DISTANCE = "invalid_trip_distance"
EXCESSIVE_DISTANCE = "excessive_distance"
EXCESSIVE_SPEED = "excessive_speed"
INVALID_AMOUNT = "invalid_total_amount"
INVALID_PASSENGERS = "invalid_passenger_count"
TRIP_REASONS = (
    INVALID_PICKUP,
    INVALID_DROPOFF,
    OUT_OF_PERIOD,
    NON_POSITIVE_DURATION,
    EXCESSIVE_DURATION,
    INVALID_DISTANCE,
    EXCESSIVE_DISTANCE,
    EXCESSIVE_SPEED,
    INVALID_AMOUNT,
    INVALID_PASSENGERS,
)

# Observation rule names, in order.
INVALID_WEATHER_TIME = "invalid_weather_timestamp"
NOT_ON_HOUR = "weather_not_on_hour"
INVALID_TEMPERATURE = "invalid_temperature"
INVALID_PRECIPITATION = "invalid_precipitation"
MALFORMED_ROW = "malformed_weather_row"
OBSERVATION_REASONS = (INVALID_WEATHER_TIME, NOT_ON_HOUR, INVALID_TEMPERATURE, INVALID_PRECIPITATION, MALFORMED_ROW)

# Columns that trip validation adds after the source columns.
MEASURE_COLUMNS = ("pickup_utc", "dropoff_utc", "trip_duration_seconds", "average_speed_mph")
TRIP_VALIDATION_COLUMNS = ("raw_pickup_datetime", "raw_dropoff_datetime", *MEASURE_COLUMNS, REASONS_COLUMN)


def source_columns(validated: DataFrame) -> list[str]:
    """The columns a validated trip table carried before validation."""
    return [name for name in validated.columns if name not in TRIP_VALIDATION_COLUMNS]


def tag_rejections(frame: DataFrame, rules: list[Rule], column: str = REASONS_COLUMN) -> DataFrame:
    """Add the ordered list of failed rule names for any rules over ``frame``."""
    return frame.withColumn(column, failed_rules(rules))


def trip_measures(trips: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add pickup_utc, dropoff_utc, trip_duration_seconds and average_speed_mph.

    ``tpep_*`` must already be wall clocks in ``zone``.  Duration is real elapsed
    time between the UTC instants (so it is right across a clock change) and may
    be fractional or negative; speed is null unless the duration is positive.
    """
    pickup_utc = local_to_utc(PICKUP, zone)
    dropoff_utc = local_to_utc(DROPOFF, zone)
    # One row out of a one-element array: the optimizer does not copy what a
    # generator makes into later filters, so each time is converted only once.
    instants = F.struct(pickup_utc.alias("pickup_utc"), dropoff_utc.alias("dropoff_utc"))
    with_instants = trips.select("*", F.inline(F.array(instants)))
    duration = elapsed_seconds("pickup_utc", "dropoff_utc")
    with_duration = with_instants.withColumn("trip_duration_seconds", duration)
    speed = F.when(
        F.col("trip_duration_seconds") > 0,
        F.col("trip_distance") * F.lit(3600.0) / F.col("trip_duration_seconds"),
    )
    return with_duration.withColumn("average_speed_mph", speed)


def trip_rules(period: Period, limits: TripLimits) -> list[Rule]:
    """The ten trip rules over the normalized and measured columns, in order."""
    pickup = F.col(PICKUP)
    duration = F.col("trip_duration_seconds")
    distance = F.col("trip_distance")
    amount = F.col("total_amount")
    passengers = F.col("passenger_count")
    outside = (pickup < local_midnight(period.start)) | (pickup >= local_midnight(period.end))
    return [
        (INVALID_PICKUP, pickup.isNull()),
        (INVALID_DROPOFF, F.col(DROPOFF).isNull()),
        (OUT_OF_PERIOD, outside),
        (NON_POSITIVE_DURATION, duration <= 0),
        (EXCESSIVE_DURATION, duration > F.lit(limits.max_duration_hours * 3600.0)),
        (INVALID_DISTANCE, ~is_finite(distance) | (distance <= 0)),
        (EXCESSIVE_DISTANCE, is_finite(distance) & (distance > F.lit(limits.max_distance_miles))),
        (EXCESSIVE_SPEED, is_finite(distance) & (F.col("average_speed_mph") > F.lit(limits.max_speed_mph))),
        (INVALID_AMOUNT, ~is_finite(amount) | (amount < 0)),
        (INVALID_PASSENGERS, passengers.isNotNull() & (~is_finite(passengers) | (passengers < 0))),
    ]


def measured_trips(trips: DataFrame, period: Period) -> DataFrame:
    """Trips with normalized times, raw time values and measures, before tagging.

    Pickup and dropoff may be text labels (parsed strictly), zone-less wall
    clocks or zoned timestamps; their source values are kept in ``raw_*``.
    Other columns pass through unchanged and in place.
    """
    require_trip_columns(trips)
    types = {field.name: field.dataType for field in trips.schema.fields}
    columns: list[Column] = []
    for name in trips.columns:
        if name in (PICKUP, DROPOFF):
            columns.append(wall_clock(F.col(name), types[name], period.zone).alias(name))
        else:
            columns.append(F.col(name))
    normalized = trips.select(
        *columns,
        F.col(PICKUP).alias("raw_pickup_datetime"),
        F.col(DROPOFF).alias("raw_dropoff_datetime"),
    )
    return trip_measures(normalized, period.zone)


def validate_trips(
    trips: DataFrame,
    period: Period | None = None,
    limits: TripLimits | None = None,
) -> DataFrame:
    """Tag every trip with all rules it breaks, in rule order, dropping no row."""
    period = period or Period()
    limits = limits or TripLimits()
    return tag_rejections(measured_trips(trips, period), trip_rules(period, limits))


def passing_trips(trips: DataFrame, period: Period, rules: list[Rule]) -> DataFrame:
    """The measured trips of the period that pass every one of ``rules``."""
    # Implied by the trip rules, but stated as a plain range on the pickup column
    # so that, for zone-less timestamp input, the scan skips files and row groups
    # outside the period.
    pickup = F.col(PICKUP)
    in_period = pickup.isNotNull() & (pickup >= local_midnight(period.start)) & (pickup < local_midnight(period.end))
    return measured_trips(trips, period).filter(in_period & passes_all(rules))


def accepted_trips(
    trips: DataFrame,
    period: Period | None = None,
    limits: TripLimits | None = None,
) -> DataFrame:
    """The validated trips that break no rule, computed without building reason lists.

    Same rows and columns as ``clean_trips(validate_trips(...))``: the filter is a
    short-circuit conjunction of the rules and the reasons are the empty list.
    """
    period = period or Period()
    limits = limits or TripLimits()
    return passing_trips(trips, period, trip_rules(period, limits)).withColumn(REASONS_COLUMN, empty_reasons())


def rejected_trips(
    trips: DataFrame,
    period: Period | None = None,
    limits: TripLimits | None = None,
    reason: str | None = None,
) -> DataFrame:
    """The validated trips that break any rule (or rule ``reason``), with their reasons.

    Same rows and columns as ``rejected_rows(validate_trips(...), reason)``, but
    the reason list is built only for rows that fail.
    """
    period = period or Period()
    limits = limits or TripLimits()
    rules = trip_rules(period, limits)
    measured = measured_trips(trips, period)
    if reason is None:
        failing = ~passes_all(rules)
    else:
        matching = [failed for name, failed in rules if name == reason]
        failing = F.coalesce(matching[0], F.lit(False)) if matching else F.lit(False)
    return measured.filter(failing).withColumn(REASONS_COLUMN, failed_rules(rules))


def unvalidated_trips(validated: DataFrame) -> DataFrame:
    """Validated trips as they were before validation: source columns with their original time values."""
    raw = {PICKUP: "raw_pickup_datetime", DROPOFF: "raw_dropoff_datetime"}
    return validated.select(*[F.col(raw.get(name, name)).alias(name) for name in source_columns(validated)])


def clean_trips(validated: DataFrame) -> DataFrame:
    """Trips that break no rule."""
    return validated.filter(is_accepted())


def rejected_rows(validated: DataFrame, reason: str | None = None) -> DataFrame:
    """Rows with any rejection reason, or only those carrying ``reason`` (exact match)."""
    return validated.filter(is_rejected(reason=reason))


def out_of_period_trips(validated: DataFrame) -> DataFrame:
    """Trips whose local pickup falls outside the analysis period."""
    return rejected_rows(validated, OUT_OF_PERIOD)


def observation_rules(has_corrupt_marker: bool) -> list[Rule]:
    time_utc = F.col("time_utc")
    temperature = F.col("temperature_2m")
    precipitation = F.col("precipitation")
    rules: list[Rule] = [
        (INVALID_WEATHER_TIME, time_utc.isNull()),
        (NOT_ON_HOUR, time_utc != floor_hour(time_utc)),
        (INVALID_TEMPERATURE, ~is_finite(temperature)),
        (INVALID_PRECIPITATION, ~is_finite(precipitation) | (precipitation < 0)),
    ]
    if has_corrupt_marker:
        rules.append((MALFORMED_ROW, F.col(CORRUPT_COLUMN).isNotNull()))
    return rules


def normalize_observation_times(observations: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Replace the ``time`` label with its wall clock in ``zone``; add raw_time and time_utc.

    With a ``utc_offset_seconds`` column each label is read at its row's fixed
    offset; without one, labels are wall clocks of ``zone``.
    """
    label = F.col("time")
    if "utc_offset_seconds" in observations.columns:
        time_utc = at_fixed_offset(label, "utc_offset_seconds")
    else:
        time_utc = local_to_utc(wall_clock(label, observations.schema["time"].dataType, zone), zone)
    with_instant = observations.withColumns({"raw_time": label.cast(T.StringType()), "time_utc": time_utc})
    return with_instant.withColumn("time", utc_to_local("time_utc", zone))


def validate_observations(observations: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Tag every observation with the rules it breaks, in order, dropping no row.

    Adds raw_time (the label), time_utc (the instant), turns ``time`` into the
    wall clock of ``zone`` and adds rejection_reasons.  Negative temperatures and
    zero precipitation are valid; the weather code is not tested.
    """
    normalized = normalize_observation_times(observations, zone)
    return tag_rejections(normalized, observation_rules(CORRUPT_COLUMN in observations.columns))


def clean_observations(validated: DataFrame) -> DataFrame:
    """Observations that break no rule."""
    return validated.filter(is_accepted())
