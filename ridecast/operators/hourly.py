"""Per-hour demand and weather: fair wet/dry comparisons that count empty hours.

Trip counts per pickup hour come from a partial aggregation of the accepted
trips (one row per hour leaves each task), then join a calendar of the period's
hours and the hourly readings, both sized by the period, not by the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.config import Period
from ridecast.functions.times import floor_hour
from ridecast.operators.checks import period_hours, require_unique_hours
from ridecast.operators.enrich import bounded_broadcast, hourly_readings
from ridecast.operators.reports import DRY, WET, weather_category


def trips_per_hour(accepted_trips: DataFrame) -> DataFrame:
    """Accepted trips per UTC pickup hour: pickup_hour, trip_count."""
    return accepted_trips.groupBy(floor_hour("pickup_utc").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def hourly_trip_weather_series(
    accepted_trips: DataFrame,
    accepted_obs: DataFrame,
    period: Period,
    *,
    hours: int | None = None,
) -> DataFrame:
    """One row per hour of the period with its trip count and weather.

    Columns: hour_utc, hour_local, trip_count (0 without trips),
    temperature_2m (stamped at the hour), precipitation (stamped an hour later)
    and weather_category.  Raises when accepted observation instants repeat.
    """
    if hours is None:
        hours = require_unique_hours(accepted_obs)
    calendar = period_hours(accepted_trips.sparkSession, period)
    counts = trips_per_hour(accepted_trips)
    readings = bounded_broadcast(
        hourly_readings(accepted_obs).select(F.col("hour").alias("_reading_hour"), "temperature_2m", "precipitation"),
        2 * hours,
    )
    with_counts = calendar.join(counts, calendar.hour_utc == counts.pickup_hour, "left")
    with_weather = with_counts.join(readings, with_counts.hour_utc == readings._reading_hour, "left")
    return with_weather.select(
        "hour_utc",
        "hour_local",
        F.coalesce(F.col("trip_count"), F.lit(0)).cast(T.LongType()).alias("trip_count"),
        "temperature_2m",
        "precipitation",
        weather_category().alias("weather_category"),
    )


def _rates(frame: DataFrame, keys: list) -> DataFrame:
    return (
        frame.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("hour_count"), F.sum("trip_count").cast(T.LongType()).alias("trip_count"))
        .withColumn("trips_per_hour", F.col("trip_count") / F.col("hour_count"))
    )


def trips_per_wet_dry_hour(series: DataFrame) -> DataFrame:
    """Per weather class: hours, trips and trips per hour, counting hours without trips."""
    return _rates(series, ["weather_category"]).orderBy("weather_category")


def day_type() -> Column:
    """'weekend' or 'weekday' of an hour of the series."""
    weekend = F.dayofweek(F.to_date("hour_local")).isin(1, 7)
    return F.when(weekend, F.lit("weekend")).otherwise(F.lit("weekday"))


def wet_dry_rates_by_hour_of_day(series: DataFrame) -> DataFrame:
    """Trips per hour by weather class within each local hour of day and weekday/weekend."""
    keyed = series.select(
        day_type().alias("day_type"),
        F.hour("hour_local").cast(T.IntegerType()).alias("hour_of_day"),
        "weather_category",
        "trip_count",
    )
    return _rates(keyed, ["day_type", "hour_of_day", "weather_category"]).orderBy(
        "day_type", "hour_of_day", "weather_category"
    )


def adjusted_weather_effect(series: DataFrame) -> DataFrame:
    """Per month, demand in wet hours against dry hours of the same day type and hour of day.

    Rain falls at some hours more than at others, so plain means would mix the
    weather with the time of day.  Wet and dry rates are taken within each group
    of like hours that has both, then averaged with the group's hours as weight.
    Columns: month_start, compared_hour_count, wet_trips_per_hour,
    dry_trips_per_hour and wet_dry_ratio (null when dry hours have no trips).
    """
    wet, dry = F.col("weather_category") == WET, F.col("weather_category") == DRY
    groups = (
        series.filter(wet | dry)
        .groupBy(
            F.trunc(F.to_date("hour_local"), "month").alias("month_start"), day_type().alias("day_type"), F.hour("hour_local").alias("hour")
        )
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.avg(F.when(wet, F.col("trip_count"))).alias("wet_rate"),
            F.avg(F.when(dry, F.col("trip_count"))).alias("dry_rate"),
        )
        .filter(F.col("wet_rate").isNotNull() & F.col("dry_rate").isNotNull())
    )
    months = groups.groupBy("month_start").agg(
        F.sum("hours").alias("compared_hour_count"),
        (F.sum(F.col("hours") * F.col("wet_rate")) / F.sum("hours")).alias("wet_trips_per_hour"),
        (F.sum(F.col("hours") * F.col("dry_rate")) / F.sum("hours")).alias("dry_trips_per_hour"),
    )
    return months.withColumn("wet_dry_ratio", F.try_divide("wet_trips_per_hour", "dry_trips_per_hour"))


def zone_supply_balance(accepted_trips: DataFrame, period: Period) -> DataFrame:
    """Pickups against dropoffs per taxi zone, weekday (1 Monday to 7 Sunday) and hour of day.

    Each trip takes a taxi from its pickup zone and brings one to its dropoff
    zone.  Rates are per hour of the period on that weekday and hour, with or
    without trips; ``surplus_per_hour`` is negative where taxis run short.
    Dropoffs after the period do not count.  Weekdays and hours come from the
    period's calendar, so trips need no time zone conversion.
    """
    calendar = period_hours(accepted_trips.sparkSession, period).select(
        "hour_utc",
        (F.weekday("hour_local") + 1).alias("day_of_week"),
        F.hour("hour_local").alias("hour_of_day"),
    )
    slots = calendar.groupBy("day_of_week", "hour_of_day").agg(F.count(F.lit(1)).alias("hour_count"))
    pickup = F.struct(F.col("pu_location_id").alias("zone_id"), F.col("pickup_utc").alias("at"), F.lit(1).alias("pickup"))
    dropoff = F.struct(F.col("do_location_id").alias("zone_id"), F.col("dropoff_utc").alias("at"), F.lit(0).alias("pickup"))
    events = accepted_trips.select(F.inline(F.array(pickup, dropoff))).withColumn("hour_utc", floor_hour("at"))
    counts = (
        events.join(calendar, "hour_utc")
        .groupBy("zone_id", "day_of_week", "hour_of_day")
        .agg(F.sum("pickup").alias("pickup_count"), F.sum(1 - F.col("pickup")).alias("dropoff_count"))
    )
    return counts.join(slots, ["day_of_week", "hour_of_day"]).select(
        "zone_id",
        "day_of_week",
        "hour_of_day",
        "hour_count",
        "pickup_count",
        "dropoff_count",
        (F.col("pickup_count") / F.col("hour_count")).alias("pickups_per_hour"),
        (F.col("dropoff_count") / F.col("hour_count")).alias("dropoffs_per_hour"),
        ((F.col("dropoff_count") - F.col("pickup_count")) / F.col("hour_count")).alias("surplus_per_hour"),
    )
