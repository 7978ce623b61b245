"""Demand over time: taxis in use, demand through wet and dry spells, and a forecast per zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.config import Period
from ridecast.functions.times import elapsed_seconds, floor_hour, local_midnight, local_to_utc, one_hour, to_micros, utc_to_local
from ridecast.operators.checks import period_hours
from ridecast.operators.hourly import day_type

FORECAST_DAYS = 7


def taxis_on_the_road(accepted_trips: DataFrame, period: Period) -> DataFrame:
    """Per hour of the period the most trips under way at once, when that was first so, and their average.

    Trips become changes of one at their start and end, added up per moment.  A
    running total over the hours, a small table, gives the trips under way when
    an hour opens; within each hour a second one gives every moment's number, so
    no task has to go through all trips in order.
    """
    start = F.struct(F.col("pickup_utc").alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("dropoff_utc").alias("at"), F.lit(-1).alias("change"))
    calendar = period_hours(accepted_trips.sparkSession, period)
    # A change of zero makes the start of every hour a moment of its own.
    openings = calendar.select(F.col("hour_utc").alias("at"), F.lit(0).alias("change"))
    moments = (
        accepted_trips.select(F.inline(F.array(start, end)))
        .unionByName(openings)
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumn("hour_utc", floor_hour("at"))
    )
    left = 3600 - elapsed_seconds("hour_utc", "at")
    hours = moments.groupBy("hour_utc").agg(F.sum("change").alias("change"), F.sum(F.col("change") * left).alias("seconds"))
    before = F.sum("change").over(Window.orderBy("hour_utc").rowsBetween(Window.unboundedPreceding, -1))
    opened = hours.select("hour_utc", "seconds", F.coalesce(before, F.lit(0)).alias("open"))
    within = F.sum("change").over(Window.partitionBy("hour_utc").orderBy("at"))
    peaks = moments.select("hour_utc", "at", within.alias("more")).groupBy("hour_utc").agg(
        F.max("more").alias("more"), F.max_by("at", F.struct("more", -to_micros("at"))).alias("peak_at")
    )
    return calendar.join(opened, "hour_utc").join(peaks, "hour_utc").select(
        "hour_utc",
        (F.col("open") + F.col("more")).alias("peak_trips"),
        "peak_at",
        (F.col("open") + F.col("seconds") / 3600).alias("average_trips"),
    )


def demand_by_weather_spell(series: DataFrame) -> DataFrame:
    """Each run of hours with the same weather class: its trips against what is usual for its days and hours.

    ``series`` has one row per hour of a period, so its order is found in one task.
    """
    in_time = Window.orderBy("hour_utc")
    usual = F.avg("trip_count").over(Window.partitionBy(day_type(), F.hour("hour_local")))
    begins = ~F.lag("weather_category").over(in_time).eqNullSafe(F.col("weather_category"))
    hours = series.withColumn("usual", usual).withColumn("begins", begins.cast("int"))
    spells = hours.withColumn("spell", F.sum("begins").over(in_time)).groupBy("spell", "weather_category")
    return spells.agg(
        F.min("hour_utc").alias("start_utc"),
        F.count(F.lit(1)).alias("hour_count"),
        F.sum("precipitation").alias("precipitation"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("usual").alias("usual_trip_count"),
    ).select(
        "start_utc",
        "weather_category",
        "hour_count",
        "precipitation",
        "trip_count",
        "usual_trip_count",
        F.try_divide("trip_count", "usual_trip_count").alias("demand_ratio"),
    )


def forecast_zone_demand(accepted_trips: DataFrame, period: Period, start: str) -> DataFrame:
    """Pickups per zone and hour of the week from ``start``, predicted from the trips before it.

    The prediction is the zone's mean at the same weekday and hour of day, local
    time, since the period's start; hours without trips count.  The actual
    pickups stand beside it.
    """
    spark = accepted_trips.sparkSession
    end = (date.fromisoformat(start) + timedelta(days=FORECAST_DAYS)).isoformat()
    first, last = (local_to_utc(local_midnight(day), period.zone) for day in (start, end))
    slot = [F.weekday("hour_local").alias("weekday"), F.hour("hour_local").alias("hour")]
    counts = accepted_trips.groupBy(F.col("pu_location_id").alias("zone_id"), floor_hour("pickup_utc").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("pickups")
    )
    learned = counts.filter(F.col("hour_utc") < first).withColumn("hour_local", utc_to_local("hour_utc", period.zone))
    totals = learned.groupBy("zone_id", *slot).agg(F.sum("pickups").alias("pickups"))
    known = period_hours(spark, Period(period.start, start, period.zone)).groupBy(*slot).agg(F.count(F.lit(1)).alias("hours"))
    means = totals.join(known, ["weekday", "hour"]).select("zone_id", "weekday", "hour", (F.col("pickups") / F.col("hours")).alias("mean"))

    week = F.explode(F.sequence(first, last - one_hour(), one_hour())).alias("hour_utc")
    hours = totals.select("zone_id").distinct().select("zone_id", week).withColumn("hour_local", utc_to_local("hour_utc", period.zone))
    predicted = hours.select("zone_id", "hour_utc", *slot).join(means, ["zone_id", "weekday", "hour"], "left")
    return predicted.join(counts, ["zone_id", "hour_utc"], "left").select(
        "zone_id",
        "hour_utc",
        F.coalesce("pickups", F.lit(0)).cast("long").alias("actual_pickups"),
        F.coalesce("mean", F.lit(0.0)).alias("predicted_pickups"),
    )
