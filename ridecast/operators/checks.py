"""Table-level checks on the hourly observation series, with gates that raise.

Each check returns its violations as a DataFrame, so it can be reported, and a
thin gate turns a non-empty result into an exception before anything is
written.  Hours are compared as UTC instants, so the repeated local hour of the
autumn clock change is two different hours and the skipped spring hour is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.config import Period
from ridecast.functions.times import local_midnight, local_to_utc, one_hour, utc_to_local


class CalendarGapError(ValueError):
    """Some hour of the period lacks an instant or an interval observation."""


class DuplicateHourError(ValueError):
    """Two accepted observations share one instant; an hourly join would multiply trips."""


class EmptyObservationsError(ValueError):
    """There are no accepted observations at all."""


def period_bounds_utc(period: Period) -> tuple:
    """UTC instants of the local midnights that open and close the period."""
    return (
        local_to_utc(local_midnight(period.start), period.zone),
        local_to_utc(local_midnight(period.end), period.zone),
    )


def period_hours(spark: SparkSession, period: Period) -> DataFrame:
    """Every whole UTC hour from the start date's local midnight up to the end's.

    Days with a clock change have 23 or 25 hours.  The calendar has one row per
    hour of the period, a size fixed by the period alone (8,784 rows a year).
    Columns: hour_utc, hour_local.
    """
    start_utc, end_utc = period_bounds_utc(period)
    hours = F.explode(F.sequence(start_utc, end_utc - one_hour(), one_hour())).alias("hour_utc")
    return spark.range(1).select(hours).withColumn("hour_local", utc_to_local("hour_utc", period.zone))


def require_observations(accepted: DataFrame) -> None:
    """Gate: raise when there is no accepted observation at all."""
    if accepted.isEmpty():
        raise EmptyObservationsError("No observation was accepted, so the period has no weather at all.")


def calendar_gaps(accepted: DataFrame, period: Period, *, require_rows: bool = True) -> DataFrame:
    """Pickup hours of the period lacking an instant or an interval observation.

    'instant': no accepted observation stamped at the hour; 'interval': none
    stamped one hour later, which would carry that hour's precipitation.  Both
    name the pickup hour.  Extra observation hours are ignored.  Columns:
    gap_kind, pickup_hour_utc, pickup_hour_local.
    """
    if require_rows:
        require_observations(accepted)
    hours = period_hours(accepted.sparkSession, period)
    observed = accepted.select(F.col("time_utc").alias("observed_utc"))
    instant = hours.join(observed, hours.hour_utc == observed.observed_utc, "left_anti")
    interval = hours.join(observed, (hours.hour_utc + one_hour()) == observed.observed_utc, "left_anti")
    columns = [F.col("hour_utc").alias("pickup_hour_utc"), F.col("hour_local").alias("pickup_hour_local")]
    return instant.select(F.lit("instant").alias("gap_kind"), *columns).unionByName(
        interval.select(F.lit("interval").alias("gap_kind"), *columns)
    )


def require_full_calendar(accepted: DataFrame, period: Period) -> None:
    """Gate: raise :class:`CalendarGapError` when the period has any gap."""
    gaps = calendar_gaps(accepted, period)
    total, first = gaps.agg(F.count("*"), F.min(F.struct("pickup_hour_local", "gap_kind"))).first()
    if total:
        raise CalendarGapError(f"{total} readings are missing, first the {first.gap_kind} one of {first.pickup_hour_local}")


def duplicate_hours(accepted: DataFrame) -> DataFrame:
    """Instants held by more than one accepted observation: time_utc, row_count.

    Identical and conflicting repeats both count; nothing is deduplicated.
    """
    counts = accepted.groupBy("time_utc").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col("row_count") > 1)


def require_unique_hours(accepted: DataFrame) -> int:
    """Gate: raise :class:`DuplicateHourError` on a repeated instant.

    Returns the number of distinct observation hours, measured by the same job,
    which bounds the size of the hourly readings table that joins use.
    """
    per_hour = accepted.groupBy("time_utc").agg(F.count(F.lit(1)).alias("n"))
    stats = per_hour.agg(F.count(F.lit(1)).alias("hours"), F.max("n").alias("most")).first()
    if stats is not None and stats.most is not None and stats.most > 1:
        raise DuplicateHourError(f"An hour has {stats.most} accepted observations; trips could match each of them.")
    return int(stats.hours) if stats is not None else 0
