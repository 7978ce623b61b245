"""Summaries and data-quality reports as DataFrames.

Every report is a grouped aggregate with a handful of groups (3 weather
classes, 24 hours, at most ten reasons), so Spark's partial aggregation reduces
each task's rows to a few before the shuffle: a hot group, however large,
costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.config import Period, TripLimits
from ridecast.functions.rules import REASONS_COLUMN, is_finite, passes_all
from ridecast.operators.validation import INVALID_AMOUNT, OUT_OF_PERIOD, passing_trips, trip_rules

# Precipitation classes.
UNKNOWN = "Unknown"
WET = "Precipitation"
DRY = "No precipitation"


def weather_category(precipitation: Column | str = "precipitation") -> Column:
    """'Unknown' for a missing reading, 'Precipitation' above zero, else 'No precipitation'."""
    value = F.col(precipitation) if isinstance(precipitation, str) else precipitation
    return F.when(value.isNull(), F.lit(UNKNOWN)).when(value > 0, F.lit(WET)).otherwise(F.lit(DRY))


def summary_by_weather(enriched: DataFrame) -> DataFrame:
    """Trip count and mean amount and distance (half up, 2 decimals) per precipitation class."""
    return (
        enriched.groupBy(weather_category().alias("weather_category"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.round(F.avg("total_amount"), 2).alias("average_total_amount"),
            F.round(F.avg("trip_distance"), 2).alias("average_trip_distance"),
        )
        .orderBy("weather_category")
    )


def summary_by_hour(enriched: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips per local pickup hour of day, totalled over all dates; empty hours absent."""
    return (
        enriched.groupBy(F.hour(pickup).cast(T.IntegerType()).alias("pickup_hour_of_day"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("pickup_hour_of_day")
    )


def reason_counts(validated: DataFrame, reasons: str = REASONS_COLUMN) -> DataFrame:
    """Rows per rejection reason; a row with several reasons adds to each."""
    rejected = validated.filter(F.size(reasons) > 0)
    return (
        rejected.select(F.explode(reasons).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("reason")
    )


def rule_counts(measured: DataFrame, rules: list) -> DataFrame:
    """Rows failing each rule, straight from the rule tests: reason, count.

    Same result as :func:`reason_counts` over the tagged table, but one partial
    aggregation of booleans with no reason lists built or exploded.  Rules that
    no row fails are absent.
    """
    names = [name for name, _ in rules]
    counts = measured.agg(*[F.count_if(F.coalesce(failed, F.lit(False))).cast(T.LongType()).alias(name) for name, failed in rules])
    return (
        counts.unpivot([], names, "reason", "count")
        .filter(F.col("count") > 0)
        .orderBy("reason")
    )


def _count_if(condition: Column) -> Column:
    return F.count_if(condition).cast(T.LongType())


def quality_row(validated: DataFrame, source: str, *, with_out_of_period: bool) -> DataFrame:
    """One row of raw, accepted, rejected (and out-of-period) counts for a validated table."""
    reasons = F.col(REASONS_COLUMN)
    out_of_period = _count_if(F.array_contains(reasons, OUT_OF_PERIOD)) if with_out_of_period else F.lit(None)
    return validated.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("raw_count"),
        _count_if(F.size(reasons) == 0).alias("accepted_count"),
        _count_if(F.size(reasons) > 0).alias("rejected_count"),
        out_of_period.cast(T.LongType()).alias("out_of_period_count"),
    )


def rule_quality_row(measured: DataFrame, rules: list, source: str, out_of_period_rule: str | None) -> DataFrame:
    """Raw, accepted, rejected (and one rule's) counts straight from the rule tests."""
    failed = dict(rules)
    out_of_period = (
        _count_if(F.coalesce(failed[out_of_period_rule], F.lit(False))) if out_of_period_rule else F.lit(None)
    )
    counts = measured.agg(
        F.count(F.lit(1)).alias("raw_count"),
        _count_if(passes_all(rules)).alias("accepted_count"),
        out_of_period.cast(T.LongType()).alias("out_of_period_count"),
    )
    return counts.select(
        F.lit(source).alias("source"),
        "raw_count",
        "accepted_count",
        (F.col("raw_count") - F.col("accepted_count")).alias("rejected_count"),
        "out_of_period_count",
    )


def quality_counts(validated_trips: DataFrame, validated_obs: DataFrame) -> DataFrame:
    """Raw, accepted and rejected rows per source, plus out-of-period trips."""
    trips = quality_row(validated_trips, "trips", with_out_of_period=True)
    observations = quality_row(validated_obs, "observations", with_out_of_period=False)
    return trips.unionByName(observations)


def coverage_percent(enriched_count: Column, unmatched_count: Column) -> Column:
    """100 × (1 − unmatched ÷ enriched), half up to 4 decimals; null with no trips."""
    share = F.try_divide(unmatched_count.cast(T.DoubleType()), enriched_count.cast(T.DoubleType()))
    return F.round(F.lit(100.0) * (F.lit(1.0) - share), 4)


def match_coverage(enriched: DataFrame) -> DataFrame:
    """Enriched count, trips without instant reading or precipitation, matched percentage."""
    counts = enriched.agg(
        F.count(F.lit(1)).alias("enriched_count"),
        _count_if(F.col("temperature_2m").isNull()).alias("unmatched_count"),
        _count_if(F.col("precipitation").isNull()).alias("missing_precipitation_count"),
    )
    return counts.withColumn(
        "coverage_percent", coverage_percent(F.col("enriched_count"), F.col("unmatched_count"))
    )


def unmatched_trips(enriched: DataFrame) -> DataFrame:
    """Enriched trips missing their instant reading, their precipitation, or both."""
    missing_instant = F.col("temperature_2m").isNull()
    missing_interval = F.col("precipitation").isNull()
    keep = [c for c in enriched.columns if c not in ("temperature_2m", "weather_code", "precipitation", "precipitation_interval_start")]
    return enriched.filter(missing_instant | missing_interval).select(
        *keep, missing_instant.alias("missing_instant"), missing_interval.alias("missing_interval")
    )


def peak_and_trough_hours(by_hour: DataFrame) -> DataFrame:
    """Busiest and quietest hours of day, every tied hour listed.

    The input has at most 24 rows (one per hour of day), so ranking it in a single
    window partition is bounded work.
    """
    whole = Window.partitionBy(F.lit(0))
    ranked = by_hour.select(
        "pickup_hour_of_day",
        "trip_count",
        F.max("trip_count").over(whole).alias("_most"),
        F.min("trip_count").over(whole).alias("_least"),
    )
    busiest = ranked.filter(F.col("trip_count") == F.col("_most")).select(F.lit("busiest").alias("rank_kind"), "pickup_hour_of_day", "trip_count")
    quietest = ranked.filter(F.col("trip_count") == F.col("_least")).select(F.lit("quietest").alias("rank_kind"), "pickup_hour_of_day", "trip_count")
    return busiest.unionByName(quietest).orderBy("rank_kind", "pickup_hour_of_day")


def daily_revenue_and_refunds(trips: DataFrame, period: Period, limits: TripLimits) -> DataFrame:
    """Charged, refunded and net amounts per local pickup date.

    A refund is a trip with a negative amount and no other fault; validation
    rejects it, yet it lowers the day's revenue.  Refunds belong to their own
    row's date and are not matched to the trips that they reverse.
    """
    rules = [(name, failed) for name, failed in trip_rules(period, limits) if name != INVALID_AMOUNT]
    amount = F.col("total_amount")
    paid = passing_trips(trips, period, rules).filter(is_finite(amount))
    days = paid.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        _count_if(amount >= 0).alias("charge_count"),
        F.sum(F.when(amount >= 0, amount).otherwise(0.0)).alias("charged_amount"),
        _count_if(amount < 0).alias("refund_count"),
        F.sum(F.when(amount < 0, amount).otherwise(0.0)).alias("refunded_amount"),
    )
    return days.withColumn("net_amount", F.col("charged_amount") + F.col("refunded_amount"))
