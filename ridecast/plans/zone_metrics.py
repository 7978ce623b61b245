"""Lasting trip metrics per day and pickup zone, kept up to date from new trips only.

Every delivery of trips, a batch with a name, leaves its share of the metrics: a
row per pickup date and zone with the number of trips, the exact sum of their
amounts, and KLL quantile sketches of amounts and durations.  Shares merge, so
any period is answered from them without reading a trip again.  A batch that is
delivered again replaces its share.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.config import Period, TripLimits
from ridecast.functions.rules import passes_all
from ridecast.operators.validation import OUT_OF_PERIOD, measured_trips, trip_rules

# Ranks are off by about 0.3 percent at this size, and exact up to this many trips.
SKETCH_SIZE = 1000

SHARE = (
    "pickup_date date, pu_location_id int, trip_count long, total_amount decimal(38,10), amounts binary, durations binary"
)


def store_batch(trips: DataFrame, path: str, batch: str, limits: TripLimits | None = None, zone: str | None = None) -> None:
    """Replace the share of the batch of this name in the metrics at ``path``.

    Trips count if they break no rule but that on the period.
    """
    period = Period(zone=zone or Period().zone)
    rules = [(name, failed) for name, failed in trip_rules(period, limits or TripLimits()) if name != OUT_OF_PERIOD]
    accepted = measured_trips(trips, period).filter(passes_all(rules))
    share = accepted.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        # Sums of decimals do not depend on their order.
        F.sum(F.col("total_amount").cast("decimal(28,10)")).alias("total_amount"),
        F.kll_sketch_agg_double("total_amount", SKETCH_SIZE).alias("amounts"),
        F.kll_sketch_agg_double("trip_duration_seconds", SKETCH_SIZE).alias("durations"),
    )
    share.hint("rebalance").write.mode("overwrite").parquet(f"{path}/batch={quote(batch, safe='')}")


def zone_metrics(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """The period's trips per pickup zone from the stored shares alone: count, amount, medians and 90th percentiles."""
    day = F.col("pickup_date")
    shares = spark.read.schema(SHARE).parquet(path)
    shares = shares.filter((day >= F.lit(period.start).cast("date")) & (day < F.lit(period.end).cast("date")))
    merged = shares.groupBy("pu_location_id").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_amount").cast("double").alias("total_amount"),
        F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("amounts"),
        F.kll_merge_agg_double("durations", SKETCH_SIZE).alias("durations"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_double(f"{name}s", F.lit(rank / 100)).alias(f"{name}_p{rank}")
        for name in ("amount", "duration")
        for rank in (50, 90)
    ]
    return merged.select("pu_location_id", "trip_count", "total_amount", *quantiles)
