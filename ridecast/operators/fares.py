"""Money questions about single trips: refunds and the charges they reverse, and fares out of line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.config import Period, TripLimits
from ridecast.functions.rules import is_finite
from ridecast.operators.validation import INVALID_AMOUNT, accepted_trips, passing_trips, trip_rules

# A refund repeats these values of the trip that it reverses.
SAME_TRIP = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "pu_location_id", "do_location_id"]

LEAST_ROUTE_TRIPS = 20
LIMIT_SPREADS = 3.0  # distances between the quartiles above the upper one
TOLERANCE = 0.001


def match_refunds_to_charges(trips: DataFrame, period: Period, limits: TripLimits) -> DataFrame:
    """How many charges each kind of refund can and does reverse.

    Charges and refunds of the same trip and opposite amounts form a group; in it
    any refund fits any charge, so the smaller number of the two is matched.  One
    aggregation finds that without pairing rows.
    """
    rules = [(name, failed) for name, failed in trip_rules(period, limits) if name != INVALID_AMOUNT]
    amount = F.col("total_amount")
    paid = passing_trips(trips, period, rules).filter(is_finite(amount))
    groups = paid.groupBy(*SAME_TRIP, F.abs(amount).alias("amount")).agg(
        F.count_if(amount < 0).alias("refund_count"), F.count_if(amount >= 0).alias("charge_count")
    )
    return groups.filter("refund_count > 0").select(
        *SAME_TRIP,
        (-F.col("amount")).alias("refund_amount"),
        "refund_count",
        "charge_count",
        F.least("refund_count", "charge_count").alias("reversed_count"),
    )


def without_reversed_trips(trips: DataFrame, matches: DataFrame, period: Period, limits: TripLimits) -> DataFrame:
    """The accepted trips without those that a refund reverses.

    Where only some of a group's charges are reversed, the first in the order of
    their remaining columns go.  Only groups with a reversed charge are sorted.
    """
    accepted = accepted_trips(trips, period, limits)
    keys = [*SAME_TRIP, "total_amount"]
    reversed_groups = matches.filter("reversed_count > 0").select(*SAME_TRIP, (-F.col("refund_amount")).alias("total_amount"), "reversed_count")
    untouched = accepted.join(reversed_groups, keys, "left_anti").select(accepted.columns)
    others = [name for name in trips.columns if name not in keys]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*others))
    touched = accepted.join(reversed_groups, keys).withColumn("place", place).filter("place > reversed_count")
    return untouched.unionByName(touched.select(accepted.columns))


def unusual_fares(accepted: DataFrame, columns: list[str]) -> DataFrame:
    """Trips whose fare is far above what others pay from the same zone to the same zone.

    The limit of a route is its upper quartile plus three times the distance
    between the quartiles.  Routes with few trips have none.
    """
    fares = accepted.filter(is_finite("fare_amount")).select(columns)
    route = ["pu_location_id", "do_location_id"]
    quartiles = F.percentile("fare_amount", [0.25, 0.5, 0.75])
    routes = fares.groupBy(*route).agg(F.count(F.lit(1)).alias("route_trip_count"), quartiles.alias("quartiles"))
    low, middle, high = (F.get("quartiles", F.lit(k)) for k in range(3))
    limited = routes.filter(F.col("route_trip_count") >= LEAST_ROUTE_TRIPS).select(
        *route, "route_trip_count", middle.alias("route_median_fare"), (high + LIMIT_SPREADS * (high - low)).alias("route_fare_limit")
    )
    found = fares.join(limited, route).filter(F.col("fare_amount") > F.col("route_fare_limit") + TOLERANCE)
    return found.select(*columns, "route_trip_count", "route_median_fare", "route_fare_limit")
