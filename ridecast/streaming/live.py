"""Streams that act on time: hourly counts that close, and alerts that end by themselves.

Both read accepted trips in the order in which they happen, so the latest time
seen tells what time it is.  A tick, a row with a time and nothing else, moves
time on when no trips come.

* An hour's count stays open for a grace period after the hour, is then
  published once, and never changes.  Trips reported later go to a side table.
* A zone runs short while the pickups of the last hour outnumber its dropoffs by
  a threshold.  Each event counts at its moment and is taken back an hour later,
  so a zone's state holds one hour of changes, and a timer ends an alert that no
  new event ends.

State lives in the checkpoint folder of each query and outputs in Parquet file
sinks, so a restarted stream neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridecast.functions.times import floor_hour, from_micros, one_hour, to_micros, wall_clock


def _closing(grace_minutes: int) -> Column:
    """When the count of a trip's pickup hour closes."""
    return floor_hour("pickup_utc") + one_hour() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(grace_minutes))


def late_trips(trips: DataFrame, grace_minutes: int = 15) -> DataFrame:
    """Trips that ended, and so were reported, when the count of their pickup hour had closed."""
    return trips.filter(F.col("dropoff_utc") >= _closing(grace_minutes))


def closed_hour_counts(trips: DataFrame, grace_minutes: int = 15) -> DataFrame:
    """Each pickup hour with its trips that were reported in time, once the hour has closed.

    ``trips`` is a stream in order of dropoff_utc.  A trip counts in the window
    of an hour that ends when its pickup hour closes, at its own dropoff or, if
    that is earlier, at the window's start.  That is never more than the grace
    period ahead of the stream, which is the delay of the watermark.
    """
    opening = _closing(grace_minutes) - one_hour()
    in_time = F.col("dropoff_utc") < _closing(grace_minutes)
    seen = F.when(in_time, F.greatest("dropoff_utc", opening)).otherwise(F.col("dropoff_utc"))
    clock = trips.select(F.timestamp_micros(to_micros(seen)).alias("seen"), in_time.alias("in_time"))
    window = F.window("seen", "1 hour", startTime=f"{grace_minutes % 60} minutes")
    counts = clock.withWatermark("seen", f"{grace_minutes} minutes").groupBy(window).agg(F.count_if("in_time").alias("trip_count"))
    start = wall_clock(F.col("window.start"), T.TimestampType(), "UTC")
    hour = start - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(grace_minutes))
    return counts.filter("trip_count > 0").select(hour.alias("pickup_hour"), "trip_count")


def hourly_report(closed: DataFrame, late: DataFrame) -> DataFrame:
    """The published counts with the number of late trips of each hour."""
    late_hours = late.groupBy(floor_hour("pickup_utc").alias("pickup_hour")).agg(F.count(F.lit(1)).alias("late_count"))
    counts = [F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in ("trip_count", "late_count")]
    return closed.join(late_hours, "pickup_hour", "full").select("pickup_hour", *counts)


def zone_events(trips: DataFrame) -> DataFrame:
    """Each trip as a pickup (1) in one zone and a dropoff (-1) in another: zone_id, at_utc, change."""
    pickup = F.struct(F.col("pu_location_id").alias("zone_id"), F.col("pickup_utc").alias("at_utc"), F.lit(1).alias("change"))
    dropoff = F.struct(F.col("do_location_id").alias("zone_id"), F.col("dropoff_utc").alias("at_utc"), F.lit(-1).alias("change"))
    return trips.select(F.inline(F.array(pickup, dropoff)))


STATE = "times array<long>, changes array<long>, shortage long, raised long, peak long"
ALERT = "zone_id int, raised long, cleared long, peak_shortage long"
MINUTE = 60_000_000


def _watch_zone(threshold: int, minutes: int) -> Callable[[tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Follow one zone: all changes before the present moment are final and are worked off in order."""

    def watch(key: tuple, events: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times, changes, shortage, raised, peak = state.get if state.exists else ((), (), 0, None, 0)
        pending = dict(zip(times, changes, strict=True))
        for part in events:
            for at, change in part.groupby("at")["change"].sum().items():
                for moment, value in ((at, change), (at + minutes * MINUTE, -change)):
                    pending[moment] = pending.get(moment, 0) + int(value)
        now = state.getCurrentWatermarkMs() * 1000
        alerts = []
        for moment in sorted(at for at in pending if at < now):
            shortage += pending.pop(moment)
            if shortage >= threshold:
                if raised is None:
                    raised, peak = moment, shortage
                    alerts.append((key[0], raised, None, None))
                peak = max(peak, shortage)
            elif raised is not None:
                alerts.append((key[0], raised, moment, peak))
                raised = None
        if pending:
            state.update((list(pending), list(pending.values()), shortage, raised, peak))
            state.setTimeoutTimestamp(max(min(pending), now) // 1000 + 1)
        elif state.exists:
            state.remove()
        if alerts:
            yield pd.DataFrame(alerts, columns=["zone_id", "raised", "cleared", "peak_shortage"]).astype("Int64")

    return watch


def shortage_alerts(events: DataFrame, threshold: int = 5, minutes: int = 60) -> DataFrame:
    """Alerts of zones in which pickups outnumber dropoffs: one row when raised, one when cleared.

    ``events`` is a stream of :func:`zone_events` in order of at_utc.  The row of
    a raised alert has no cleared_at and no peak_shortage yet.
    """
    at = to_micros("at_utc")
    timed = events.select("zone_id", "change", at.alias("at"), F.timestamp_micros(at).alias("clock"))
    watched = (
        timed.withWatermark("clock", "1 second")
        .groupBy("zone_id")
        .applyInPandasWithState(_watch_zone(threshold, minutes), ALERT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
    raised, cleared = from_micros("raised").alias("raised_at"), from_micros("cleared").alias("cleared_at")
    return watched.select("zone_id", raised, cleared, "peak_shortage")
