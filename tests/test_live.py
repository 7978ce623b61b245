"""Streams that act on time, over a few trips made up for the test that arrive in two files."""

from datetime import datetime

from pyspark.sql import functions as F

from ridecast.streaming import live
from ridecast.streaming.trips import append_files, file_stream, run_to_completion


def at(clock):
    return datetime.fromisoformat(f"2024-05-06 {clock}")


def test_hours_close_once_and_late_trips_go_aside(spark, scratch):
    folder = str(scratch / "closing")
    parts = [
        [("10:05", "10:20"), ("10:50", "11:14:59"), ("10:10", "11:15"), ("11:05", "11:15")],
        [("10:40", "11:30"), ("11:30", "11:50"), (None, "14:00")],  # the last row is a tick
    ]
    schema = "pickup_utc timestamp_ntz, dropoff_utc timestamp_ntz"
    published = []
    for part in parts:
        rows = [tuple(at(clock) if clock else None for clock in row) for row in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/trips")
        trips = file_stream(spark, f"{folder}/trips", spark.read.parquet(f"{folder}/trips").schema)
        counts = append_files(live.closed_hour_counts(trips), f"{folder}/hours", f"{folder}/state/hours")
        run_to_completion([counts, append_files(live.late_trips(trips), f"{folder}/late", f"{folder}/state/late")])
        published.append(spark.read.schema("pickup_hour timestamp_ntz, trip_count long").parquet(f"{folder}/hours"))
    assert {tuple(row) for row in published[-1].collect()} == {(at("10:00"), 2), (at("11:00"), 2)}
    late = spark.read.parquet(f"{folder}/late")
    assert {row.dropoff_utc for row in late.collect()} == {at("11:15"), at("11:30")}
    report = live.hourly_report(published[-1], late).collect()
    assert {tuple(row) for row in report} == {(at("10:00"), 2, 2), (at("11:00"), 2, 0)}


def test_an_alert_is_raised_early_and_ends_without_an_event(spark, scratch):
    folder = str(scratch / "alerts")
    parts = [
        [("08:00", 1), ("08:10", 1), ("08:10", 1), ("08:20", -1), ("08:30", 0)],
        [("08:30", 1), ("08:40", 1), ("13:00", 0)],
    ]
    seen = []
    for part in parts:
        rows = spark.createDataFrame([(7, at(clock), change) for clock, change in part], "zone_id int, at_utc timestamp_ntz, change int")
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/events")
        events = file_stream(spark, f"{folder}/events", rows.schema)
        run_to_completion([append_files(live.shortage_alerts(events, threshold=3), f"{folder}/alerts", f"{folder}/state")])
        found = spark.read.parquet(f"{folder}/alerts").orderBy("raised_at", F.col("cleared_at").asc_nulls_first())
        seen.append([tuple(row)[1:] for row in found.collect()])
    first, second = (at("08:10"), None, None), (at("08:30"), None, None)
    assert seen == [[first, (at("08:10"), at("08:20"), 3)], [first, (at("08:10"), at("08:20"), 3), second, (at("08:30"), at("09:10"), 4)]]
