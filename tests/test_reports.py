import math
from collections import Counter
from datetime import datetime

import pytest

from ridecast.config import Period, TripLimits
from ridecast.operators import duplicates, reports, validation
from support import bag


def test_summaries_match_sums_in_python(new_york):
    """Sixty trips over three nights; both summaries use the wall clock as it is written, whatever the session zone."""
    rain = [None, 0.0, 0.25, 0.0, 6.0]
    trips = [(datetime(2024, 1, 25 + k % 3, 7 * k % 24, k % 60), 1.0 + k, 8.0 + 3 * k, rain[k % 5]) for k in range(60)]
    frame = new_york.createDataFrame(trips, "tpep_pickup_datetime timestamp_ntz, trip_distance double, total_amount double, precipitation double")
    classes = {"Unknown": [], "No precipitation": [], "Precipitation": []}
    for trip in trips:
        classes["Unknown" if trip[3] is None else "Precipitation" if trip[3] else "No precipitation"].append(trip)
    for row in reports.summary_by_weather(frame).collect():
        group = classes.pop(row.weather_category)
        assert row.trip_count == len(group)
        assert row.average_total_amount == pytest.approx(sum(t[2] for t in group) / len(group), abs=0.006)
        assert row.average_trip_distance == pytest.approx(sum(t[1] for t in group) / len(group), abs=0.006)
    assert not classes
    assert dict(map(tuple, reports.summary_by_hour(frame).collect())) == Counter(trip[0].hour for trip in trips)


def test_peak_and_trough_list_ties(spark):
    frame = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, 5), (5, 7)], "pickup_hour_of_day int, trip_count long")
    got = [tuple(r) for r in reports.peak_and_trough_hours(frame).collect()]
    assert got == [("busiest", 2, 9), ("busiest", 3, 9), ("quietest", 1, 5), ("quietest", 4, 5)]
    single = spark.createDataFrame([(7, 3)], "pickup_hour_of_day int, trip_count long")
    assert [tuple(r) for r in reports.peak_and_trough_hours(single).collect()] == [("busiest", 7, 3), ("quietest", 7, 3)]


def test_coverage_is_null_without_trips(spark):
    empty = spark.createDataFrame([], "temperature_2m double, precipitation double")
    row = reports.match_coverage(empty).first()
    assert (row.enriched_count, row.unmatched_count, row.coverage_percent) == (0, 0, None)
    some = spark.createDataFrame([(1.0, None), (None, 1.0), (2.0, 0.0)], "temperature_2m double, precipitation double")
    row = reports.match_coverage(some).first()
    assert (row.unmatched_count, row.missing_precipitation_count, row.coverage_percent) == (1, 1, 66.6667)


def test_rule_counts_equal_exploded_reasons(spark, odd):
    trips = spark.read.parquet(f"{odd}/taxi_trips.parquet")
    rules = validation.trip_rules(Period(), TripLimits())
    fast = reports.rule_counts(validation.measured_trips(trips, Period()), rules).collect()
    slow = reports.reason_counts(validation.validate_trips(trips)).collect()
    assert [tuple(r) for r in fast] == [tuple(r) for r in slow]
    quality = reports.rule_quality_row(validation.measured_trips(trips, Period()), rules, "trips", validation.OUT_OF_PERIOD).first()
    tagged = reports.quality_row(validation.validate_trips(trips), "trips", with_out_of_period=True).first()
    assert quality.asDict() == tagged.asDict()
    assert quality.accepted_count + quality.rejected_count == quality.raw_count


def test_duplicate_rows_treat_nan_and_null_as_equal(spark):
    rows = [(1, math.nan, None), (1, math.nan, None), (1, 0.0, None), (2, 1.0, "a"), (2, 1.0, "a"), (2, 1.0, "a"), (3, 1.0, "b")]
    frame = spark.createDataFrame(rows, "k int, x double, s string")
    got = bag(duplicates.duplicate_rows(frame).collect())
    assert got == bag([(1, math.nan, None, 2), (2, 1.0, "a", 3)])


def test_reference_conflicts(spark):
    rows = [("T1", 1.0), ("T1", 1.0), ("T2", 1.0), ("T2", 2.0), ("T2", 2.0), ("T3", 5.0), ("t1", 1.0)]
    frame = spark.createDataFrame(rows, "trip_ref string, total_amount double")
    got = sorted(tuple(r) for r in duplicates.reference_conflicts(frame, "trip_ref").collect())
    assert got == [("T1", 2, 1), ("T2", 3, 2)]


def test_resend_conflicts_and_merge(spark):
    schema = "time_utc timestamp_ntz, time timestamp_ntz, temperature_2m double, weather_code int, precipitation double, file_path string, received_at timestamp_ntz"
    h = datetime(2024, 1, 1, 10)
    rows = [
        (h, h, 1.0, None, 0.0, "main.csv", datetime(2024, 2, 1)),
        (h, h, 1.0, None, 0.0, "resend_a.csv", datetime(2024, 2, 5)),
        (h, h, 1.0, None, 0.4, "resend_b.csv", datetime(2024, 2, 3)),
        (datetime(2024, 1, 1, 11), h, 2.0, 3, 0.0, "main.csv", datetime(2024, 2, 1)),
    ]
    obs = spark.createDataFrame(rows, schema)
    conflict = duplicates.resend_conflicts(obs).collect()
    assert [(r.row_count, r.value_count, r.file_paths) for r in conflict] == [(3, 2, ["main.csv", "resend_a.csv", "resend_b.csv"])]
    merged = {r.time_utc: r for r in duplicates.merge_resent_observations(obs).collect()}
    assert merged[h].file_path == "resend_a.csv" and merged[h].reading_count == 3
    assert merged[datetime(2024, 1, 1, 11)].reading_count == 1
