"""Published tables, replayed quarantines, merged feeds and demand comparisons."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridecast import Period, TripLimits
from ridecast.operators import checks, duplicates, hourly, validation
from ridecast.plans import batch, jobs
from ridecast.sinks.quarantine import overwrite_quarantine
from support import bag


@pytest.fixture(params=["tiny", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_run_reports_hold_the_figures_of_the_single_reports(spark, tables):
    rows = {(r.report, r.source, r.item): r.value for r in jobs.trip_weather_run_reports(spark, tables).collect()}
    for row in jobs.quality_counts(spark, tables).collect():
        for item in ("raw_count", "accepted_count", "rejected_count"):
            assert rows.pop(("quality", row.source, item)) == row[item]
        assert rows.pop(("quality", row.source, "out_of_period_count"), None) == row.out_of_period_count
    for source, counts in (("trips", jobs.rejection_reason_counts), ("observations", jobs.observation_reason_counts)):
        for reason, count in counts(spark, tables).collect():
            assert rows.pop(("reasons", source, reason)) == count
    for item, value in jobs.match_coverage(spark, tables).first().asDict().items():
        assert rows.pop(("coverage", "trips", item)) == value
    assert rows == {("hours", "trips", str(hour)): count for hour, count in jobs.summary_by_hour(spark, tables).collect()}


def test_publishing_in_parts_equals_publishing_whole(spark, tiny, scratch):
    trips = spark.read.parquet(f"{tiny}/taxi_trips.parquet")
    files = spark.read.parquet(f"{tiny}/weather_feed_files.parquet")
    whole = batch.publish_enriched_trips(trips, files, str(scratch / "whole"))
    assert bag(whole.drop("pickup_date").collect()) == bag(jobs.enrich_trips(spark, tiny).collect())
    parts = str(scratch / "parts")
    batch.publish_enriched_trips(trips, files, parts, Period("2024-01-12", "2024-02-01"))
    batch.publish_enriched_trips(trips, files, parts, Period("2024-01-01", "2024-01-12"))
    assert bag(spark.read.parquet(parts).collect()) == bag(whole.collect())
    # A date without trips is emptied, the dates around it stay.
    quiet = Period("2024-01-09", "2024-01-10")
    assert batch.publish_enriched_trips(trips.limit(0), files, parts, quiet).count() == 0
    assert bag(spark.read.parquet(parts).collect()) == bag(whole.where("pickup_date != '2024-01-09'").collect())
    with pytest.raises(checks.CalendarGapError):
        batch.publish_enriched_trips(trips, files, parts, Period("2031-01-01", "2031-01-02"))


def test_replay_divides_the_quarantine(spark, tables, scratch):
    trips = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    path = str(scratch / f"replay-{abs(hash(tables))}")
    accepted = batch.validate_and_quarantine_trips(trips, path)
    before = spark.read.parquet(path).count()
    released = batch.replay_quarantined_trips(spark, path, f"{path}-1", jobs.SEASON, TripLimits())
    kept = spark.read.parquet(path)
    assert released.count() + kept.count() == before and released.count() > 0
    assert bag(released.unionByName(accepted).collect()) == bag(validation.accepted_trips(trips, jobs.SEASON).collect())
    assert bag(kept.collect()) == bag(validation.rejected_trips(trips, jobs.SEASON).collect())
    assert batch.replay_quarantined_trips(spark, path, f"{path}-2", jobs.SEASON, TripLimits()).isEmpty()
    assert bag(jobs.replay_quarantined_trips(spark, tables).collect()) == bag(released.collect())


def test_a_replay_stopped_in_its_last_write_loses_no_trip(spark, tiny, scratch, monkeypatch):
    path, work = str(scratch / "stopped"), str(scratch / "stopped-replay")
    batch.validate_and_quarantine_trips(spark.read.parquet(f"{tiny}/taxi_trips.parquet"), path)
    before = spark.read.parquet(path).count()

    def stop_at_the_quarantine(rows, folder):
        if folder == path:
            rows.limit(0).write.mode("overwrite").parquet(folder)
            raise KeyboardInterrupt
        return overwrite_quarantine(rows, folder)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(batch, "overwrite_quarantine", stop_at_the_quarantine)
        batch.replay_quarantined_trips(spark, path, work, jobs.SEASON, TripLimits())
    assert spark.read.parquet(path).isEmpty()
    for _ in range(2):
        released = batch.replay_quarantined_trips(spark, path, work, jobs.SEASON, TripLimits())
        assert released.count() + spark.read.parquet(path).count() == before


def test_corrections_repair_only_the_dates_they_change(spark, tiny, scratch):
    path = str(scratch / "corrected")
    trips, files, resends = (spark.read.parquet(f"{tiny}/{name}.parquet") for name in (jobs.TRIPS, jobs.FEED, jobs.RESENDS))
    before = batch.publish_enriched_trips(trips, files, path, jobs.SEASON, allow_gaps=True).collect()
    written = {day: sorted(file.name for file in (scratch / "corrected" / f"pickup_date={day}").iterdir()) for day in {r.pickup_date for r in before}}
    changed = {row.pickup_date: row for row in batch.apply_weather_corrections(spark, path, files, resends, jobs.SEASON.zone).collect()}
    after = spark.read.parquet(path)
    assert bag(after.drop("pickup_date").collect()) == bag(jobs.enrich_trips_with_merged_feed(spark, tiny).collect())
    gone = bag(before) - bag(after.select(before[0].__fields__).collect())
    assert changed and Counter(row[-1] for row in gone.elements()) == {day: row.changed_count for day, row in changed.items()}
    totals = Counter(row.pickup_date for row in before)
    assert all(row.trip_count == totals[day] for day, row in changed.items())
    for day, names in written.items():
        now = sorted(file.name for file in (scratch / "corrected" / f"pickup_date={day}").iterdir())
        assert (now != names) == (day in changed)
    assert batch.apply_weather_corrections(spark, path, files, resends, jobs.SEASON.zone).isEmpty()


def test_the_observation_received_last_counts(spark):
    rows = [
        ("2024-03-01 05:00:00", "2024-03-02 00:00:00", 4.0, 3, 0.2),
        ("2024-03-01 05:00:00", "2024-03-09 00:00:00", 5.5, None, 0.0),
        ("2024-03-01 06:00:00", "2024-03-02 00:00:00", 4.5, 1, 0.0),
        ("2024-03-01 06:00:00", "2024-03-02 00:00:00", 4.5, 1, 0.0),
    ]
    schema = "time_utc string, received_at string, temperature_2m double, weather_code int, precipitation double"
    latest = duplicates.latest_observations(spark.createDataFrame(rows, schema))
    assert bag(latest.collect()) == Counter(
        [("2024-03-01 05:00:00", 5.5, None, 0.0, 1), ("2024-03-01 06:00:00", 4.5, 1, 0.0, 2)]
    )


def test_merged_feed_keeps_one_row_per_trip(spark, tiny):
    trips = spark.read.parquet(f"{tiny}/taxi_trips.parquet")
    files = spark.read.parquet(f"{tiny}/weather_feed_files.parquet")
    merged = jobs.enrich_trips_with_merged_feed(spark, tiny)
    assert merged.count() == validation.accepted_trips(trips, jobs.SEASON).count()
    without_resends = batch.enrich_trips_with_merged_feed(trips, files, files.limit(0), Period())
    assert bag(without_resends.collect()) == bag(jobs.enrich_trips(spark, tiny).collect())
    with pytest.raises(checks.DuplicateHourError):
        batch.enrich_trips_with_merged_feed(trips, files, files, Period())


def test_daily_revenue_counts_charges_and_refunds(spark, tables):
    expected = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for row in jobs.validate_trips(spark, tables).collect():
        refund = row.rejection_reasons == ["invalid_total_amount"] and float("-inf") < row.total_amount < 0
        if refund or not row.rejection_reasons:
            day = expected[row.tpep_pickup_datetime.date()]
            day[2 * refund] += 1
            day[2 * refund + 1] += row.total_amount
    found = {row[0]: list(row[1:]) for row in jobs.daily_revenue_and_refunds(spark, tables).collect()}
    assert found.keys() == expected.keys()
    for day, figures in expected.items():
        assert found[day] == pytest.approx([*figures, figures[1] + figures[3]])


def test_zone_balance_counts_each_end_of_a_trip(spark, tables):
    end = datetime(2024, 2, 1)
    pickups, dropoffs = Counter(), Counter()
    for row in jobs.clean_trips(spark, tables).collect():
        at, to = row.tpep_pickup_datetime, row.tpep_dropoff_datetime
        pickups[row.pu_location_id, at.isoweekday(), at.hour] += 1
        if to < end:
            dropoffs[row.do_location_id, to.isoweekday(), to.hour] += 1
    found = jobs.zone_supply_balance(spark, tables).collect()
    assert {tuple(r[:3]) for r in found} == pickups.keys() | dropoffs.keys() and len(found) == len({tuple(r[:3]) for r in found})
    for row in found:
        # January 2024 has five Mondays, Tuesdays and Wednesdays, and four of each other day.
        assert row.hour_count == (5 if row.day_of_week <= 3 else 4)
        assert (row.pickup_count, row.dropoff_count) == (pickups[tuple(row[:3])], dropoffs[tuple(row[:3])])
        assert row.surplus_per_hour == pytest.approx(row.dropoffs_per_hour - row.pickups_per_hour)


def test_weather_effect_compares_like_hours(spark):
    """Rain only at the busy hour would look like demand if hours were not held equal."""
    rows = [
        ("2024-03-04 08:00:00", 90, "Precipitation"),
        ("2024-03-05 08:00:00", 60, "No precipitation"),
        ("2024-03-06 08:00:00", 120, "No precipitation"),
        ("2024-03-04 03:00:00", 4, "No precipitation"),
        ("2024-03-09 08:00:00", 10, "Precipitation"),
        ("2024-03-10 08:00:00", 20, "No precipitation"),
        ("2024-03-11 08:00:00", 500, "Unknown"),
        ("2024-02-05 01:00:00", 3, "Precipitation"),
        ("2024-02-06 01:00:00", 0, "No precipitation"),
    ]
    series = spark.createDataFrame(rows, "hour_local string, trip_count long, weather_category string")
    series = series.withColumn("hour_local", F.col("hour_local").cast("timestamp_ntz"))
    february, march = hourly.adjusted_weather_effect(series).orderBy("month_start").collect()
    assert tuple(february[1:]) == (2, 3.0, 0.0, None)
    assert march.compared_hour_count == 5
    assert march.wet_trips_per_hour == pytest.approx((3 * 90 + 2 * 10) / 5)
    assert march.dry_trips_per_hour == pytest.approx((3 * 90 + 2 * 20) / 5)
    assert march.wet_dry_ratio == pytest.approx(290 / 310)


def test_weather_effect_has_a_row_per_month(spark, tiny):
    months = [row.month_start for row in jobs.adjusted_weather_effect(spark, tiny).collect()]
    assert months and len(months) == len(set(months))
