"""Whole jobs over the table folders: invariants that must hold at any scale."""

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridecast.operators import checks, validation
from ridecast.plans import batch, jobs
from ridecast.plans.storage import job_dir
from ridecast.sinks.quarantine import write_versioned_quarantine
from ridecast.streaming import jobs as stream_jobs
from ridecast.streaming import trips as streams
from support import bag


@pytest.fixture(params=["tiny", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_validation_partitions_the_input(spark, tables):
    raw = jobs.scan_trips(spark, tables).count()
    accepted = jobs.clean_trips(spark, tables).count()
    rejected = jobs.rejected_rows(spark, tables).count()
    assert jobs.validate_trips(spark, tables).count() == raw
    assert accepted + rejected == raw
    quality = {r.source: r for r in jobs.quality_counts(spark, tables).collect()}
    assert (quality["trips"].raw_count, quality["trips"].accepted_count, quality["trips"].rejected_count) == (raw, accepted, rejected)
    assert quality["trips"].out_of_period_count == jobs.out_of_period_trips(spark, tables).count()
    obs = quality["observations"]
    assert obs.accepted_count + obs.rejected_count == obs.raw_count == jobs.load_weather_feed(spark, tables).count()


def test_enrichment_keeps_one_row_per_accepted_trip(spark, tables):
    accepted = jobs.clean_trips(spark, tables).count()
    assert jobs.enrich_trips(spark, tables).count() == accepted
    assert jobs.summary_by_weather(spark, tables).agg(F.sum("trip_count")).first()[0] == accepted
    assert jobs.summary_by_hour(spark, tables).agg(F.sum("trip_count")).first()[0] == accepted
    coverage = jobs.match_coverage(spark, tables).first()
    assert coverage.enriched_count == accepted
    unmatched = jobs.unmatched_trips(spark, tables)
    assert unmatched.filter("missing_instant").count() == coverage.unmatched_count


def test_hourly_series_counts_every_period_hour(spark, tables):
    series = jobs.hourly_trip_weather_series(spark, tables)
    assert series.count() == 744
    rates = jobs.trips_per_wet_dry_hour(spark, tables).collect()
    assert sum(r.hour_count for r in rates) == 744
    assert sum(r.trip_count for r in rates) == jobs.clean_trips(spark, tables).count()
    by_hour = jobs.wet_dry_rates_by_hour_of_day(spark, tables).collect()
    assert sum(r.hour_count for r in by_hour) == 744


def test_whole_run_matches_the_parts(spark, tables, scratch):
    out = scratch / f"run_{abs(hash(tables))}"
    trips = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    files = spark.read.parquet(f"{tables}/weather_feed_files.parquet")
    result = batch.trip_weather_run(trips, files, str(out / "trips"), str(out / "obs"))
    assert [tuple(r) for r in result.summary.collect()] == [tuple(r) for r in jobs.summary_by_weather(spark, tables).collect()]
    assert [tuple(r) for r in result.by_hour.collect()] == [tuple(r) for r in jobs.summary_by_hour(spark, tables).collect()]
    assert [tuple(r) for r in result.trip_reasons.collect()] == [tuple(r) for r in jobs.rejection_reason_counts(spark, tables).collect()]
    assert [tuple(r) for r in result.observation_reasons.collect()] == [tuple(r) for r in jobs.observation_reason_counts(spark, tables).collect()]
    assert bag(result.quality.collect()) == bag(jobs.quality_counts(spark, tables).collect())
    assert bag(result.coverage.collect()) == bag(jobs.match_coverage(spark, tables).collect())
    quarantined = spark.read.parquet(str(out / "trips"))
    assert bag(quarantined.collect()) == bag(jobs.rejected_rows(spark, tables).collect())


def test_failed_gate_writes_nothing(spark, tiny, scratch):
    trips = spark.read.parquet(f"{tiny}/taxi_trips.parquet")
    files = spark.read.parquet(f"{tiny}/weather_feed_files.parquet")
    resends = spark.read.parquet(f"{tiny}/weather_feed_resends.parquet")
    out = scratch / "failed_run"
    with pytest.raises(ValueError):
        batch.trip_weather_run(trips, files.unionByName(resends), str(out / "trips"), str(out / "obs"))
    assert not out.exists()
    feb = files.filter(F.col("file_path").contains("2024-02"))
    with pytest.raises(checks.CalendarGapError):
        batch.trip_weather_run(trips, feb, str(out / "trips"), str(out / "obs"))
    assert not out.exists()


def test_quarantine_overwrite_and_versions(spark, tiny, scratch):
    rejected = validation.rejected_trips(spark.read.parquet(f"{tiny}/taxi_trips.parquet"))
    root = str(scratch / "versioned")
    first = write_versioned_quarantine(rejected, root, "run-1").count()
    write_versioned_quarantine(rejected.limit(3), root, "run-2")
    write_versioned_quarantine(rejected.limit(5), root, "run-2")
    stored = spark.read.parquet(root)
    counts = {r.run_id: r["count"] for r in stored.groupBy("run_id").count().collect()}
    assert counts == {"run-1": first, "run-2": 5}
    with pytest.raises(ValueError):
        write_versioned_quarantine(rejected, root, "")


def test_feed_reports(spark, tiny):
    gate = jobs.feed_gate_report(spark, tiny).collect()
    assert {r.gate for r in gate} >= {"header", "duplicate_hour"}
    headers = {r.file_path for r in gate if r.gate == "header"}
    assert headers == {r.file_path for r in jobs.feed_header_check(spark, tiny).collect()}
    stats = jobs.feed_file_stats(spark, tiny).collect()
    for row in stats:
        if row.passes_header:
            assert row.accepted_count + row.rejected_count == row.data_line_count
        else:
            assert row.data_line_count is None
    duplicate = {r.time_utc: r.row_count for r in jobs.duplicate_hours(spark, tiny).collect()}
    conflicts = {r.time_utc: r.row_count for r in jobs.resend_conflicts(spark, tiny).collect()}
    assert duplicate == conflicts
    merged = jobs.merge_resent_observations(spark, tiny)
    assert merged.count() == merged.select("time_utc").distinct().count()


def test_streams_equal_batch(spark, tiny):
    assert bag(stream_jobs.stream_validate_trips(spark, tiny).collect()) == bag(jobs.clean_trips(spark, tiny).collect())
    assert bag(stream_jobs.stream_enrich_trips(spark, tiny).collect()) == bag(jobs.enrich_trips(spark, tiny).collect())
    assert bag(stream_jobs.stream_summary_by_weather(spark, tiny).collect()) == bag(jobs.summary_by_weather(spark, tiny).collect())
    assert bag(stream_jobs.stream_summary_by_hour(spark, tiny).collect()) == bag(jobs.summary_by_hour(spark, tiny).collect())
    assert bag(stream_jobs.stream_rejection_reason_counts(spark, tiny).collect()) == bag(jobs.rejection_reason_counts(spark, tiny).collect())
    assert bag(stream_jobs.stream_match_coverage(spark, tiny).collect()) == bag(jobs.match_coverage(spark, tiny).collect())
    quality = jobs.quality_counts(spark, tiny).filter("source = 'trips'").drop("source")
    assert bag(stream_jobs.stream_quality_counts(spark, tiny).collect()) == bag(quality.collect())
    assert bag(stream_jobs.stream_weather_feed_ingest(spark, tiny).collect()) == bag(jobs.clean_observations(spark, tiny).collect())
    distinct = jobs.scan_trips(spark, tiny).distinct()
    first = stream_jobs.stream_dedupe_trips(spark, tiny).collect()
    assert bag(first) == bag(distinct.collect())


STREAMS = {
    "stream_validate_trips": jobs.clean_trips,
    "stream_enrich_trips": jobs.enrich_trips,
    "stream_summary_by_weather": jobs.summary_by_weather,
    "stream_summary_by_hour": jobs.summary_by_hour,
    "stream_rejection_reason_counts": jobs.rejection_reason_counts,
    "stream_match_coverage": jobs.match_coverage,
    "stream_quality_counts": lambda spark, tables: jobs.quality_counts(spark, tables).filter("source = 'trips'").drop("source"),
    "stream_weather_feed_ingest": jobs.clean_observations,
    "stream_dedupe_trips": lambda spark, tables: jobs.scan_trips(spark, tables).distinct(),
}


@pytest.fixture()
def growing(spark, tiny, tmp_path):
    """Tables whose trips and feed files come in two parts, and a function that delivers the second, dated a month back."""
    late = []
    for name in ("taxi_trips", "weather_feed_files"):
        whole = spark.read.parquet(f"{tiny}/{name}.parquet").toArrow()
        half = whole.num_rows // 2
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(whole.slice(0, half), tmp_path / f"{name}.parquet" / "first.parquet")
        late.append((whole.slice(half), tmp_path / f"{name}.parquet" / "late.parquet"))

    def deliver(*names):
        for part, path in late:
            if path.parent.stem in names:
                pq.write_table(part, path)
                month_ago = time.time() - 30 * 86400
                os.utime(path, (month_ago, month_ago))

    return str(tmp_path), deliver


def test_restarted_streams_read_files_dated_long_ago(spark, growing):
    """After a restart every stream has what the batch job finds, without loss or repeats."""
    tables, deliver = growing
    deliver("weather_feed_files")  # trips need the whole calendar
    for name in STREAMS:
        getattr(stream_jobs, name)(spark, tables).collect()
    deliver("taxi_trips")
    for name, batch_job in STREAMS.items():
        assert bag(getattr(stream_jobs, name)(spark, tables).collect()) == bag(batch_job(spark, tables).collect()), name


def test_a_batch_stopped_after_its_write_is_neither_lost_nor_repeated(spark, growing, monkeypatch):
    tables, deliver = growing
    stream_jobs.stream_dedupe_trips(spark, tables)
    deliver("taxi_trips")
    shutil.copy(f"{tables}/taxi_trips.parquet/first.parquet", f"{tables}/taxi_trips.parquet/again.parquet")
    whole_handler = streams.dedupe_batch

    def stopping(*args):
        def write_and_stop(batch, batch_id):
            whole_handler(*args)(batch, batch_id)
            raise RuntimeError("stopped before the commit")

        return write_and_stop

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(streams, "dedupe_batch", stopping)
        stream_jobs.stream_dedupe_trips(spark, tables)
    distinct = stream_jobs.stream_dedupe_trips(spark, tables)
    assert bag(distinct.collect()) == bag(jobs.scan_trips(spark, tables).distinct().collect())


def test_feed_stream_reads_files_dated_long_ago(spark, growing):
    tables, deliver = growing
    first = stream_jobs.stream_weather_feed_ingest(spark, tables).count()
    deliver("weather_feed_files")
    both = stream_jobs.stream_weather_feed_ingest(spark, tables)
    assert both.count() > first and bag(both.collect()) == bag(jobs.clean_observations(spark, tables).collect())


def test_second_run_sees_new_trips_and_leaves_no_cache(spark, growing):
    tables, deliver = growing
    deliver("weather_feed_files")
    jobs.trip_weather_run(spark, tables).collect()
    deliver("taxi_trips")
    summary = jobs.trip_weather_run(spark, tables).collect()
    assert bag(summary) == bag(jobs.summary_by_weather(spark, tables).collect())
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    reports = f"{job_dir(spark, 'trip_weather_run', tables)}/reports"
    assert bag(spark.read.parquet(f"{reports}/by_hour").collect()) == bag(jobs.summary_by_hour(spark, tables).collect())
    assert bag(spark.read.parquet(f"{reports}/coverage").collect()) == bag(jobs.match_coverage(spark, tables).collect())
    assert bag(spark.read.parquet(f"{reports}/quality").collect()) == bag(jobs.quality_counts(spark, tables).collect())


def test_a_run_without_rejects_empties_its_own_version(spark, tiny, scratch):
    rejected = validation.rejected_trips(spark.read.parquet(f"{tiny}/taxi_trips.parquet"))
    root = str(scratch / "emptied")
    kept = write_versioned_quarantine(rejected, root, "monday/1").count()
    write_versioned_quarantine(rejected, root, "tuesday")
    assert write_versioned_quarantine(rejected.where("false"), root, "tuesday").count() == 0
    assert {r.run_id: r["count"] for r in spark.read.parquet(root).groupBy("run_id").count().collect()} == {"monday/1": kept}


def test_quarantines_hold_what_the_jobs_reject(spark, growing):
    """Returned and written rows divide the input, and a second run over more trips replaces the first."""
    tables, deliver = growing
    deliver("weather_feed_files")
    for _ in range(2):
        trips = jobs.validate_and_quarantine_trips(spark, tables)
        written = spark.read.parquet(f"{job_dir(spark, 'validate_and_quarantine_trips', tables)}/rejected_trips")
        assert bag(trips.collect()) == bag(jobs.clean_trips(spark, tables).collect())
        assert bag(written.collect()) == bag(jobs.rejected_rows(spark, tables).collect())
        assert bag(jobs.quarantine_sink(spark, tables).collect()) == bag(written.collect())
        deliver("taxi_trips")
    accepted = jobs.validate_and_quarantine_observations(spark, tables)
    refused = spark.read.parquet(f"{job_dir(spark, 'validate_and_quarantine_observations', tables)}/rejected_observations")
    assert accepted.count() + refused.count() == jobs.load_weather_feed(spark, tables).count()
    assert refused.where("size(rejection_reasons) = 0").isEmpty()


def test_backfill_enriches_or_quarantines_every_text_trip(spark, tiny):
    enriched = jobs.text_trip_backfill(spark, tiny)
    refused = spark.read.parquet(f"{job_dir(spark, 'text_trip_backfill', tiny)}/rejected_text_trips")
    assert enriched.count() == jobs.clean_text_trips(spark, tiny).count()
    assert enriched.count() + refused.count() == spark.read.parquet(f"{tiny}/taxi_trips_text.parquet").count()
