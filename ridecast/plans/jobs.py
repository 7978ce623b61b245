"""Named jobs over a folder of tables, each a function of (spark, tables_dir).

The folder holds one Parquet dataset per table:

* ``taxi_trips``: meter trips with zone-less wall-clock times;
* ``taxi_trips_text``: an older export whose times are text labels;
* ``weather_feed_files`` and ``weather_feed_resends``: one row per hourly
  weather feed file (file_path, received_at, content), the main feed and files
  re-sent later.

Every job uses the default parameters (period 2024-01-01 to 2024-02-01 in New
York, 200 miles, 24 hours, 100 mph); the operators in :mod:`ridecast.operators`
take any other.  Jobs that write (quarantines) put their output under the shared
folder described in :mod:`ridecast.plans.storage`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.config import Period, TripLimits
from ridecast.functions.times import at_fixed_offset, strict_label, utc_to_local
from ridecast.operators import checks, demand, duplicates, enrich, fares, hourly, reports, validation
from ridecast.plans import batch
from ridecast.plans.storage import job_dir, table
from ridecast.sinks.quarantine import overwrite_quarantine, write_versioned_quarantine
from ridecast.sources import feed
from ridecast.sources.trips import require_trip_columns

TRIPS = "taxi_trips"
TEXT_TRIPS = "taxi_trips_text"
FEED = "weather_feed_files"
RESENDS = "weather_feed_resends"

TRIP_COLUMNS = (
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)


# The months that resent weather files and monthly comparisons cover.
SEASON = Period("2023-11-01", "2024-04-01")


# ---------------------------------------------------------------- inputs


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return require_trip_columns(table(spark, tables_dir, TRIPS, large=True))


def _text_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return require_trip_columns(table(spark, tables_dir, TEXT_TRIPS, large=True))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, FEED)


def _all_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main and resent feed files together, tagged with the table they came from."""
    main = batch.tag_source(table(spark, tables_dir, FEED), FEED)
    resends = batch.tag_source(table(spark, tables_dir, RESENDS), RESENDS)
    return main.unionByName(resends)


def _validated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_trips(_trips(spark, tables_dir), Period(), TripLimits())


def _validated_text_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_trips(_text_trips(spark, tables_dir), Period(), TripLimits())


def _validated_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_observations(feed.load_weather_feed(_feed(spark, tables_dir)), Period().zone)


def _accepted_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.accepted_trips(_trips(spark, tables_dir), Period(), TripLimits())


def _rejected_trips(spark: SparkSession, tables_dir: str, reason: str | None = None) -> DataFrame:
    return validation.rejected_trips(_trips(spark, tables_dir), Period(), TripLimits(), reason)


def _accepted_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.clean_observations(_validated_obs(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_trips(_accepted_trips(spark, tables_dir), _accepted_obs(spark, tables_dir))


# ---------------------------------------------------------------- sources


def scan_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows exactly as stored; fails when a required column is missing."""
    return _trips(spark, tables_dir)


def feed_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main and resent feed files whose hourly header is missing, altered or repeated."""
    return feed.failing_headers(_all_feed_files(spark, tables_dir))


def feed_file_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each main or resent feed file's fixed UTC offset from its metadata line."""
    return feed.file_offsets(_all_feed_files(spark, tables_dir))


def feed_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines after the header of each main feed file, numbered from 1."""
    return feed.data_lines(_feed(spark, tables_dir))


def feed_parse_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main feed data lines typed permissively, malformed lines marked corrupt."""
    return feed.parse_permissive(feed.data_lines(_feed(spark, tables_dir)))


def load_weather_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-checked, offset-carrying, permissively typed rows of the main feed."""
    return feed.load_weather_feed(_feed(spark, tables_dir))


# ---------------------------------------------------------------- row validation


def normalize_local_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-export pickup and dropoff labels parsed strictly; raw labels kept."""
    trips = _text_trips(spark, tables_dir)
    return trips.select(
        "trip_ref",
        F.col("tpep_pickup_datetime").alias("raw_pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("raw_dropoff_datetime"),
        strict_label("tpep_pickup_datetime").alias("tpep_pickup_datetime"),
        strict_label("tpep_dropoff_datetime").alias("tpep_dropoff_datetime"),
    )


def normalize_offset_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed labels read at their file's fixed offset, as UTC and New York wall clock."""
    rows = feed.load_weather_feed(_feed(spark, tables_dir))
    time_utc = at_fixed_offset("time", "utc_offset_seconds")
    return rows.select(
        "file_path",
        "raw_weather_row",
        F.col("time").alias("raw_time"),
        "utc_offset_seconds",
        time_utc.alias("time_utc"),
    ).withColumn("time", utc_to_local("time_utc", Period().zone))


def trip_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its UTC instants, elapsed seconds and average speed."""
    return validation.trip_measures(_trips(spark, tables_dir), Period().zone)


def tag_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic rule tagger applied to trips with the ten trip rules.

    Columns: the trip columns and rejection_reasons.
    """
    measured = validation.trip_measures(_trips(spark, tables_dir), Period().zone)
    tagged = validation.tag_rejections(measured, validation.trip_rules(Period(), TripLimits()))
    return tagged.select(*TRIP_COLUMNS, "rejection_reasons")


def validate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip tagged with all rules it breaks."""
    return _validated_trips(spark, tables_dir)


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that break no rule."""
    return _accepted_trips(spark, tables_dir)


def validate_text_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text-export trip tagged with all rules it breaks, labels parsed strictly."""
    return _validated_text_trips(spark, tables_dir)


def clean_text_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-export trips that break no rule."""
    return validation.accepted_trips(_text_trips(spark, tables_dir), Period(), TripLimits())


def validate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every main-feed observation tagged with all rules it breaks."""
    return _validated_obs(spark, tables_dir)


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main-feed observations that break no rule."""
    return _accepted_obs(spark, tables_dir)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated trips with any rejection reason."""
    return _rejected_trips(spark, tables_dir)


def out_of_period_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose local pickup falls outside the analysis period."""
    return _rejected_trips(spark, tables_dir, validation.OUT_OF_PERIOD)


# ---------------------------------------------------------------- checks


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period hours lacking an instant or an interval observation in the main feed."""
    return checks.calendar_gaps(_accepted_obs(spark, tables_dir), Period())


def duplicate_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instants held by several accepted observations across main and resent files."""
    accepted = batch.accepted_from_passing_files(_all_feed_files(spark, tables_dir), Period().zone)
    return checks.duplicate_hours(accepted)


# ---------------------------------------------------------------- joins


def join_instant_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trips with the temperature and weather code of their pickup hour."""
    return enrich.join_instant_readings(_accepted_trips(spark, tables_dir), _accepted_obs(spark, tables_dir))


def join_interval_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trips with the precipitation total of their pickup hour."""
    return enrich.join_interval_readings(_accepted_trips(spark, tables_dir), _accepted_obs(spark, tables_dir))


def enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trips with both hourly readings, one row per trip."""
    return _enriched(spark, tables_dir)


def last_known_weather(spark: SparkSession, tables_dir: str, max_age_hours: int = 3) -> DataFrame:
    """Accepted trips of all months with the last temperature and weather code known at their pickup hour."""
    accepted = validation.accepted_trips(_trips(spark, tables_dir), SEASON, TripLimits())
    return enrich.last_known_readings(accepted, _accepted_obs(spark, tables_dir), max_age_hours)


# ---------------------------------------------------------------- reports


def summary_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count, mean amount and mean distance per precipitation class."""
    return reports.summary_by_weather(_enriched(spark, tables_dir))


def summary_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched trips per local pickup hour of day."""
    return reports.summary_by_hour(_enriched(spark, tables_dir))


def _measured_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.measured_trips(_trips(spark, tables_dir), Period())


def _trip_rules() -> list:
    return validation.trip_rules(Period(), TripLimits())


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected trips per reason."""
    return reports.rule_counts(_measured_trips(spark, tables_dir), _trip_rules())


def observation_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected main-feed observations per reason."""
    return reports.reason_counts(_validated_obs(spark, tables_dir))


def text_rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected text-export trips per reason."""
    measured = validation.measured_trips(_text_trips(spark, tables_dir), Period())
    return reports.rule_counts(measured, _trip_rules())


def quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, accepted and rejected rows of trips and observations, plus out-of-period trips."""
    trips = reports.rule_quality_row(_measured_trips(spark, tables_dir), _trip_rules(), "trips", validation.OUT_OF_PERIOD)
    observations = reports.quality_row(_validated_obs(spark, tables_dir), "observations", with_out_of_period=False)
    return trips.unionByName(observations)


def match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of enriched trips that found their instant reading."""
    return reports.match_coverage(_enriched(spark, tables_dir))


def unmatched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched trips missing a reading, with which one is missing."""
    return reports.unmatched_trips(_enriched(spark, tables_dir))


def peak_and_trough_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest and quietest local pickup hours of day."""
    return reports.peak_and_trough_hours(reports.summary_by_hour(_enriched(spark, tables_dir)))


def hourly_trip_weather_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per period hour with trips and weather, hours without trips included."""
    return hourly.hourly_trip_weather_series(_accepted_trips(spark, tables_dir), _accepted_obs(spark, tables_dir), Period())


def trips_per_wet_dry_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per hour in wet, dry and unknown hours."""
    return hourly.trips_per_wet_dry_hour(hourly_trip_weather_series(spark, tables_dir))


def wet_dry_rates_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per hour by weather class within each hour of day and day type."""
    return hourly.wet_dry_rates_by_hour_of_day(hourly_trip_weather_series(spark, tables_dir))


def adjusted_weather_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, demand in wet against dry hours with day type and hour of day held equal."""
    accepted = validation.accepted_trips(_trips(spark, tables_dir), SEASON, TripLimits())
    series = hourly.hourly_trip_weather_series(accepted, _accepted_obs(spark, tables_dir), SEASON)
    return hourly.adjusted_weather_effect(series)


def zone_supply_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when taxis run short or pile up: pickups against dropoffs per zone."""
    return hourly.zone_supply_balance(_accepted_trips(spark, tables_dir), Period())


def daily_revenue_and_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charged, refunded and net amounts per day."""
    return reports.daily_revenue_and_refunds(_trips(spark, tables_dir), Period(), TripLimits())


def match_refunds_to_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds with the charges that they reverse; the trips that still count are written to a table."""
    out = job_dir(spark, "match_refunds_to_charges", tables_dir)
    trips = _trips(spark, tables_dir)
    matches = fares.match_refunds_to_charges(trips, Period(), TripLimits())
    matches.write.mode("overwrite").parquet(f"{out}/matches")
    matches = spark.read.schema(matches.schema).parquet(f"{out}/matches")
    fares.without_reversed_trips(trips, matches, Period(), TripLimits()).write.mode("overwrite").parquet(f"{out}/counting_trips")
    return matches


def unusual_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trips whose fare is far above what others pay on the same route."""
    return fares.unusual_fares(_accepted_trips(spark, tables_dir), list(TRIP_COLUMNS))


def taxis_on_the_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, how many taxis carry passengers at once, at the peak and on average."""
    return demand.taxis_on_the_road(_accepted_trips(spark, tables_dir), Period())


def demand_by_weather_spell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of each wet or dry spell against what is usual for its weekdays and hours."""
    accepted = validation.accepted_trips(_trips(spark, tables_dir), SEASON, TripLimits())
    series = hourly.hourly_trip_weather_series(accepted, _accepted_obs(spark, tables_dir), SEASON)
    return demand.demand_by_weather_spell(series)


def forecast_zone_demand(spark: SparkSession, tables_dir: str, start: str = "2024-03-25") -> DataFrame:
    """Hourly pickups of each zone in the week from ``start``, predicted from the trips before it."""
    accepted = validation.accepted_trips(_trips(spark, tables_dir), SEASON, TripLimits())
    return demand.forecast_zone_demand(accepted, SEASON, start)


# ---------------------------------------------------------------- duplicates and resends


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows that occur more than once with every field identical."""
    return duplicates.duplicate_rows(_trips(spark, tables_dir).select(*TRIP_COLUMNS))


def text_trip_ref_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated text-export references: exact repeats versus differing versions."""
    return duplicates.reference_conflicts(table(spark, tables_dir, TEXT_TRIPS, large=True), "trip_ref")


def resend_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours held by several accepted observations across main and resent files."""
    accepted = batch.accepted_from_passing_files(_all_feed_files(spark, tables_dir), Period().zone)
    return duplicates.resend_conflicts(accepted)


def merge_resent_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly observation table after merging resent files: one reading per hour."""
    accepted = batch.accepted_from_passing_files(
        _all_feed_files(spark, tables_dir), Period().zone, keep=("received_at",)
    )
    return duplicates.merge_resent_observations(accepted)


# ---------------------------------------------------------------- composed runs


def trip_weather_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run: gates, both quarantines, enrichment, reports; returns the weather summary.

    Every report of the run is written to a table of its own under ``reports``.
    """
    out = job_dir(spark, "trip_weather_run", tables_dir)
    result = batch.trip_weather_run(
        _trips(spark, tables_dir), _feed(spark, tables_dir), f"{out}/rejected_trips", f"{out}/rejected_observations"
    )
    for name, report in vars(result).items():
        report.coalesce(1).write.mode("overwrite").parquet(f"{out}/reports/{name}")
    return result.summary


def trip_weather_run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run, returning its quality, reason, coverage and hour-of-day figures as one table."""
    out = job_dir(spark, "trip_weather_run_reports", tables_dir)
    result = batch.trip_weather_run(
        _trips(spark, tables_dir), _feed(spark, tables_dir), f"{out}/rejected_trips", f"{out}/rejected_observations"
    )
    return batch.report_table(result)


def publish_enriched_trips(spark: SparkSession, tables_dir: str, period: Period | None = None) -> DataFrame:
    """Publish the period's enriched trips to a lasting table by pickup date; return them read back."""
    out = job_dir(spark, "publish_enriched_trips", tables_dir)
    return batch.publish_enriched_trips(_trips(spark, tables_dir), _feed(spark, tables_dir), f"{out}/enriched_trips", period)


def apply_weather_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all months' enriched trips, then repair those that resent weather files change; return the repaired dates."""
    path = f"{job_dir(spark, 'apply_weather_corrections', tables_dir)}/enriched_trips"
    files, resends = _feed(spark, tables_dir), table(spark, tables_dir, RESENDS)
    batch.publish_enriched_trips(_trips(spark, tables_dir), files, path, SEASON, allow_gaps=True)
    return batch.apply_weather_corrections(spark, path, files, resends, SEASON.zone)


def replay_quarantined_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine trips under the default period, then release those that a longer period accepts."""
    out = job_dir(spark, "replay_quarantined_trips", tables_dir)
    overwrite_quarantine(_rejected_trips(spark, tables_dir), f"{out}/rejected_trips")
    return batch.replay_quarantined_trips(spark, f"{out}/rejected_trips", f"{out}/replay-{uuid.uuid4().hex}", SEASON, TripLimits())


def enrich_trips_with_merged_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trips of all months with weather from the main and resent feed files together."""
    resends = table(spark, tables_dir, RESENDS)
    return batch.enrich_trips_with_merged_feed(_trips(spark, tables_dir), _feed(spark, tables_dir), resends, SEASON)


def validate_and_quarantine_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rejected trips; return the accepted ones."""
    out = job_dir(spark, "validate_and_quarantine_trips", tables_dir)
    return batch.validate_and_quarantine_trips(_trips(spark, tables_dir), f"{out}/rejected_trips")


def validate_and_quarantine_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rejected observations; return the accepted ones."""
    out = job_dir(spark, "validate_and_quarantine_observations", tables_dir)
    return batch.validate_and_quarantine_observations(_feed(spark, tables_dir), f"{out}/rejected_observations")


def quarantine_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the trip quarantine with all rejected trips and read it back."""
    out = job_dir(spark, "quarantine_sink", tables_dir)
    return overwrite_quarantine(_rejected_trips(spark, tables_dir), f"{out}/rejected_trips")


def versioned_quarantine_write(spark: SparkSession, tables_dir: str, run_id: str = "default") -> DataFrame:
    """Add this run's rejected trips to a run-versioned quarantine and read them back."""
    out = job_dir(spark, "versioned_quarantine_write", tables_dir)
    rejected = _rejected_trips(spark, tables_dir)
    return write_versioned_quarantine(rejected, f"{out}/rejected_trips", run_id)


def text_trip_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rejected text-export trips and enrich the accepted ones."""
    out = job_dir(spark, "text_trip_backfill", tables_dir)
    return batch.text_trip_backfill(_text_trips(spark, tables_dir), _feed(spark, tables_dir), f"{out}/rejected_text_trips")


def feed_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gate violation across main and resent feed files."""
    return batch.feed_gate_report(_all_feed_files(spark, tables_dir), Period())


def feed_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file monitoring counts."""
    return batch.feed_file_stats(_all_feed_files(spark, tables_dir), Period().zone)
