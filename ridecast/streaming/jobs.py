"""Named streaming jobs over a folder of tables, each a function of (spark, tables_dir).

Each job streams the ``taxi_trips`` (or ``weather_feed_files``) Parquet files,
processes everything available, stops, and returns its sink read back.  Sinks
and checkpoints live under the job's shared output folder
(:func:`ridecast.plans.storage.job_dir`), so running a job again resumes from
its checkpoint: nothing already written is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecast.config import Period, TripLimits
from ridecast.operators import validation
from ridecast.plans.storage import job_dir, stream_path, table
from ridecast.sources import feed
from ridecast.streaming import trips as streams

TRIPS = "taxi_trips"
FEED = "weather_feed_files"

TRIP_COLUMNS = [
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
]


def _trip_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = table(spark, tables_dir, TRIPS).schema
    return streams.file_stream(spark, stream_path(tables_dir, TRIPS), schema)


def _readings(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    accepted_obs = validation.clean_observations(
        validation.validate_observations(feed.load_weather_feed(table(spark, tables_dir, FEED)), Period().zone)
    )
    return streams.write_readings_table(accepted_obs, f"{out}/readings")


def _sink_schema_frame(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out}/{name}")


def stream_validate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate arriving trips into an accepted sink and a quarantine sink; return the accepted."""
    out = job_dir(spark, "stream_validate_trips", tables_dir)
    accepted, rejected = streams.validate_stream(_trip_stream(spark, tables_dir), Period(), TripLimits())
    streams.run_to_completion(
        [
            streams.append_files(accepted, f"{out}/accepted", f"{out}/checkpoints/accepted"),
            streams.append_files(rejected, f"{out}/quarantine", f"{out}/checkpoints/quarantine"),
        ]
    )
    return _sink_schema_frame(spark, out, "accepted")


def stream_enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich arriving accepted trips with hourly readings; fails first on repeated hours."""
    out = job_dir(spark, "stream_enrich_trips", tables_dir)
    readings = _readings(spark, tables_dir, out)
    accepted = validation.accepted_trips(_trip_stream(spark, tables_dir), Period(), TripLimits())
    enriched = streams.enrich_stream(accepted, readings)
    streams.run_to_completion([streams.append_files(enriched, f"{out}/enriched", f"{out}/checkpoints/enriched")])
    return _sink_schema_frame(spark, out, "enriched")


def _running_enriched_report(spark: SparkSession, tables_dir: str, job: str, report) -> DataFrame:
    out = job_dir(spark, job, tables_dir)
    readings = _readings(spark, tables_dir, out)
    accepted = validation.accepted_trips(_trip_stream(spark, tables_dir), Period(), TripLimits())
    state = report(streams.enrich_stream(accepted, readings))
    streams.run_to_completion([streams.replace_table_each_batch(state, f"{out}/state", f"{out}/checkpoints/state")])
    return streams.latest_state(spark, f"{out}/state")


def stream_summary_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running trip count, mean amount and mean distance per precipitation class."""
    result = _running_enriched_report(spark, tables_dir, "stream_summary_by_weather", streams.running_summary_by_weather)
    return result.orderBy("weather_category")


def stream_summary_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running trip counts per local pickup hour of day."""
    result = _running_enriched_report(spark, tables_dir, "stream_summary_by_hour", streams.running_summary_by_hour)
    return result.orderBy("pickup_hour_of_day")


def stream_match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running weather match coverage of accepted trips."""
    return _running_enriched_report(spark, tables_dir, "stream_match_coverage", streams.running_match_coverage)


def stream_rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of trip rejection reasons."""
    out = job_dir(spark, "stream_rejection_reason_counts", tables_dir)
    rejected = validation.rejected_trips(_trip_stream(spark, tables_dir), Period(), TripLimits())
    state = streams.running_reason_counts(rejected)
    streams.run_to_completion([streams.replace_table_each_batch(state, f"{out}/state", f"{out}/checkpoints/state")])
    return streams.latest_state(spark, f"{out}/state").orderBy("reason")


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running raw, accepted, rejected and out-of-period trip counts."""
    out = job_dir(spark, "stream_quality_counts", tables_dir)
    validated = validation.validate_trips(_trip_stream(spark, tables_dir), Period(), TripLimits())
    state = streams.running_quality_counts(validated)
    streams.run_to_completion([streams.replace_table_each_batch(state, f"{out}/state", f"{out}/checkpoints/state")])
    return streams.latest_state(spark, f"{out}/state")


def stream_weather_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest arriving feed files: header gate, validation, accepted and quarantine sinks."""
    out = job_dir(spark, "stream_weather_feed_ingest", tables_dir)
    files = table(spark, tables_dir, FEED)
    stream = streams.file_stream(spark, stream_path(tables_dir, FEED), files.schema)
    query = (
        stream.writeStream.option("checkpointLocation", f"{out}/checkpoints/ingest")
        .foreachBatch(streams.ingest_feed_batch(out, Period().zone))
        .trigger(availableNow=True)
        .start()
    )
    streams.run_to_completion([query])
    schema = validation.validate_observations(feed.load_weather_feed(files, check_headers=False), Period().zone).schema
    accepted = spark.read.schema(schema.add("batch_id", "long")).parquet(f"{out}/accepted")
    return accepted.drop("batch_id")


def stream_dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop arriving trip rows identical in every field to one seen before."""
    out = job_dir(spark, "stream_dedupe_trips", tables_dir)
    trips = _trip_stream(spark, tables_dir)
    query = (
        trips.writeStream.option("checkpointLocation", f"{out}/checkpoints/distinct_by_day")
        .foreachBatch(streams.dedupe_batch(f"{out}/distinct_by_day", TRIP_COLUMNS, "tpep_pickup_datetime"))
        .trigger(availableNow=True)
        .start()
    )
    streams.run_to_completion([query])
    schema = trips.select(TRIP_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{out}/distinct_by_day").select(TRIP_COLUMNS)
