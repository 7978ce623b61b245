"""Composed batch jobs: validate, gate, quarantine, enrich and report.

Gate order matters: every gate (headers, calendar, repeated hours) runs before
the first write, so a failed run writes nothing and a rerun after a failure
gives the same outputs.  Quarantines are overwritten, never appended.

Scale notes for the full run over a very large trip table:

* The trip table is scanned twice: once for the quarantine write, which also
  measures the quality and reason counts through ``observe`` at no extra pass,
  and once for the enrichment.  Nothing trip-sized is cached.
* The enrichment is one broadcast hash join against the hourly readings, whose
  size is measured by the uniqueness gate.
* All reports (weather classes, hours of day, coverage) come from a single
  aggregation of the enriched trips by (weather class, hour of day), a table of
  at most 72 rows from which each report is derived.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.config import Period, TripLimits
from ridecast.functions.rules import REASONS_COLUMN
from ridecast.operators import checks, duplicates, enrich, reports, validation
from ridecast.sinks.dated import read_dates, replace_dates
from ridecast.sinks.quarantine import is_written, overwrite_quarantine
from ridecast.sources import feed


@dataclass
class RunResult:
    """Outputs of :func:`trip_weather_run`; all are small DataFrames."""

    summary: DataFrame
    by_hour: DataFrame
    quality: DataFrame
    trip_reasons: DataFrame
    observation_reasons: DataFrame
    coverage: DataFrame


def _reason_metrics(reasons: tuple[str, ...]) -> list:
    return [F.count_if(F.array_contains(REASONS_COLUMN, name)).alias(name) for name in reasons]


def _quality_metrics(out_of_period: bool) -> list:
    metrics = [
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(F.size(REASONS_COLUMN) == 0).alias("accepted_count"),
        F.count_if(F.size(REASONS_COLUMN) > 0).alias("rejected_count"),
    ]
    if out_of_period:
        metrics.append(F.count_if(F.array_contains(REASONS_COLUMN, validation.OUT_OF_PERIOD)).alias("out_of_period_count"))
    return metrics


def write_rejects_with_metrics(
    validated: DataFrame, path: str, name: str, reasons: tuple[str, ...], *, out_of_period: bool
) -> dict:
    """Overwrite the quarantine at ``path`` with the rejected rows and return counts.

    The counts (raw, accepted, rejected, per reason) are observed on the same
    pass that writes the quarantine, before its filter, so they cost no scan.
    """
    observation = Observation(name)
    observed = validated.observe(observation, *_quality_metrics(out_of_period), *_reason_metrics(reasons))
    observed.filter(F.size(REASONS_COLUMN) > 0).write.mode("overwrite").parquet(path)
    return dict(observation.get)


def _metrics_reports(spark: SparkSession, trip_metrics: dict, obs_metrics: dict) -> tuple[DataFrame, DataFrame, DataFrame]:
    quality_schema = "source string, raw_count bigint, accepted_count bigint, rejected_count bigint, out_of_period_count bigint"
    quality = spark.createDataFrame(
        [
            ("trips", trip_metrics["raw_count"], trip_metrics["accepted_count"], trip_metrics["rejected_count"], trip_metrics["out_of_period_count"]),
            ("observations", obs_metrics["raw_count"], obs_metrics["accepted_count"], obs_metrics["rejected_count"], None),
        ],
        quality_schema,
    )
    reason_schema = "reason string, count bigint"
    trip_reasons = spark.createDataFrame(
        [(name, trip_metrics[name]) for name in sorted(validation.TRIP_REASONS) if trip_metrics[name]], reason_schema
    )
    obs_reasons = spark.createDataFrame(
        [(name, obs_metrics[name]) for name in sorted(validation.OBSERVATION_REASONS) if obs_metrics[name]], reason_schema
    )
    return quality, trip_reasons, obs_reasons


def enriched_rollup(enriched: DataFrame) -> DataFrame:
    """Enriched trips reduced to (weather class, local hour of day): at most 72 rows."""
    return enriched.groupBy(
        reports.weather_category().alias("weather_category"),
        F.hour("tpep_pickup_datetime").cast(T.IntegerType()).alias("pickup_hour_of_day"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("amount_sum"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count_if(F.col("temperature_2m").isNull()).cast(T.LongType()).alias("no_instant"),
        F.count_if(F.col("precipitation").isNull()).cast(T.LongType()).alias("no_interval"),
    )


def _rollup_reports(rollup: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    by_class = rollup.groupBy("weather_category").agg(
        F.sum("trips").cast(T.LongType()).alias("trip_count"),
        F.round(F.sum("amount_sum") / F.sum("trips"), 2).alias("average_total_amount"),
        F.round(F.sum("distance_sum") / F.sum("trips"), 2).alias("average_trip_distance"),
    ).orderBy("weather_category")
    by_hour = rollup.groupBy("pickup_hour_of_day").agg(
        F.sum("trips").cast(T.LongType()).alias("trip_count")
    ).orderBy("pickup_hour_of_day")
    totals = rollup.agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast(T.LongType()).alias("enriched_count"),
        F.coalesce(F.sum("no_instant"), F.lit(0)).cast(T.LongType()).alias("unmatched_count"),
        F.coalesce(F.sum("no_interval"), F.lit(0)).cast(T.LongType()).alias("missing_precipitation_count"),
    )
    coverage = totals.withColumn(
        "coverage_percent", reports.coverage_percent(F.col("enriched_count"), F.col("unmatched_count"))
    )
    return by_class, by_hour, coverage


def trip_weather_run(
    trips: DataFrame,
    feed_files: DataFrame,
    trip_quarantine: str,
    weather_quarantine: str,
    period: Period | None = None,
    limits: TripLimits | None = None,
) -> RunResult:
    """The whole batch run over trips and feed files.

    Stops with an error, before writing anything, when a feed header is bad, the
    period calendar has a gap or accepted observation instants repeat.
    Otherwise overwrites both quarantines and returns the summaries.
    """
    period = period or Period()
    limits = limits or TripLimits()
    spark = trips.sparkSession

    feed.require_valid_headers(feed_files)
    validated_obs = validation.validate_observations(feed.load_weather_feed(feed_files, check_headers=False), period.zone)
    validated_obs = validated_obs.persist()
    try:
        accepted_obs = validation.clean_observations(validated_obs)
        checks.require_full_calendar(accepted_obs, period)
        hours = checks.require_unique_hours(accepted_obs)

        validated_trips = validation.validate_trips(trips, period, limits)
        trip_metrics = write_rejects_with_metrics(
            validated_trips, trip_quarantine, "trip_quality", validation.TRIP_REASONS, out_of_period=True
        )
        obs_metrics = write_rejects_with_metrics(
            validated_obs, weather_quarantine, "observation_quality", validation.OBSERVATION_REASONS, out_of_period=False
        )

        enriched = enrich.enrich_trips(validation.accepted_trips(trips, period, limits), accepted_obs, hours=hours)
        # The second and last pass over the trips. Every report reads its result,
        # at most 72 rows, so no cache outlives the run.
        rollup = enriched_rollup(enriched)
        rollup = spark.createDataFrame(rollup.collect(), rollup.schema)
        summary, by_hour, coverage = _rollup_reports(rollup)
        quality, trip_reasons, obs_reasons = _metrics_reports(spark, trip_metrics, obs_metrics)
    finally:
        validated_obs.unpersist()
    return RunResult(summary, by_hour, quality, trip_reasons, obs_reasons, coverage)


def report_table(result: RunResult) -> DataFrame:
    """All figures of a run but the weather summary, as rows of report, source, item and value."""

    def figures(frame: DataFrame, report: str, source: Column, item: Column, value: str) -> DataFrame:
        return frame.select(F.lit(report).alias("report"), source.alias("source"), item.alias("item"), F.col(value).cast("double").alias("value"))

    def unpivoted(frame: DataFrame, keys: list[str]) -> DataFrame:
        names = [name for name in frame.columns if name not in keys]
        return frame.select(*keys, *[F.col(name).cast("double") for name in names]).unpivot(keys, names, "item", "value")

    trips, observations = F.lit("trips"), F.lit("observations")
    quality = unpivoted(result.quality, ["source"]).filter("value IS NOT NULL")
    return (
        figures(quality, "quality", F.col("source"), F.col("item"), "value")
        .unionByName(figures(result.trip_reasons, "reasons", trips, F.col("reason"), "count"))
        .unionByName(figures(result.observation_reasons, "reasons", observations, F.col("reason"), "count"))
        .unionByName(figures(unpivoted(result.coverage, []), "coverage", trips, F.col("item"), "value"))
        .unionByName(figures(result.by_hour, "hours", trips, F.col("pickup_hour_of_day").cast("string"), "trip_count"))
    )


def publish_enriched_trips(
    trips: DataFrame,
    feed_files: DataFrame,
    path: str,
    period: Period | None = None,
    limits: TripLimits | None = None,
    *,
    allow_gaps: bool = False,
) -> DataFrame:
    """Replace the period's dates in the lasting table of enriched trips at ``path``; return them read back.

    All gates of the whole run come before the first write, so a stopped run
    leaves the table as it was.  ``allow_gaps`` publishes trips of hours without
    weather too, with null readings.
    """
    period = period or Period()
    accepted_obs = validation.clean_observations(
        validation.validate_observations(feed.load_weather_feed(feed_files), period.zone)
    )
    if not allow_gaps:
        checks.require_full_calendar(accepted_obs, period)
    hours = checks.require_unique_hours(accepted_obs)
    enriched = enrich.enrich_trips(validation.accepted_trips(trips, period, limits), accepted_obs, hours=hours)
    dated = enriched.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    replace_dates(dated, path, "pickup_date", period)
    return read_dates(dated, path, "pickup_date", period)


def replay_quarantined_trips(
    spark: SparkSession, quarantine: str, work: str, period: Period, limits: TripLimits
) -> DataFrame:
    """Validate quarantined trips again; release those that now pass and keep the rest with fresh reasons.

    ``work`` is a folder of this replay alone.  Both parts are complete in it
    before the quarantine is overwritten.  If the replay is stopped, even in the
    middle of that, calling it again with the same folder finishes it without
    reading the quarantine, so no trip is lost.
    """
    if not is_written(spark, f"{work}/kept"):
        trips = validation.unvalidated_trips(spark.read.parquet(quarantine))
        overwrite_quarantine(validation.accepted_trips(trips, period, limits), f"{work}/released")
        overwrite_quarantine(validation.rejected_trips(trips, period, limits), f"{work}/kept")
    if not is_written(spark, f"{work}/finished"):
        overwrite_quarantine(spark.read.parquet(f"{work}/kept"), quarantine)
        spark.range(1).write.mode("overwrite").parquet(f"{work}/finished")
    return spark.read.parquet(f"{work}/released")


def enrich_trips_with_merged_feed(
    trips: DataFrame, feed_files: DataFrame, resent_files: DataFrame, period: Period, limits: TripLimits | None = None
) -> DataFrame:
    """Accepted trips with hourly weather in which resent hours replace the original ones.

    A main file with a bad header fails the job, a resent one is left out.  Of
    the accepted observations of an hour those received last count; the job
    fails when that leaves more than one.
    """
    merged, hours = merged_observations(feed_files, resent_files, period.zone)
    return enrich.enrich_trips(validation.accepted_trips(trips, period, limits), merged, hours=hours)


def merged_observations(feed_files: DataFrame, resent_files: DataFrame, zone: str) -> tuple[DataFrame, int]:
    """One accepted observation per hour, the one received last, and the number of hours."""
    main = feed.load_weather_feed(feed_files, keep=("received_at",))
    accepted = validation.clean_observations(validation.validate_observations(main, zone))
    resent = accepted_from_passing_files(resent_files, zone, keep=("received_at",))
    merged = duplicates.latest_observations(accepted.unionByName(resent))
    hours, most = merged.agg(F.count(F.lit(1)), F.max("reading_count")).first()
    if most and most > 1:
        raise checks.DuplicateHourError(f"After merging, an hour still has {most} observations received at the same time.")
    return merged, hours


def apply_weather_corrections(spark: SparkSession, path: str, feed_files: DataFrame, resent_files: DataFrame, zone: str) -> DataFrame:
    """Give the published trips at ``path`` the merged feed's readings; rewrite only dates on which one differs.

    Returns those dates with their trips and changed trips.  The first pass reads
    only the readings; the second one reads and writes only the dates found.
    """
    merged, hours = merged_observations(feed_files, resent_files, zone)
    published = spark.read.parquet(path)
    names = [*enrich.INSTANT_COLUMNS, *enrich.INTERVAL_COLUMNS]
    readings = enrich.hourly_readings(merged).select(F.col("hour").alias("pickup_hour"), *[F.col(name).alias(f"new_{name}") for name in names])
    corrected = published.join(enrich.bounded_broadcast(readings, 2 * hours), "pickup_hour", "left")
    changed = reduce(Column.__or__, [~F.col(name).eqNullSafe(F.col(f"new_{name}")) for name in names])
    dates = (
        corrected.groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.count_if(changed).alias("changed_count"))
        .filter("changed_count > 0")
    )
    # At most one row per day of the table.
    found = spark.createDataFrame(dates.collect(), dates.schema)
    days = [row.pickup_date for row in found.collect()]
    if days:
        columns = [F.col(f"new_{name}").alias(name) if name in names else F.col(name) for name in published.columns]
        rows = corrected.filter(F.col("pickup_date").isin(days)).select(columns).hint("rebalance", F.col("pickup_date"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date").parquet(path)
    return found


def validate_and_quarantine_trips(
    trips: DataFrame, quarantine: str, period: Period | None = None, limits: TripLimits | None = None
) -> DataFrame:
    """Overwrite the trip quarantine with every rejected trip; return the accepted trips.

    Period and limits are checked before any Spark work.
    """
    period = period or Period()
    limits = limits or TripLimits()
    validation.rejected_trips(trips, period, limits).write.mode("overwrite").parquet(quarantine)
    return validation.accepted_trips(trips, period, limits)


def validate_and_quarantine_observations(feed_files: DataFrame, quarantine: str, zone: str | None = None) -> DataFrame:
    """Overwrite the weather quarantine with every rejected observation; return the accepted ones."""
    validated = validation.validate_observations(feed.load_weather_feed(feed_files), zone or Period().zone)
    validation.rejected_rows(validated).write.mode("overwrite").parquet(quarantine)
    return validation.clean_observations(validated)


def text_trip_backfill(
    text_trips: DataFrame,
    feed_files: DataFrame,
    quarantine: str,
    period: Period | None = None,
    limits: TripLimits | None = None,
) -> DataFrame:
    """Validate text-export trips, quarantine rejects, enrich the accepted ones.

    Stops before writing when a feed header is bad or accepted observation
    instants repeat.
    """
    period = period or Period()
    limits = limits or TripLimits()
    accepted_obs = validation.clean_observations(
        validation.validate_observations(feed.load_weather_feed(feed_files), period.zone)
    )
    hours = checks.require_unique_hours(accepted_obs)
    overwrite_quarantine(validation.rejected_trips(text_trips, period, limits), quarantine)
    return enrich.enrich_trips(validation.accepted_trips(text_trips, period, limits), accepted_obs, hours=hours)


def tag_source(files: DataFrame, source_table: str) -> DataFrame:
    return files.select("file_path", "received_at", "content", F.lit(source_table).alias("source_table"))


def accepted_from_passing_files(files: DataFrame, zone: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted observations of every file that passes the header check; failing files are skipped."""
    rows = feed.load_weather_feed(feed.passing_files(files), check_headers=False, keep=keep)
    return validation.clean_observations(validation.validate_observations(rows, zone))


def feed_gate_report(files: DataFrame, period: Period | None = None) -> DataFrame:
    """Every violation of the header, calendar and repeated-hour gates, as rows.

    Columns: gate, file_path (header failures), hour_utc (calendar gaps and
    repeated instants).  Empty exactly when a run over these files may proceed.
    """
    period = period or Period()
    no_hour = F.lit(None).cast(T.TimestampNTZType()).alias("hour_utc")
    no_file = F.lit(None).cast(T.StringType()).alias("file_path")
    headers = feed.failing_headers(files).select(F.lit("header").alias("gate"), "file_path", no_hour)
    accepted = accepted_from_passing_files(files, period.zone)
    gaps = checks.calendar_gaps(accepted, period, require_rows=False).select(
        F.concat(F.col("gap_kind"), F.lit("_gap")).alias("gate"), no_file, F.col("pickup_hour_utc").alias("hour_utc")
    )
    repeats = checks.duplicate_hours(accepted).select(F.lit("duplicate_hour").alias("gate"), no_file, "time_utc")
    return headers.unionByName(gaps).unionByName(repeats.withColumnRenamed("time_utc", "hour_utc"))


def feed_file_stats(files: DataFrame, zone: str | None = None) -> DataFrame:
    """Per file: header verdict, offset and counts of lines, malformed, accepted and rejected rows.

    ``files`` needs file_path, source_table, received_at and content.  Counts
    are null for files that fail the header check.
    """
    zone = zone or Period().zone
    verdicts = files.select(
        "file_path",
        "source_table",
        "received_at",
        feed.passes_header().alias("passes_header"),
        feed.offset_of().alias("utc_offset_seconds"),
    )
    rows = feed.load_weather_feed(feed.passing_files(files), check_headers=False, keep=("source_table",))
    validated = validation.validate_observations(rows, zone)
    per_file = validated.groupBy("source_table", "file_path").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col(feed.CORRUPT_COLUMN).isNotNull()).cast(T.LongType()).alias("_malformed"),
        F.count_if(F.size(REASONS_COLUMN) == 0).cast(T.LongType()).alias("_accepted"),
        F.count_if(F.size(REASONS_COLUMN) > 0).cast(T.LongType()).alias("_rejected"),
    )
    joined = verdicts.join(per_file, ["source_table", "file_path"], "left")

    def when_passing(name: str, alias: str):
        return F.when(F.col("passes_header"), F.coalesce(F.col(name), F.lit(0).cast(T.LongType()))).alias(alias)

    return joined.select(
        "file_path",
        "source_table",
        "received_at",
        "passes_header",
        "utc_offset_seconds",
        when_passing("_lines", "data_line_count"),
        when_passing("_malformed", "malformed_count"),
        when_passing("_accepted", "accepted_count"),
        when_passing("_rejected", "rejected_count"),
    )
