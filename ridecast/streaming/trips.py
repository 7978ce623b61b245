"""Structured Streaming over arriving trip files and weather feed files.

Every stream reads files as they land (any order, any batch size), applies the
same row-wise operators as the batch jobs, and writes to sinks that survive a
restart without losing or repeating output:

* row outputs (accepted trips, quarantined rejects, enriched trips) go to
  Parquet file sinks, whose commit log makes each micro-batch land exactly once;
* running reports are streaming aggregations in complete mode whose current
  state is written to a small table of its own at each micro-batch, so
  replaying a batch after a failure rewrites the same table;
* feed ingestion and deduplication write each micro-batch into its own
  ``batch_id=N`` folder, replaced on replay.

State lives in the checkpoint folder of each query.  The hourly weather that
streams join against is validated once, gated for repeated hours before any
stream starts, and written to a Parquet table that every micro-batch reads, so
the feed is not re-parsed per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridecast.config import Period, TripLimits
from ridecast.functions.rules import REASONS_COLUMN
from ridecast.operators import checks, enrich, reports, validation
from ridecast.sources import feed


OLDEST_FILE = "36500d"


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder, glob or file) as an unbounded stream.

    Files count however old they are: by default Spark would silently skip one
    that is dated a week before the newest file seen.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_completion(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries; stop the others if one fails."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def append_files(frame: DataFrame, path: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Exactly-once append of a stream's rows to a Parquet file sink; processes what is available."""
    writer = frame.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.outputMode("append").trigger(availableNow=True).start()


def replace_table_each_batch(frame: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Write the complete state of a streaming aggregate after every micro-batch.

    Each state gets a folder of its own under ``path``, and
    :func:`latest_state` reads the newest finished one, so a reader never meets
    a table that is being replaced.
    """

    def write_state(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{batch_id}")
        finished = batch.sparkSession.range(batch_id, batch_id + 1, numPartitions=1)
        finished.write.mode("append").parquet(f"{path}/finished")

    return (
        frame.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_state)
        .trigger(availableNow=True)
        .start()
    )


def latest_state(spark: SparkSession, path: str) -> DataFrame:
    """The newest state that :func:`replace_table_each_batch` finished under ``path``."""
    newest = spark.read.schema("id long").parquet(f"{path}/finished").agg(F.max("id")).first()[0]
    return spark.read.parquet(f"{path}/{newest}")


def validate_stream(
    trips: DataFrame, period: Period, limits: TripLimits
) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of a trip stream, validated row by row."""
    return validation.accepted_trips(trips, period, limits), validation.rejected_trips(trips, period, limits)


def write_readings_table(accepted_obs: DataFrame, path: str) -> DataFrame:
    """Gate repeated hours, then write the hourly readings once and read them back.

    The written table cuts the lineage back to the feed files, so each
    micro-batch of a stream joins a small Parquet table instead of re-parsing
    the feed.
    """
    hours = checks.require_unique_hours(accepted_obs)
    enrich.hourly_readings(accepted_obs).write.mode("overwrite").parquet(path)
    readings = accepted_obs.sparkSession.read.parquet(path)
    return enrich.bounded_broadcast(readings, 2 * hours)


def enrich_stream(accepted: DataFrame, readings: DataFrame) -> DataFrame:
    """Stream-static left join of accepted trips to the hourly readings table."""
    trips = enrich.with_pickup_hour(accepted)
    right = readings.withColumnRenamed("hour", "_reading_hour")
    joined = trips.join(right, trips.pickup_hour == right._reading_hour, "left")
    return joined.select(*trips.columns, *enrich.INSTANT_COLUMNS, *enrich.INTERVAL_COLUMNS)


def running_summary_by_weather(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(reports.weather_category().alias("weather_category")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.round(F.avg("total_amount"), 2).alias("average_total_amount"),
        F.round(F.avg("trip_distance"), 2).alias("average_trip_distance"),
    )


def running_summary_by_hour(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(F.hour("tpep_pickup_datetime").cast(T.IntegerType()).alias("pickup_hour_of_day")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def running_reason_counts(rejected: DataFrame) -> DataFrame:
    return rejected.select(F.explode(REASONS_COLUMN).alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("count")
    )


def running_quality_counts(validated: DataFrame) -> DataFrame:
    reasons = F.col(REASONS_COLUMN)
    return validated.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(F.size(reasons) == 0).cast(T.LongType()).alias("accepted_count"),
        F.count_if(F.size(reasons) > 0).cast(T.LongType()).alias("rejected_count"),
        F.count_if(F.array_contains(reasons, validation.OUT_OF_PERIOD)).cast(T.LongType()).alias("out_of_period_count"),
    )


def running_match_coverage(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        F.count(F.lit(1)).alias("enriched_count"),
        F.count_if(F.col("temperature_2m").isNull()).cast(T.LongType()).alias("unmatched_count"),
        F.count_if(F.col("precipitation").isNull()).cast(T.LongType()).alias("missing_precipitation_count"),
    ).withColumn("coverage_percent", reports.coverage_percent(F.col("enriched_count"), F.col("unmatched_count")))


def dedupe_batch(path: str, columns: list[str], time_column: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler: add the batch's rows that no earlier batch has brought, once each.

    The table at ``path`` is itself the memory of what has been seen, so nothing
    grows inside the executors.  Equal rows have the same day, and a batch is
    compared only with the days that occur in it.  Nulls are equal to each
    other, and so are NaNs.  A batch replayed after a failure replaces its own
    folder.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns, F.lit(batch_id).cast("long").alias("batch_id"), F.to_date(time_column).alias("day"))
        seen_or_new = rows
        if batch_id > 0:
            days = [row.day for row in rows.select("day").distinct().collect() if row.day]
            earlier = batch.sparkSession.read.schema(rows.schema).parquet(path)
            earlier = earlier.where((F.col("batch_id") < batch_id) & (F.col("day").isin(days) | F.col("day").isNull()))
            seen_or_new = earlier.unionByName(rows)
        first_seen = seen_or_new.groupBy(*columns, "day").agg(F.min("batch_id").alias("batch_id"))
        new = first_seen.where(F.col("batch_id") == batch_id).drop("batch_id").hint("rebalance", F.col("day"))
        new.write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch_id={batch_id}")

    return handle


def ingest_feed_batch(out: str, zone: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler: header gate, validation, then both sinks for this batch."""

    def handle(files: DataFrame, batch_id: int) -> None:
        feed.require_valid_headers(files)
        validated = validation.validate_observations(feed.load_weather_feed(files, check_headers=False), zone).persist()
        try:
            validation.clean_observations(validated).write.mode("overwrite").parquet(f"{out}/accepted/batch_id={batch_id}")
            validation.rejected_rows(validated).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        finally:
            validated.unpersist()

    return handle
