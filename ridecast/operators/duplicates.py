"""Repeated rows, repeated references and resent weather hours.

All of these are exact comparisons over every column, where two nulls are
equal and two NaNs are equal: exactly Spark's grouping semantics.  Each is a
two-level grouped aggregation, so a hot group (one row copied a million times)
is reduced by partial aggregation inside each task before any shuffle, and no
group is ever gathered into one task as a list of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duplicate_rows(frame: DataFrame, columns: list[str] | None = None, count_column: str = "copies") -> DataFrame:
    """One row per distinct row occurring at least twice, with its number of copies."""
    keys = columns or frame.columns
    counts = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_column))
    return counts.filter(F.col(count_column) > 1)


def reference_conflicts(frame: DataFrame, key: str) -> DataFrame:
    """Per key occurring more than once: row_count and version_count (distinct rows).

    version_count 1 means exact repeats; above 1 means differing versions.
    """
    versions = frame.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").cast(T.LongType()).alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
    )
    return per_key.filter(F.col("row_count") > 1)


def resend_conflicts(accepted_obs: DataFrame) -> DataFrame:
    """Instants held by several accepted observations, and whether their values agree.

    Columns: time_utc, row_count, value_count (distinct temperature, code and
    precipitation triples, nulls equal) and file_paths (sorted distinct paths).
    """
    per_value = accepted_obs.groupBy("time_utc", "temperature_2m", "weather_code", "precipitation").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.collect_set("file_path").alias("_paths"),
    )
    per_hour = per_value.groupBy("time_utc").agg(
        F.sum("_rows").cast(T.LongType()).alias("row_count"),
        F.count(F.lit(1)).alias("value_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_paths")))).alias("file_paths"),
    )
    return per_hour.filter(F.col("row_count") > 1)


def merge_resent_observations(accepted_obs: DataFrame) -> DataFrame:
    """Resolve every instant to one observation: the most recently received file wins.

    A resent file is a re-export or a correction, so for an hour held by several
    accepted observations the one from the file received last replaces earlier
    ones; equal arrival times fall back to the greater file path.  Input rows
    need ``received_at``.  Columns: time_utc, time, temperature_2m, weather_code,
    precipitation, file_path, received_at and reading_count (rows seen for the
    hour, 1 when it was never resent).
    """
    value = F.struct("time", "temperature_2m", "weather_code", "precipitation", "file_path", "received_at")
    order = F.struct("received_at", "file_path")
    merged = accepted_obs.groupBy("time_utc").agg(
        F.max_by(value, order).alias("_chosen"),
        F.count(F.lit(1)).alias("reading_count"),
    )
    return merged.select(
        "time_utc",
        "_chosen.time",
        "_chosen.temperature_2m",
        "_chosen.weather_code",
        "_chosen.precipitation",
        "_chosen.file_path",
        "_chosen.received_at",
        "reading_count",
    )


def latest_observations(accepted_obs: DataFrame) -> DataFrame:
    """Per instant the observation of the file received last, with all its values, nulls included.

    ``reading_count`` tells how many observations that arrival holds for the
    instant; above 1 the choice is ambiguous.  Input rows need ``received_at``.
    """
    value = F.struct("temperature_2m", "weather_code", "precipitation")
    arrivals = accepted_obs.groupBy("time_utc", "received_at").agg(
        F.min(value).alias("value"), F.count(F.lit(1)).alias("reading_count")
    )
    latest = arrivals.groupBy("time_utc").agg(
        F.max_by(F.struct("value", "reading_count"), F.struct("received_at")).alias("latest")
    )
    return latest.select("time_utc", "latest.value.*", "latest.reading_count")
