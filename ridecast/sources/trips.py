"""Trip tables: Parquet read with its stored schema, plus the required-column check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Columns the validation rules read by name; every other column passes through.
REQUIRED_TRIP_COLUMNS = (PICKUP, DROPOFF, "trip_distance", "total_amount", "passenger_count")


class MissingColumnError(ValueError):
    """A trip table lacks a column that validation needs."""


def require_trip_columns(trips: DataFrame) -> DataFrame:
    """Fail fast, from the schema alone, when a required trip column is absent."""
    missing = [name for name in REQUIRED_TRIP_COLUMNS if name not in trips.columns]
    if missing:
        raise MissingColumnError(f"Trip data is missing required columns: {', '.join(missing)}")
    return trips


def scan_trips(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read trip Parquet files (a file, a folder or a glob) with their stored schema.

    Nothing is parsed, filtered or converted: zone-less wall-clock times stay
    ``TIMESTAMP_NTZ``, NaN and infinities stay as stored.  Filters and column
    selections applied later are pushed into the Parquet scan by Catalyst.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return require_trip_columns(spark.read.parquet(*paths))
