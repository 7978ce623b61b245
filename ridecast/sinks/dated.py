"""A lasting table divided by date, in which a run replaces whole dates.

Dates of the run's period are replaced, also those that have no rows any more;
all other dates stay as they are.  Running a period again gives the same table.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridecast.config import Period


def replace_dates(frame: DataFrame, path: str, column: str, period: Period) -> None:
    """Replace the dates of ``period`` in the table at ``path`` with the rows of ``frame``."""
    # The pass that writes the rows also tells which dates have any.
    written = Observation()
    # Few files per date, while Spark still splits a date that is much larger than others.
    rows = frame.hint("rebalance", F.col(column)).observe(written, F.collect_set(column).alias("days"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    start, end = date.fromisoformat(period.start), date.fromisoformat(period.end)
    days = {start + timedelta(days=day) for day in range((end - start).days)}
    # Spark leaves dates alone that get no rows, so those are emptied by themselves.
    filled = set(written.get["days"])
    nothing = frame.sparkSession.createDataFrame([], frame.drop(column).schema)
    for day in sorted(days - filled):
        nothing.write.mode("overwrite").parquet(f"{path}/{column}={day}")


def read_dates(like: DataFrame, path: str, column: str, period: Period) -> DataFrame:
    """The period's rows of the table at ``path``, with the columns of ``like``."""
    day = F.col(column)
    table = like.sparkSession.read.schema(like.schema).parquet(path)
    return table.filter((day >= F.lit(period.start).cast("date")) & (day < F.lit(period.end).cast("date"))).select(like.columns)
