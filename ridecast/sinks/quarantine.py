"""Quarantine datasets: rejected rows kept with their raw values and reasons.

Two layouts:

* :func:`overwrite_quarantine` replaces one Parquet dataset per source; each
  run replaces the last and nothing is versioned.
* :func:`write_versioned_quarantine` keeps one partition per run id under a
  root folder.  A run overwrites its own folder only, also when it has no
  rejects, so earlier runs stay intact and rerunning a run id is idempotent.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_COLUMN = "run_id"


def overwrite_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Replace the dataset at ``path`` with ``rejected`` and return it read back."""
    rejected.write.mode("overwrite").parquet(path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to the dataset at ``path`` has finished."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def write_versioned_quarantine(rejected: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write this run's rejected rows under ``root`` as partition ``run_id``.

    Other runs' partitions are untouched; writing the same ``run_id`` again
    replaces only that run.  Returns this run's rows read back.
    """
    if not isinstance(run_id, str) or not run_id:
        raise ValueError("run_id must be a non-empty text.")
    folder = f"{root}/{RUN_COLUMN}={quote(run_id, safe='')}"
    rejected.write.mode("overwrite").parquet(folder)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(folder).withColumn(RUN_COLUMN, F.lit(run_id))
