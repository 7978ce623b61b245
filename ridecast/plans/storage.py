"""Where jobs read their tables and write their outputs.

Tables live in one folder, one Parquet dataset per table name
(``<folder>/<name>.parquet``, a file or a folder of files).

Outputs (quarantines, stream sinks and checkpoints) go under a shared folder
that every executor can reach.  It is taken from the session, in order:

1. ``spark.ridecast.outputDir``, set by whoever runs the jobs;
2. ``spark.checkpoint.dir``, the cluster's shared checkpoint folder;
3. on one machine, ``spark.sql.warehouse.dir``, where Spark keeps managed tables.

On a cluster one of the first two must be set: the warehouse folder is local to
each machine unless someone has moved it.

The library never changes these settings.  Each job's outputs sit in a
subfolder named after the job and a digest of its input folder and parameters,
so runs over different inputs never overwrite each other while reruns of the
same job land on the same place (which is what makes overwrites and stream
checkpoints idempotent).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "spark.ridecast.outputDir"

# Optional: spread a large table over this many partitions right after the scan.
# For inputs written as a few huge row groups, whose scan yields fewer tasks
# than cores; off by default, since well-laid-out files are already split by
# the scan and a round-robin shuffle of a very large table would be pure cost.
REBALANCE_SETTING = "spark.ridecast.rebalancePartitions"


def table(spark: SparkSession, tables_dir: str, name: str, *, large: bool = False) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; ``large`` tables honour the rebalance setting."""
    frame = spark.read.parquet(table_path(tables_dir, name))
    partitions = int(spark.conf.get(REBALANCE_SETTING, "0") or 0)
    if large and partitions > 0:
        frame = frame.repartition(partitions)
    return frame


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path for streaming the files of table ``name``.

    The file stream source needs a folder or a glob, and a table may be a
    single Parquet file; a one-alternative brace glob names exactly this table
    whether it is one file or a folder of files.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def shared_root(spark: SparkSession) -> str:
    """The shared output folder named by the session (see module docstring)."""
    for key in (OUTPUT_DIR_SETTING, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"Set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir to a folder that all executors share.")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """Output folder of one job over one set of inputs and parameters."""
    digest = hashlib.sha1("|".join(str(item) for item in inputs).encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/ridecast/{job}/{digest}"
