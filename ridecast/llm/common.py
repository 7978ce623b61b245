"""Small helpers that the text operators share."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ridecast.plans.storage import shared_root

# A task handles its rows in slices of about this many bytes of text, so that
# its memory does not depend on how many rows Spark puts into an Arrow batch.
SLICE_BYTES = 8 << 20


def new_folder(spark: SparkSession, purpose: str) -> str:
    """URI of a folder of this run's own, under the folder all executors share."""
    root = shared_root(spark)
    root = root if "://" in root or root.startswith("file:") else f"file://{posixpath.abspath(root)}"
    return f"{root}/ridecast/{purpose}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back.

    This cuts the lineage: later steps re-read files instead of recomputing,
    also after an executor is lost.  The files go when the application ends.
    """
    spark = frame.sparkSession
    path = new_folder(spark, purpose)
    try:
        frame.write.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(frame.schema).parquet(path)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path inside it."""
    return fs.FileSystem.from_uri(uri)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each slice.

    Rows are never cut: a single longer text makes a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = size = 0
        for row, length in enumerate(sizes):
            if size and size + length > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch, null as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]
