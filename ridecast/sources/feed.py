"""Hourly weather feed files: a metadata preamble, one exact header, then CSV rows.

A feed file looks like this (lines end in LF or CRLF)::

    latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation
    40.74,-73.98,27.0,-14400,America/New_York,GMT-4

    time,temperature_2m (°C),weather_code (wmo code),precipitation (mm)
    2024-01-01T00:00,1.9,3,0.5

The functions here take a DataFrame with one row per file (``file_path`` and the
whole text in ``content``), either a table that already holds the files or the
result of :func:`read_feed_files` over a folder of text files.  Each file stays
one row until its lines are exploded, so a file must fit in one task's memory;
the number of files, not their size, sets the parallelism.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.functions.times import wall_clock

# The one accepted header of the hourly data section, compared byte for byte.
HOURLY_HEADER = "time,temperature_2m (°C),weather_code (wmo code),precipitation (mm)"

# Typed layout of a data line; the last field receives malformed lines verbatim.
CORRUPT_COLUMN = "corrupt_record"
OBSERVATION_SCHEMA = (
    f"time STRING, temperature_2m DOUBLE, weather_code INT, precipitation DOUBLE, {CORRUPT_COLUMN} STRING"
)

FEED_COLUMNS = (
    "file_path",
    "raw_weather_row",
    "utc_offset_seconds",
    "time",
    "temperature_2m",
    "weather_code",
    "precipitation",
    CORRUPT_COLUMN,
)


class FeedHeaderError(ValueError):
    """At least one feed file has a missing, altered or repeated hourly header."""


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per text file under ``path``: file_path, received_at and content.

    ``received_at`` is the file's modification time as a UTC wall clock.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        wall_clock(F.col("_metadata.file_modification_time"), T.TimestampType(), "UTC").alias("received_at"),
        F.col("value").alias("content"),
    )


def _lines(content: Column | str = "content") -> Column:
    value = F.col(content) if isinstance(content, str) else content
    return F.split(value, r"\r?\n")


def _time_line_count(content: Column | str = "content") -> Column:
    return F.size(F.filter(_lines(content), lambda line: line.startswith("time,"))).cast(T.LongType())


def _has_exact_header(content: Column | str = "content") -> Column:
    return F.array_contains(_lines(content), F.lit(HOURLY_HEADER))


def passes_header(content: Column | str = "content") -> Column:
    """True when some line equals the header and exactly one line starts with 'time,'."""
    return _has_exact_header(content) & (_time_line_count(content) == 1)


def header_checks(files: DataFrame) -> DataFrame:
    """Per file: whether some line equals the header and how many lines start with 'time,'.

    A file passes when it has the exact header and exactly one 'time,' line, so a
    reordered, re-labelled, missing or repeated header all fail.
    """
    return files.select(
        "file_path",
        _has_exact_header().alias("has_exact_header"),
        _time_line_count().alias("time_line_count"),
        passes_header().alias("passes_header"),
    )


def failing_headers(files: DataFrame) -> DataFrame:
    """Files that fail the header check: file_path, has_exact_header, time_line_count."""
    return header_checks(files).filter(~F.col("passes_header")).drop("passes_header")


def require_valid_headers(files: DataFrame) -> None:
    """Gate: raise :class:`FeedHeaderError` when any file fails the header check.

    Runs one small job over the file table.
    """
    total, first = failing_headers(files).agg(F.count("*"), F.min("file_path")).first()
    if total:
        raise FeedHeaderError(f"{total} feed files lack the line {HOURLY_HEADER!r} or repeat it, first {first}")


def offset_of(content: Column | str = "content") -> Column:
    """Fourth comma-separated field of a file's second line as integer seconds.

    The first (names) line is not checked.  A missing line, an empty field or a
    field that is not an integer gives null.
    """
    second_line = F.get(_lines(content), 1)
    return F.split_part(second_line, F.lit(","), F.lit(4)).try_cast(T.IntegerType())


def file_offsets(files: DataFrame) -> DataFrame:
    """One row per file: file_path and its fixed utc_offset_seconds."""
    return files.select("file_path", offset_of().alias("utc_offset_seconds"))


def data_lines(files: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line after the header that is not blank once spaces are trimmed.

    Lines are numbered from 1 and kept verbatim, repeats included; a tab-only
    line is data.  ``keep`` names extra per-file columns to carry onto each line.
    """
    # Split once per file and locate the header before exploding, so per-line
    # rows never re-split the file text.
    split = files.select("file_path", *keep, _lines().alias("_lines"))
    located = split.select(
        "file_path", *keep, "_lines", F.array_position("_lines", F.lit(HOURLY_HEADER)).alias("_header_line")
    )
    exploded = located.select(
        "file_path", *keep, "_header_line", F.posexplode("_lines").alias("_index", "raw_weather_row")
    )
    line_number = (F.col("_index") + 1).cast(T.IntegerType())
    return exploded.filter(
        (F.col("_index") >= F.col("_header_line")) & (F.length(F.trim("raw_weather_row")) > 0)
    ).select("file_path", *keep, line_number.alias("line_number"), "raw_weather_row")


def parse_permissive(lines: DataFrame, line_column: str = "raw_weather_row") -> DataFrame:
    """Type each data line, keeping malformed lines with their text in corrupt_record.

    A wrong field count or a non-empty number that does not parse marks the line
    corrupt, while the fields that do parse are still filled.  'NaN', 'Inf' and
    '-Inf' are numbers; an empty weather code is null and fine; the time label
    stays text.
    """
    parsed = F.from_csv(
        F.col(line_column),
        OBSERVATION_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN},
    )
    others = list(lines.columns)
    return lines.select(*others, parsed.alias("_parsed")).select(*others, "_parsed.*")


def load_weather_feed(files: DataFrame, *, check_headers: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read feed files into typed observation rows.

    With ``check_headers`` (the default) the read fails as a whole when any file
    fails the header check.  Columns: file_path, raw_weather_row,
    utc_offset_seconds, time (text), temperature_2m, weather_code, precipitation,
    corrupt_record, then any per-file columns named in ``keep``.
    """
    if check_headers:
        require_valid_headers(files)
    with_offset = files.select("file_path", "content", *keep, offset_of().alias("utc_offset_seconds"))
    rows = data_lines(with_offset, keep=("utc_offset_seconds", *keep))
    return parse_permissive(rows).select(*FEED_COLUMNS, *keep)


def passing_files(files: DataFrame) -> DataFrame:
    """Only the files that pass the header check, with all their columns."""
    return files.filter(passes_header())
