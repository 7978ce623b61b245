"""Column expressions for wall-clock labels, fixed offsets and UTC instants.

Every instant is held as a ``TIMESTAMP_NTZ`` whose value is UTC, and every wall
clock as a ``TIMESTAMP_NTZ`` in an explicit zone.  Nothing here reads the session
time zone, so results are the same whatever ``spark.sql.session.timeZone`` is.
All expressions are Spark built-ins and stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted shape of a wall-clock label: date, a space or 'T', hours and minutes,
# then optional seconds with one to six fraction digits.  ASCII digits only and
# nothing around it; \z (not $) so a final newline does not slip through.
LABEL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def one_hour() -> Column:
    """A one-hour day-time interval literal."""
    return F.make_dt_interval(F.lit(0), F.lit(1))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def strict_label(label: Column | str) -> Column:
    """Parse a text label into a wall-clock timestamp, or null when it is malformed.

    ``try_cast`` alone accepts bare dates and silently drops zone suffixes, so the
    whole text is checked against :data:`LABEL_PATTERN` first.  Impossible dates
    and hour 24 come out null from the cast.  Never raises, with ANSI on or off.
    """
    text = _col(label).cast(T.StringType())
    return F.when(text.rlike(LABEL_PATTERN), text.try_cast(T.TimestampNTZType()))


def wall_clock(column: Column | str, data_type: T.DataType, zone: str) -> Column:
    """Normalize a time column of any supported type to a wall clock in ``zone``.

    Text is parsed strictly; a zone-less timestamp is already a wall clock; a
    zoned timestamp is an instant and is shown in ``zone`` without consulting the
    session zone.
    """
    value = _col(column)
    if isinstance(data_type, T.TimestampNTZType):
        return value
    if isinstance(data_type, T.TimestampType):
        seconds = (F.unix_micros(value) / F.lit(1_000_000)).cast(T.DecimalType(18, 6))
        utc = _epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
        return utc_to_local(utc, zone)
    return strict_label(value)


def local_to_utc(local: Column | str, zone: str) -> Column:
    """Wall clock in ``zone`` to UTC.

    A wall-clock time that occurs twice (autumn) takes the earlier instant; one
    skipped by the spring change moves forward by the size of the gap.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(local))


def utc_to_local(utc: Column | str, zone: str) -> Column:
    """UTC instant to the wall clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(utc))


def at_fixed_offset(label: Column | str, offset_seconds: Column | str) -> Column:
    """Read a label at a fixed UTC offset: the label taken as UTC minus the offset.

    The offset overrides the zone's own rules, so a file stamped at -14400 keeps
    that offset even across a clock change.  Null when the label or offset is bad.
    """
    offset = _col(offset_seconds).cast(T.DecimalType(18, 6))
    return strict_label(label) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), offset)


def floor_hour(instant: Column | str) -> Column:
    """Truncate to the whole hour by its fields, which never consults a zone."""
    value = _col(instant)
    return F.make_timestamp_ntz(
        F.year(value), F.month(value), F.dayofmonth(value), F.hour(value), F.lit(0), F.lit(0)
    )


def elapsed_seconds(start_utc: Column | str, end_utc: Column | str) -> Column:
    """Elapsed seconds between two UTC instants; fractional and negative allowed."""
    interval = _col(end_utc) - _col(start_utc)
    return interval.cast(T.DecimalType(20, 6)).cast(T.DoubleType())


def local_midnight(day: str) -> Column:
    """Typed wall-clock literal for the start of a canonical ``YYYY-MM-DD`` date."""
    return F.lit(datetime.combine(date.fromisoformat(day), datetime.min.time()).isoformat(" ")).cast(
        T.TimestampNTZType()
    )


def to_micros(utc: Column | str) -> Column:
    """A UTC instant as microseconds since 1970."""
    return ((_col(utc) - _epoch_ntz()).cast(T.DecimalType(20, 6)) * 1_000_000).cast(T.LongType())


def from_micros(micros: Column | str) -> Column:
    """The UTC instant that lies this many microseconds after 1970."""
    seconds = (_col(micros).cast(T.DecimalType(20, 0)) / 1_000_000).cast(T.DecimalType(18, 6))
    return _epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
