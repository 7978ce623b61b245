from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridecast.functions.times import at_fixed_offset, elapsed_seconds, floor_hour, local_to_utc, strict_label, utc_to_local

NY = "America/New_York"

LABELS = [
    ("2024-01-01T10:00", datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01 10:00", datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01T10:00:00", datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01 10:00:00.000000", datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01 10:00:00.5", datetime(2024, 1, 1, 10, 0, 0, 500000)),
    ("2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
    ("2024-02-30 10:00", None),
    ("2024-01-01 24:00:00", None),
    ("2024-01-01", None),
    ("2024-01-01T10:00Z", None),
    ("2024-01-01 10:00:00+00:00", None),
    ("2024-01-01 10:00 EST", None),
    (" 2024-01-01 10:00", None),
    ("2024-01-01 10:00 ", None),
    ("2024-01-01 10:00\n", None),
    ("2024/01/01 10:00", None),
    ("２０２４-01-01 10:00", None),
    ("2024-01-01 10:00:00.1234567", None),
    ("not-a-date", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_labels(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        frame = spark.createDataFrame([(label,) for label, _ in LABELS], "label string")
        parsed = [row.value for row in frame.select(strict_label("label").alias("value")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert parsed == [expected for _, expected in LABELS]


def _instants(spark):
    rows = [
        (datetime(2024, 1, 1, 10, 37),),  # winter, -5h
        (datetime(2024, 3, 10, 2, 30),),  # skipped by the spring change
        (datetime(2023, 11, 5, 1, 30),),  # repeated in autumn: earlier instant
        (datetime(2024, 7, 1, 12, 0),),  # summer, -4h
    ]
    frame = spark.createDataFrame(rows, "local timestamp_ntz")
    return [
        (row.utc, row.back, row.hour)
        for row in frame.select(
            local_to_utc("local", NY).alias("utc"),
            utc_to_local(local_to_utc("local", NY), NY).alias("back"),
            floor_hour(local_to_utc("local", NY)).alias("hour"),
        ).collect()
    ]


EXPECTED_INSTANTS = [
    (datetime(2024, 1, 1, 15, 37), datetime(2024, 1, 1, 10, 37), datetime(2024, 1, 1, 15, 0)),
    (datetime(2024, 3, 10, 7, 30), datetime(2024, 3, 10, 3, 30), datetime(2024, 3, 10, 7, 0)),
    (datetime(2023, 11, 5, 5, 30), datetime(2023, 11, 5, 1, 30), datetime(2023, 11, 5, 5, 0)),
    (datetime(2024, 7, 1, 16, 0), datetime(2024, 7, 1, 12, 0), datetime(2024, 7, 1, 16, 0)),
]


def test_zone_rules_in_utc_session(spark):
    assert _instants(spark) == EXPECTED_INSTANTS


def test_zone_rules_ignore_the_session_zone(new_york):
    assert _instants(new_york) == EXPECTED_INSTANTS


def test_elapsed_seconds_across_the_spring_change(new_york):
    frame = new_york.createDataFrame(
        [(datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30))], "a timestamp_ntz, b timestamp_ntz"
    )
    seconds = frame.select(elapsed_seconds(local_to_utc("a", NY), local_to_utc("b", NY)).alias("s")).first().s
    assert seconds == 3600.0


def test_fixed_offset_overrides_zone_rules(new_york):
    frame = new_york.createDataFrame(
        [("2024-01-01T00:00", -14400), ("2024-01-01T00:00", -18000), ("2024-01-01T00:00", None), ("bad", -14400)],
        "label string, offset int",
    )
    rows = frame.select(at_fixed_offset("label", "offset").alias("utc")).withColumn("local", utc_to_local("utc", NY)).collect()
    assert [(r.utc, r.local) for r in rows] == [
        (datetime(2024, 1, 1, 4, 0), datetime(2023, 12, 31, 23, 0)),
        (datetime(2024, 1, 1, 5, 0), datetime(2024, 1, 1, 0, 0)),
        (None, None),
        (None, None),
    ]


def test_floor_hour_keeps_whole_hours(spark):
    frame = spark.createDataFrame([(datetime(2024, 1, 1, 10, 0),), (datetime(2024, 1, 1, 10, 59, 59, 999999),)], "t timestamp_ntz")
    assert [r.h for r in frame.select(floor_hour("t").alias("h")).collect()] == [datetime(2024, 1, 1, 10)] * 2
    assert frame.select(floor_hour(F.lit(None).cast("timestamp_ntz")).alias("h")).first().h is None
