"""Each job that has reference SQL returns what DuckDB computes from the same tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from ridecast.plans import jobs
from ridecast.plans.reference_sql import reference_queries

TABLES = ("taxi_trips", "taxi_trips_text", "weather_feed_files", "weather_feed_resends")


def _plain(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return value


def _bag(rows):
    return Counter(tuple(_plain(v) for v in row) for row in rows)


def _duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{Path(folder) / (name + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(reference_queries()))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    expected = _bag(_duckdb_rows(folder, reference_queries()[name]))
    got = _bag(tuple(row) for row in getattr(jobs, name)(spark, folder).collect())
    assert got == expected
