"""Feed files written by a small builder, read back step by step."""

from itertools import permutations

import pytest

from ridecast.operators import validation
from ridecast.sources import feed

FIELDS = ("time", "temperature_2m (°C)", "weather_code (wmo code)", "precipitation (mm)")
COLUMNS = ",".join(FIELDS)


def export(lines, offset=-18000, header=COLUMNS, end="\n"):
    """A feed file made up for the test: two lines about the place, a blank one, the header, the lines."""
    place = ["latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation", f"41.2,-73.5,8.0,{offset},X,Y", ""]
    return end.join([*place, *([header] if header else []), *lines]) + end


def as_files(spark, contents):
    return spark.createDataFrame(list(contents.items()), "file_path string, content string")


@pytest.mark.parametrize("offset", [-18000, -14400, 0, 19800])
def test_labels_are_read_at_the_offset_of_their_own_file(new_york, offset):
    """The same label in two files names instants as far apart as their offsets, whatever the session zone."""
    files = as_files(new_york, {"a": export(["2024-01-20T06:00,4.4,61,1.2"], 0), "b": export(["2024-01-20T06:00,4.4,61,1.2"], offset)})
    rows = {r.file_path: r for r in validation.validate_observations(feed.load_weather_feed(files)).collect()}
    assert (rows["a"].time_utc - rows["b"].time_utc).total_seconds() == offset
    assert rows["b"].utc_offset_seconds == offset


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_every_written_line_is_kept_or_accounted_for(spark, end):
    sound = [f"2024-01-21T{hour:02}:00,{hour / 2},{hour},0.{hour % 10}" for hour in range(12)]
    spoilt = {
        "2024-01-21T12:00,warm,1,0": ["invalid_temperature", "malformed_weather_row"],
        "2024-01-21T13:00,3,1,0,extra": ["malformed_weather_row"],
        "2024-01-21T14:20,3,1,0": ["weather_not_on_hour"],
        "21 January,3,1,0": ["invalid_weather_timestamp"],
        "2024-01-21T15:00,3,,-0.2": ["invalid_precipitation"],
    }
    files = as_files(spark, {"x": export([*sound[:5], "", *spoilt, "  ", *sound[5:]], end=end)})
    assert feed.data_lines(files).count() == len(sound) + len(spoilt)
    rows = validation.validate_observations(feed.load_weather_feed(files)).collect()
    assert {r.raw_weather_row: r.rejection_reasons for r in rows} == spoilt | {line: [] for line in sound}


def test_a_file_without_offset_has_no_usable_time(spark):
    files = as_files(spark, {"none": export(["2024-01-20T06:00,1,1,0"], offset=""), "words": export(["2024-01-20T06:00,1,1,0"], offset="EST")})
    for row in validation.validate_observations(feed.load_weather_feed(files)).collect():
        assert row.utc_offset_seconds is None and row.rejection_reasons == ["invalid_weather_timestamp"]
    assert [r.utc_offset_seconds for r in feed.file_offsets(as_files(spark, {"short": "one line"})).collect()] == [None]


def test_only_the_exact_header_once_opens_a_file(spark):
    """Any other order of the columns, any column left out, and any number of headers but one fail the gate."""
    line = "2024-01-20T06:00,1,1,0"
    bad = {f"order {k}": export([line], header=",".join(order)) for k, order in enumerate(permutations(FIELDS)) if order != FIELDS}
    bad |= {f"without {name}": export([line], header=",".join(f for f in FIELDS if f != name)) for name in FIELDS}
    bad |= {"no header": export([line], header=None), "two headers": export([line, COLUMNS, line])}
    files = as_files(spark, bad | {"good": export([line])})
    assert {r.file_path for r in feed.failing_headers(files).collect()} == set(bad)
    with pytest.raises(feed.FeedHeaderError, match=str(len(bad))):
        feed.load_weather_feed(files)
    twice = {r.file_path: r for r in feed.failing_headers(files).collect()}["two headers"]
    assert twice.has_exact_header and twice.time_line_count == 2


def test_files_can_be_read_as_text(spark, scratch):
    folder = scratch / "feed_text"
    folder.mkdir()
    for name in ("jan.csv", "feb.csv"):
        (folder / name).write_text(export(["2024-01-20T06:00,1,1,0"]), encoding="utf-8")
    files = feed.read_feed_files(spark, str(folder))
    assert sorted(r.file_path.rsplit("/")[-1] for r in feed.load_weather_feed(files).collect()) == ["feb.csv", "jan.csv"]
    assert files.where("received_at is null").isEmpty()
