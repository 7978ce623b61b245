"""Refunds, unusual fares, taxis in use, weather spells and forecasts against plain Python over all rows."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from ridecast import Period, TripLimits
from ridecast.operators import demand, fares, validation
from ridecast.plans import jobs
from ridecast.plans.zone_metrics import store_batch, zone_metrics
from support import bag

HOUR = timedelta(hours=1)
KEYS = [*fares.SAME_TRIP, "total_amount"]


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_refunds_reverse_charges_of_the_same_trip(spark, tables):
    # The given refunds are matched, and so are repeated charges added here that some of them reverse.
    trips = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    refunds = trips.filter("total_amount < 0 and total_amount > -40")
    trips = trips.unionByName(refunds.withColumn("total_amount", -refunds.total_amount)).unionByName(refunds)
    trips = trips.unionByName(trips.filter("total_amount > 20 and total_amount < 22"))
    accepted = validation.accepted_trips(trips)
    charges = Counter(tuple(row[name] for name in KEYS) for row in accepted.collect())
    lone = validation.rejected_trips(trips).filter("size(rejection_reasons) = 1 and total_amount < 0 and total_amount > double('-infinity')")
    refunded = Counter(tuple(row[name] for name in KEYS) for row in lone.filter("rejection_reasons[0] = 'invalid_total_amount'").collect())
    expected = {key: (n, charges[*key[:-1], -key[-1]]) for key, n in refunded.items()}
    matches = fares.match_refunds_to_charges(trips, Period(), TripLimits())
    found = {tuple(row[:7]): tuple(row[7:]) for row in matches.collect()}
    assert found == {key: (n, paid, min(n, paid)) for key, (n, paid) in expected.items()} and any(min(v) for v in expected.values())
    left = fares.without_reversed_trips(trips, matches, Period(), TripLimits())
    for key, (n, paid) in expected.items():
        charges[*key[:-1], -key[-1]] -= min(n, paid)
    assert Counter(tuple(row[name] for name in KEYS) for row in left.collect()) == +charges
    assert not bag(left.collect()) - bag(accepted.collect())


def test_unusual_fares_lie_above_their_routes_limit(spark, tables):
    routes = defaultdict(list)
    for row in jobs.clean_trips(spark, tables).collect():
        if row.fare_amount == row.fare_amount and abs(row.fare_amount) < float("inf"):
            routes[row.pu_location_id, row.do_location_id].append(row)

    def quantile(values, q):
        place = (len(values) - 1) * q
        low = int(place)
        return values[low] + (values[min(low + 1, len(values) - 1)] - values[low]) * (place - low)

    expected = Counter()
    for rows in routes.values():
        paid = sorted(row.fare_amount for row in rows)
        limit = quantile(paid, 0.75) + 3 * (quantile(paid, 0.75) - quantile(paid, 0.25))
        if len(rows) >= 20:
            expected.update(
                (str(row[:19]), len(rows), round(quantile(paid, 0.5), 6), round(limit, 6)) for row in rows if row.fare_amount > limit + 0.001
            )
    found = jobs.unusual_fares(spark, tables).collect()
    assert Counter((str(row[:19]), row[19], round(row[20], 6), round(row[21], 6)) for row in found) == expected


def test_taxis_are_counted_at_every_moment(spark, tables):
    trips = [(row.pickup_utc, row.dropoff_utc) for row in jobs.clean_trips(spark, tables).collect()]
    rows = jobs.taxis_on_the_road(spark, tables).collect()
    assert len(rows) == len({row.hour_utc for row in rows}) == 744
    for row in rows:
        hour = row.hour_utc
        near = [(start, end) for start, end in trips if start < hour + HOUR and end > hour]
        moments = {hour, *(start for start, _ in near if start > hour)}
        counts = {at: sum(start <= at < end for start, end in near) for at in moments}
        peak = max(counts.values())
        assert (row.peak_trips, row.peak_at) == (peak, min(at for at, count in counts.items() if count == peak))
        seconds = sum((min(end, hour + HOUR) - max(start, hour)).total_seconds() for start, end in near)
        assert row.average_trips == pytest.approx(seconds / 3600, abs=1e-9)


def test_spells_divide_the_hours(spark, tiny):
    season = validation.accepted_trips(spark.read.parquet(f"{tiny}/taxi_trips.parquet"), jobs.SEASON)
    observations = jobs.clean_observations(spark, tiny)
    series = demand.period_hours(spark, jobs.SEASON)  # the calendar alone tells how many hours there are
    hours = jobs.hourly.hourly_trip_weather_series(season, observations, jobs.SEASON).orderBy("hour_utc").collect()
    assert len(hours) == series.count()
    like = defaultdict(list)
    for row in hours:
        like[row.hour_local.weekday() > 4, row.hour_local.hour].append(row.trip_count)
    expected = []
    for category, spell in groupby(hours, key=lambda row: row.weather_category):
        spell = list(spell)
        usual = sum(sum(like[k]) / len(like[k]) for k in ((row.hour_local.weekday() > 4, row.hour_local.hour) for row in spell))
        rain = None if category == "Unknown" else pytest.approx(sum(row.precipitation for row in spell))
        count = sum(row.trip_count for row in spell)
        expected.append((spell[0].hour_utc, category, len(spell), rain, count, pytest.approx(usual), pytest.approx(count / usual) if usual else None))
    found = jobs.demand_by_weather_spell(spark, tiny).orderBy("start_utc").collect()
    assert [tuple(row) for row in found] == expected


def test_forecast_beats_the_week_before_and_never_looks_ahead(spark, small):
    trips = validation.accepted_trips(spark.read.parquet(f"{small}/taxi_trips.parquet"), jobs.SEASON)
    counts = Counter((row.pu_location_id, row.pickup_utc.replace(minute=0, second=0, microsecond=0)) for row in trips.collect())
    rows = jobs.forecast_zone_demand(spark, small).collect()
    assert len(rows) == len({row[:2] for row in rows}) == 168 * len({row.zone_id for row in rows})
    assert all(row.actual_pickups == counts[row.zone_id, row.hour_utc] for row in rows)
    naive = sum((counts[row.zone_id, row.hour_utc - 168 * HOUR] - row.actual_pickups) ** 2 for row in rows)
    assert sum((row.predicted_pickups - row.actual_pickups) ** 2 for row in rows) <= 0.8 * naive
    past = demand.forecast_zone_demand(trips.filter("pickup_utc < '2024-03-25 04:00:00'"), jobs.SEASON, "2024-03-25")
    assert bag(past.drop("actual_pickups").collect()) == Counter((row[0], row[1], row[3]) for row in rows)


def test_stored_metrics_answer_any_period(spark, tables, scratch):
    trips = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    path = str(scratch / f"metrics-{abs(hash(tables))}")
    store_batch(trips.limit(50), path, "first/half")  # delivered again below
    store_batch(trips.filter("passenger_count < 2"), path, "first/half")
    store_batch(trips.filter("not coalesce(passenger_count < 2, false)"), path, "the rest")
    for period in (Period(), Period("2023-12-30", "2024-01-03")):
        zones = defaultdict(list)
        for row in validation.accepted_trips(trips, period).collect():
            zones[row.pu_location_id].append(row)
        found = zone_metrics(spark, path, period).collect()
        assert {row.pu_location_id: row.trip_count for row in found} == {zone: len(rows) for zone, rows in zones.items()}
        for row in found:
            rows = zones[row.pu_location_id]
            assert row.total_amount == pytest.approx(sum(trip.total_amount for trip in rows))
            for name, column in (("amount", "total_amount"), ("duration", "trip_duration_seconds")):
                for percent in (50, 90):
                    value = row[f"{name}_p{percent}"]
                    below, upto = sum(trip[column] < value for trip in rows), sum(trip[column] <= value for trip in rows)
                    assert 100 * below <= (percent + 1) * len(rows) and 100 * upto >= (percent - 1) * len(rows)
