import datetime as dt
from collections import Counter

import pytest

from tidewater.plans import demand
from tidewater.sources.tables import read_table

HOURLY = "pickup_location_id long, pickup_hour timestamp_ntz, pickups long"


@pytest.mark.parametrize("folder", ["small", "sf01", "odd"])
def test_forecasts_follow_zones_and_hours(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = demand.forecast_zone_pickups_job(spark, folder).collect()
    trips = {tuple(r) for r in read_table(spark, folder, "staged_trips").select("taxi_type", *demand.TRIP_KEY).collect()}
    count = Counter((t[3], t[1].replace(minute=0, second=0, microsecond=0)) for t in trips)
    start, days35 = dt.datetime(2024, 3, 1), dt.timedelta(days=35)
    zones = {z for (z, hour) in count if z is not None and hour < start}
    assert {(r[0], r[1]) for r in rows} == {(z, start + dt.timedelta(hours=h)) for z in zones for h in range(31 * 24)}
    assert len(rows) == len(zones) * 31 * 24
    assert all(r.actual_pickups == count[r[0], r[1]] and 0 <= r.forecast_pickups < 1e6 for r in rows)

    total = sum(r.actual_pickups for r in rows)
    for groups, group_of in ((len(zones), lambda r: r[0]), (24, lambda r: r[1].hour)):
        off = Counter()
        for r in rows:
            off[group_of(r)] += r.forecast_pickups - r.actual_pickups
        assert sum(map(abs, off.values())) <= 0.1 * total + (groups * total) ** 0.5
    # Better by a fifth at least than repeating the counts of five weeks before.
    repeated = sum((count[r[0], r[1] - days35] - r.actual_pickups) ** 2 for r in rows)
    assert sum((r.forecast_pickups - r.actual_pickups) ** 2 for r in rows) <= 0.8 * repeated


def test_only_the_past_counts_and_old_zones_stay(spark):
    # Made-up trips: a busy zone at eight o'clock, one last seen years ago, and one that opens later.
    past = [(1, dt.datetime(2024, 1, 1, 8) + dt.timedelta(days=d), 500) for d in range(60)] + [(2, dt.datetime(2015, 5, 5, 5), 9)]
    later = [(1, dt.datetime(2024, 3, 1, 8), 10**6), (3, dt.datetime(2024, 3, 1, 9), 7)]

    def forecast(rows):
        found = demand.forecast_pickups(spark.createDataFrame(rows, HOURLY), "2024-03-01", "2024-03-03").collect()
        return {(r[0], r[1]): r.forecast_pickups for r in found}

    got = forecast(past)
    assert got == pytest.approx(forecast(past + later))
    assert len(got) == 2 * 48 and got[1, dt.datetime(2024, 3, 2, 8)] == pytest.approx(500, rel=0.05)
    assert all(v == 0 for (zone, _), v in got.items() if zone == 2)
    assert forecast(later) == forecast([]) == {}
