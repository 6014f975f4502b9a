import datetime as dt
from statistics import median

import pytest
from comparison import assert_same_rows

from tidewater.operators.fingerprint import fingerprint
from tidewater.plans import durations as du
from tidewater.plans import strategy_comparison as sc
from tidewater.sources.tables import read_table


def test_strategies_match_sql(spark, odd):
    got = sc.compare_write_strategies_job(spark, odd)
    assert_same_rows(got, odd, sc.COMPARE_WRITE_STRATEGIES_SQL)
    assert {r.strategy for r in got.where("NOT rerun_safe").collect()} == {"append"}


def test_fingerprints_follow_rows_and_repeats(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (None, "b")]
    df = spark.createDataFrame(rows, "x int, y string")
    assert fingerprint(df) == fingerprint(spark.createDataFrame(rows[::-1], df.schema).repartition(3))
    others = [rows[1:], rows + rows[:1], [(1, "a"), (2, None), (2, None), (None, "b")], [(1, "a"), (1, "a"), (None, "b"), (2, "b")], []]
    assert all(fingerprint(spark.createDataFrame(o, df.schema)) != fingerprint(df) for o in others)


@pytest.mark.parametrize("folder", ["small", "sf01", "odd"])
def test_durations_are_estimated_well(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = du.estimate_trip_minutes_job(spark, folder).collect()
    staged = read_table(spark, folder, "staged_trips")
    past = [r[0] for r in staged.where("pickup_datetime < '2024-03-01'").select(du.trip_minutes()).collect()]
    assert len(rows) == staged.where("pickup_datetime >= '2024-03-01' AND pickup_datetime < '2024-04-01'").count()
    assert all(0 < r.estimated_minutes < 1000 for r in rows)
    error = median(abs(r.estimated_minutes - r.actual_minutes) for r in rows)
    # A single guess for all trips, the median of the past, must be beaten by 30 % at least.
    assert error <= 0.7 * median(abs(median(past) - r.actual_minutes) for r in rows)


def test_rare_routes_and_odd_trips_borrow_from_others(spark):
    # Made-up trips: a slow route, a fast one, and one that took days.
    def trip(a, b, miles, minutes, day=1):
        start = dt.datetime(2024, 1, day, 8)
        return (start, start + dt.timedelta(minutes=minutes), a, b, miles)

    schema = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id long, dropoff_location_id long, trip_distance double"
    past = [trip(1, 2, 4.0, 40)] * 60 + [trip(3, 4, 4.0, 10)] * 200 + [trip(5, 6, 4.0, 5000), trip(5, 6, 1.0, -3)]
    coming = [trip(1, 2, 4.0, 1, 2), trip(5, 6, 4.0, 1, 2), trip(1, 2, None, 1, 2), trip(None, None, float("nan"), 1, 2), trip(9, 9, -3.0, 1, 2)]
    model = du.duration_model(spark.createDataFrame(past, schema))
    got = [r.estimated_minutes for r in du.estimate_minutes(spark.createDataFrame(coming, schema).coalesce(1), model).collect()]
    assert sorted(got) == [10.0, 10.0, 10.0, 10.0, 40.0]
    nothing = du.duration_model(spark.createDataFrame([], schema))
    assert {r.estimated_minutes for r in du.estimate_minutes(spark.createDataFrame(coming, schema), nothing).collect()} == {du.UNKNOWN}
