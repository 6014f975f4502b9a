import datetime as dt

import pytest
from comparison import assert_same_rows

from tidewater.plans import trip_reports as tr

REPORTS = [
    ("monthly_revenue_summary_job", "MONTHLY_REVENUE_SUMMARY_SQL"),
    ("trip_version_history_job", "TRIP_VERSION_HISTORY_SQL"),
    ("report_restatements_job", "REPORT_RESTATEMENTS_SQL"),
    ("settled_revenue_report_job", "SETTLED_REVENUE_REPORT_SQL"),
    ("peak_trips_under_way_job", "PEAK_TRIPS_UNDER_WAY_SQL"),
]


@pytest.mark.parametrize("job,sql", REPORTS)
@pytest.mark.parametrize("rows", ["odd", "small"])
def test_report_matches_sql(spark, request, rows, job, sql):
    folder = request.getfixturevalue(rows)
    assert_same_rows(getattr(tr, job)(spark, folder), folder, getattr(tr, sql))


def test_peak_counts_long_trips_on_every_day_they_touch(spark):
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour)

    trips = [
        (at(1, 10), at(4, 0)),  # ends as day 4 begins: not under way on it
        (at(1, 12), at(1, 13)),
        (at(1, 13), at(1, 14)),  # starts as the one before ends
        (at(2, 5), at(2, 5)),  # never under way
    ]
    staged = spark.createDataFrame(
        [("green", s, e, 1, 2, 5.0) for s, e in trips * 2],  # every row twice
        "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "pickup_location_id bigint, dropoff_location_id bigint, fare_amount double",
    )
    got = sorted(tuple(r) for r in tr.peak_trips_under_way(staged).collect())
    assert got == [
        (dt.date(2024, 1, 1), "green", 2, at(1, 12)),
        (dt.date(2024, 1, 2), "green", 1, at(2, 0)),
        (dt.date(2024, 1, 3), "green", 1, at(3, 0)),
    ]
