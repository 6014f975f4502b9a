import math

import pytest
from comparison import assert_same_rows, duckdb_rows

from tidewater.plans import audit_jobs as aj
from tidewater.plans.layers import Layers
from tidewater.sinks.writes import append, create_replace, truncate_insert

EXACT = [
    ("check_unique_job", "CHECK_UNIQUE_SQL"),
    ("check_non_negative_job", "CHECK_NON_NEGATIVE_SQL"),
    ("check_positive_job", "CHECK_POSITIVE_SQL"),
    ("check_accepted_values_job", "CHECK_ACCEPTED_VALUES_SQL"),
    ("check_no_duplicates_job", "CHECK_NO_DUPLICATES_SQL"),
    ("primary_key_audit_job", "PRIMARY_KEY_AUDIT_SQL"),
    ("quality_check_suite_job", "QUALITY_CHECK_SUITE_SQL"),
    ("table_row_counts_job", "TABLE_ROW_COUNTS_SQL"),
    ("ingested_trip_profile_job", "INGESTED_TRIP_PROFILE_SQL"),
    ("unknown_payment_breakdown_job", "UNKNOWN_PAYMENT_BREAKDOWN_SQL"),
    ("top_payment_types_job", "TOP_PAYMENT_TYPES_SQL"),
    ("late_rows_by_month_job", "LATE_ROWS_BY_MONTH_SQL"),
    ("cross_type_key_collisions_job", "CROSS_TYPE_KEY_COLLISIONS_SQL"),
    ("reload_corrections_job", "RELOAD_CORRECTIONS_SQL"),
    ("zone_daily_activity_job", "ZONE_DAILY_ACTIVITY_SQL"),
    ("report_freshness_job", "REPORT_FRESHNESS_SQL"),
]


@pytest.mark.parametrize("job,sql", EXACT)
def test_audit_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(getattr(aj, job)(spark, odd), odd, getattr(aj, sql))


def test_not_null_covers_every_column(spark, odd):
    df = aj.check_not_null_job(spark, odd)
    cols = spark.read.parquet(f"{odd}/ingested_trips.parquet").columns
    assert_same_rows(df, odd, aj.check_not_null_sql(cols))
    assert df.count() == len(cols)


def test_suite_has_17_checks_and_fails_on_negative_distance(spark, sf01):
    rows = {(r.table_name, r.check_name, r.column_name): r
            for r in aj.quality_check_suite_job(spark, sf01).collect()}
    assert len(rows) == 17
    assert not rows[("staged_trips", "non_negative", "trip_distance")].passed
    assert rows[("payment_types", "unique", "payment_type_id")].passed


def test_describe_tables(spark, sf01):
    rows = aj.describe_tables_job(spark, sf01).collect()
    got = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert got[("yellow_tripdata", "Airport_fee")] == "double"
    assert got[("run_requests", "taxi_types")] == "array<string>"
    assert got[("ingested_trips", "pickup_datetime")] == "timestamp_ntz"


def test_approx_distinct_within_five_percent(spark, sf01):
    got = {(r.pickup_date, r.taxi_type): (r.rows, r.approx_trips)
           for r in aj.approx_distinct_trips_daily_job(spark, sf01).collect()}
    exact = duckdb_rows(sf01, f"""
        WITH w AS (SELECT * FROM ingested_trips
                   WHERE pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2024-07-01')
        SELECT d, taxi_type, SUM(n), COUNT(*) FROM (
          SELECT CAST(pickup_datetime AS DATE) AS d, taxi_type, {aj.KEY_SQL}, COUNT(*) AS n
          FROM w GROUP BY ALL) GROUP BY 1, 2""")
    assert len(exact) == len(got)
    for d, t, n, distinct in exact:
        rows, approx = got[(d, t)]
        assert rows == n
        assert abs(approx - distinct) <= 0.05 * distinct


def test_approx_quantiles_within_one_percent_rank(spark, sf01):
    got = {(r.pickup_date, r.taxi_type): r for r in aj.approx_fare_quantiles_daily_job(spark, sf01).collect()}
    fares = {}
    for d, t, f in duckdb_rows(sf01, "SELECT CAST(pickup_datetime AS DATE), taxi_type, fare_amount FROM staged_trips"):
        fares.setdefault((d, t), []).append(f)
    assert set(fares) == set(got)
    for k, vals in fares.items():
        r = got[k]
        assert r.trips == len(vals)
        vals = sorted(v for v in vals if v is not None)
        n = len(vals)
        for q, est in ((0.5, r.fare_p50), (0.9, r.fare_p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(x - exact_rank) for x in ranks) <= max(0.01 * n, 0)


def test_descriptions_are_stored_and_kept(spark, odd):
    rows = {(r.table_name, r.column_name): r for r in aj.document_layer_tables_job(spark, odd).collect()}
    bare = {c for (t, c), r in rows.items() if r.description is None}
    assert bare == {
        "rate_code_id", "store_and_fwd_flag", "improvement_surcharge", "congestion_surcharge",
        "airport_fee", "ehail_fee", "trip_type",
    }
    assert [c for (t, c), r in rows.items() if r.primary_key and t == "payment_types"] == ["payment_type_id"]
    assert len(rows) == 2 + 23 + 17 + 11

    layers = Layers.fresh(spark)
    staged = spark.read.parquet(f"{odd}/staged_trips.parquet")
    for write in (create_replace, append, truncate_insert):
        write(staged, layers.staging)
        found = aj.data_dictionary(spark, {"staged_trips": (layers.staging, ())})
        assert found.where("description is null").count() == 0
