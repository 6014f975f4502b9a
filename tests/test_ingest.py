import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from comparison import assert_same_rows

from tidewater.plans import ingest as ig
from tidewater.plans.layers import Layers
from tidewater.session import new_location


def test_ingest_feeds_matches_sql(spark, odd):
    assert_same_rows(ig.ingest_trip_files_job(spark, odd), odd, ig.INGEST_TRIP_FILES_SQL)


def test_append_load_matches_sql(spark, odd):
    assert_same_rows(ig.append_ingestion_load_job(spark, odd), odd, ig.APPEND_INGESTION_LOAD_SQL)


def test_appending_twice_adds_two_loads(spark, sf01):
    target = ig.ingestion_table(spark)
    for run in ("2025-01-01 00:00:00", "2025-01-02 00:00:00"):
        ig.ingest_files(spark, ig.feed_sources(sf01), run, target)
    df = target.read(spark)
    feeds = sum(spark.read.parquet(f"{sf01}/{t}_tripdata.parquet").count() for t in ("yellow", "green"))
    assert df.count() == 2 * feeds
    assert df.select("extracted_at").distinct().count() == 4


def test_file_load_report(spark, sf01):
    rows = {r.taxi_type: r for r in ig.file_load_report_job(spark, sf01).collect()}
    assert rows["yellow"].status == "loaded"
    assert rows["yellow"].rows == spark.read.parquet(f"{sf01}/yellow_tripdata.parquet").count()
    assert rows["green"].rows == spark.read.parquet(f"{sf01}/green_tripdata.parquet").count()


def test_conform_matches_sql(spark, odd):
    assert_same_rows(ig.conform_ingested_trips_job(spark, odd), odd, ig.CONFORM_INGESTED_TRIPS_SQL)


def test_conform_quarantines_fractions(spark):
    # Made-up rows for the test: one fractional and one infinite passenger count.
    df = spark.createDataFrame(
        [(1.0, 2.0), (1.5, 3.0), (float("inf"), 1.0), (float("nan"), float("nan")), (None, 4.0)],
        "passenger_count double, fare_amount double",
    )
    ok, bad = ig.conform_raw(df)
    assert sorted((r.passenger_count, r.fare_amount) for r in ok.collect() if r.passenger_count is not None) == [(1, 2.0)]
    assert ok.count() == 3
    assert sorted(r.offending_column for r in bad.collect()) == ["passenger_count", "passenger_count"]
    assert dict(ok.dtypes)["passenger_count"] == "bigint"


def test_manifest_matches_sql(spark, sf01):
    assert_same_rows(ig.month_file_manifest_job(spark, sf01), sf01, ig.MONTH_FILE_MANIFEST_SQL)


def test_parse_windows_matches_sql(spark, sf01):
    assert_same_rows(ig.parse_run_windows_job(spark, sf01), sf01, ig.PARSE_RUN_WINDOWS_SQL)


def test_schema_drift(spark, sf01):
    rows = {(r.source, r.source_column): r for r in ig.source_schema_drift_job(spark, sf01).collect()}
    assert rows[("yellow_tripdata", "Airport_fee")].target_column == "airport_fee"
    assert rows[("yellow_tripdata", "Airport_fee")].declared is False
    assert rows[("yellow_tripdata", "Airport_fee")].type_matches is None
    assert rows[("green_tripdata", "lpep_pickup_datetime")].target_column == "pickup_datetime"
    assert rows[("green_tripdata", "lpep_pickup_datetime")].type_matches is True
    assert rows[("yellow_tripdata", "passenger_count")].type_matches is False


def test_load_payment_types(spark, sf01):
    path, layers = new_location(spark, "seed"), Layers.fresh(spark)
    spark.read.parquet(f"{sf01}/payment_types.parquet").write.csv(path, header=True)
    for _ in range(2):
        assert_same_rows(ig.load_payment_types(spark, layers, path), sf01, ig.LOAD_PAYMENT_TYPES_SQL)
    assert {r.passed for r in layers.check_results.read(spark).collect()} == {True}


def test_a_seed_with_a_wrong_type_is_an_error(spark, tmp_path):
    (tmp_path / "seed.csv").write_text("payment_type_id,payment_type_name\n1,card\ntwo,cash\n")
    with pytest.raises(Exception, match="MALFORMED|two"):
        ig.load_payment_types(spark, Layers.fresh(spark), str(tmp_path / "seed.csv"))


def _write(path, table):
    pq.write_table(table, path)


@pytest.fixture
def drifting_files(spark):
    """Source files with drifting schemas, written with PyArrow (made-up rows)."""
    base = new_location(spark, "landing")
    os.makedirs(base)
    us = pa.timestamp("us")
    t0 = dt.datetime(2024, 1, 5, 8, 0)
    _write(f"{base}/yellow_tripdata_2024-01.parquet", pa.table({
        "VendorID": pa.array([1, 2, 1], pa.int64()),
        "tpep_pickup_datetime": pa.array([t0] * 3, us),
        "tpep_dropoff_datetime": pa.array([t0] * 3, us),
        "fare_amount": pa.array([10.0, 11.0, 12.0]),
        "airport_fee": pa.array([1.25, None, None]),
        "Airport_fee": pa.array([9.0, 1.75, None]),
    }))
    _write(f"{base}/green_tripdata_2024-01.parquet", pa.table({
        "VendorID": pa.array([2], pa.int64()),
        "lpep_pickup_datetime": pa.array([t0], us),
        "lpep_dropoff_datetime": pa.array([t0], us),
        "fare_amount": pa.array([5.0]),
        "surprise": pa.array(["x"]),
    }))
    _write(f"{base}/yellow_tripdata_2024-02.parquet", pa.table({
        "VendorID": pa.array([1, 1], pa.int32()),
        "tpep_pickup_datetime": pa.array([t0, t0], us),
        "tpep_dropoff_datetime": pa.array([t0, t0], us),
        "passenger_count": pa.array([float("nan"), 2.0]),
        "Airport_fee": pa.array([0.5, None]),
    }))
    with open(f"{base}/yellow_tripdata_2024-03.parquet", "w") as f:
        f.write("not parquet")
    _write(f"{base}/green_tripdata_2024-03.parquet", pa.table({
        "VendorID": pa.array([], pa.int64()), "lpep_pickup_datetime": pa.array([], us),
    }))
    return base
