"""Files that arrive over time: loaded once each, brought into all layers, and taken back out."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from comparison import assert_same_rows
from pyspark.sql import functions as F

from tidewater.plans import deliveries as dl
from tidewater.plans import runs, trips
from tidewater.plans.layers import Layers, load_seed, refresh_months
from tidewater.plans.staging_jobs import report_sql
from tidewater.plans.tripschema import SPAN_END, SPAN_START
from tidewater.session import new_location
from tidewater.sinks import writes
from tidewater.sinks.table import months_of_window
from tidewater.sources.tables import read_table

T = dt.datetime(2024, 1, 5, 8)


def trip_file(path, fares, month=1):
    """A made-up source file with one trip per fare."""
    time = pa.array([T.replace(month=month)] * len(fares), pa.timestamp("us"))
    pq.write_table(pa.table({"tpep_pickup_datetime": time, "tpep_dropoff_datetime": time, "fare_amount": pa.array(fares)}), path)


def fares(spark, layers):
    return sorted(r.fare_amount for r in layers.ingestion.read(spark).collect())


@pytest.fixture(scope="module")
def delivered(spark, small):
    """Every load of the stored ingestion table as a file of its own."""
    folder = new_location(spark, "delivered")
    name = F.concat_ws("-", "taxi_type", F.date_format("extracted_at", "yyyyMMddHHmmssSSSSSS"))
    rows = read_table(spark, small, "ingested_trips").withColumn("name", name)
    rows.repartition("name").write.partitionBy("name").parquet(folder)
    path = F.concat(F.lit(f"{folder}/name="), "name")
    return rows.select(path.alias("path"), "taxi_type", F.col("extracted_at").alias("delivered_at")).distinct().cache()


def test_monthly_runs_end_like_a_backfill_and_resume(spark, small, delivered, monkeypatch):
    layers, seed = Layers.fresh(spark), read_table(spark, small, "payment_types")
    done, refresh = [], dl.refresh_months

    def stop_in_the_third(spark_, layers_, months):
        if len(done) == 2:
            raise RuntimeError("stopped")
        done.append(months)
        refresh(spark_, layers_, months)

    monkeypatch.setattr(dl, "refresh_months", stop_in_the_third)
    with pytest.raises(RuntimeError):
        dl.run_monthly_schedule(spark, layers, seed, delivered)
    monkeypatch.setattr(dl, "refresh_months", lambda *a: (done.append(a[2]), refresh(*a)))
    log = dl.run_monthly_schedule(spark, layers, seed, delivered).collect()
    months = {r.run_month for r in log}
    assert len(done) == len(months)
    assert_same_rows(layers.report.read(spark), small, runs.BACKFILL_TRIP_WINDOWS_SQL)
    assert sum(r.new_rows for r in log) == layers.ingestion.read(spark).where(F.col("pickup_datetime").between(SPAN_START, "2024-06-30 23:59:59.999999")).count()
    assert len(dl.run_monthly_schedule(spark, layers, seed, delivered).collect()) == len(log)
    assert len(done) == len(months)  # nothing was left to do
    assert layers.ingestion.read(spark).count() == read_table(spark, small, "ingested_trips").count()


def test_versions_are_found_once_for_all_open_runs(spark, tmp_path, monkeypatch):
    found, keep = [], trips.keep_latest
    monkeypatch.setattr(trips, "keep_latest", lambda *a: (found.append(a[1]), keep(*a))[1])
    files = []
    for run, fares_ in enumerate(([1.0, 2.0, 2.0], [2.0, 3.0], [3.0]), 1):  # made-up trips of January, some delivered again
        trip_file(path := tmp_path / f"{run}.parquet", fares_)
        pq.write_table(pq.read_table(path).append_column("total_amount", pa.array([10.0 * run] * len(fares_))), path)
        files.append((str(path), "yellow", T.replace(month=run + 1)))
    deliveries = spark.createDataFrame(files, "path string, taxi_type string, delivered_at timestamp_ntz")
    seed = spark.createDataFrame([(1, "Card")], "payment_type_id bigint, payment_type_name string")
    layers = Layers.fresh(spark)
    log = dl.run_monthly_schedule(spark, layers, seed, deliveries).orderBy("run_month").collect()
    assert [(r.files, r.new_rows, r.trip_count, r.total_amount) for r in log] == [(1, 3, 2, 20.0), (1, 2, 3, 50.0), (1, 1, 3, 60.0)]
    assert len(found) == 1
    assert len(layers.ingestion.read(spark).collect()) == 6


def test_undone_loads_leave_no_trace(spark, small):
    layers, stored = Layers.fresh(spark), read_table(spark, small, "ingested_trips")
    dl.adopt_loads(stored, layers)
    load_seed(spark, layers, read_table(spark, small, "payment_types"))
    refresh_months(spark, layers, months_of_window(SPAN_START, SPAN_END))
    for _ in range(2):
        dl.undo_loads(spark, layers, dl.FAULTY_START, dl.FAULTY_END)
        assert_same_rows(layers.staging.read(spark), small, dl.UNDO_FAULTY_LOADS_SQL)
        assert_same_rows(layers.report.read(spark), small, report_sql(f"({dl.UNDO_FAULTY_LOADS_SQL})"))
    kept, removed = layers.ingestion.read(spark), dl.quarantine(layers).read(spark)
    assert removed.count() > 0
    both = kept.unionByName(removed).select(stored.columns)
    assert both.exceptAll(stored).count() == stored.exceptAll(both).count() == 0


def test_a_load_with_other_rows_is_not_undone(spark, small):
    layers = Layers.fresh(spark)
    writes.create_replace(read_table(spark, small, "ingested_trips"), layers.ingestion)
    with pytest.raises(ValueError, match="other load times"):
        dl.undo_loads(spark, layers, dl.FAULTY_START, dl.FAULTY_END)


def test_no_deliveries(spark, small, delivered):
    layers, seed = Layers.fresh(spark), read_table(spark, small, "payment_types")
    assert dl.run_monthly_schedule(spark, layers, seed, delivered.limit(0)).collect() == []
    assert dl.run_deliveries(spark, layers, seed, delivered, "1999-01-01", "1999-02-01").collect() == []
