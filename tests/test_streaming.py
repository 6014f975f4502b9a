import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from comparison import assert_same_rows

from tidewater.plans import staging_jobs
from tidewater.plans.layers import Layers, load_seed
from tidewater.session import new_location
from tidewater.sources.tables import read_table
from tidewater.streaming import staging as st


def _split_by_load(folder, out, newest_first):
    """Write ingested_trips as one file per load, to arrive in the given order."""
    table = pq.read_table(os.path.join(folder, "ingested_trips.parquet")).to_pandas()
    loads = sorted(table["extracted_at"].unique(), reverse=newest_first)
    os.makedirs(out)
    files = []
    for i, load in enumerate(loads):
        part = table[table["extracted_at"] == load]
        path = os.path.join(out, f"load-{i:04d}.parquet")
        part.to_parquet(path, index=False, coerce_timestamps="us")
        files.append(path)
    return files


def test_stream_stage_latest_matches_batch(spark, odd):
    assert_same_rows(st.stream_stage_latest_job(spark, odd), odd, staging_jobs.STAGED_TRIPS_SQL)


def test_stream_daily_report_matches_batch(spark, odd):
    sql = staging_jobs.report_sql(f"({staging_jobs.STAGED_TRIPS_SQL})")
    assert_same_rows(st.stream_daily_report_job(spark, odd), odd, sql)


def test_out_of_order_loads_and_restart(spark, small):
    """Loads arrive newest first, a few files per batch, with a stop and restart midway."""
    landing = new_location(spark, "landing")
    files = _split_by_load(small, landing, newest_first=True)
    layers = Layers.fresh(spark)
    load_seed(spark, layers, read_table(spark, small, "payment_types"))
    cp = new_location(spark, "cp")
    # First run sees only half the files: move the rest aside and bring them back later.
    hidden = new_location(spark, "hidden")
    os.makedirs(hidden)
    later = files[len(files) // 2:]
    for f in later:
        os.rename(f, os.path.join(hidden, os.path.basename(f)))
    st.stage_latest_stream(spark, landing, layers, cp, with_report=True, max_files_per_trigger=7)
    for f in later:
        os.rename(os.path.join(hidden, os.path.basename(f)), f)
    st.stage_latest_stream(spark, landing, layers, cp, with_report=True, max_files_per_trigger=7)
    assert_same_rows(layers.staging.read(spark), small, staging_jobs.STAGED_TRIPS_SQL)
    assert_same_rows(layers.report.read(spark), small, staging_jobs.report_sql(f"({staging_jobs.STAGED_TRIPS_SQL})"))


def test_stream_ingest_matches_batch_ingest(spark, odd):
    from tidewater.plans import ingest as ig
    from tidewater.streaming import ingest as si
    from comparison import duckdb_rows

    df = si.stream_ingest_trip_files_job(spark, odd)
    cols = [c for c in df.columns if c != "extracted_at"]
    got = sorted((tuple(r) for r in df.select(*cols).collect()), key=str)
    want = sorted((tuple(r[:-1]) for r in duckdb_rows(odd, ig.INGEST_TRIP_FILES_SQL)), key=str)
    assert len(got) == len(want)
    assert [tuple("nan" if v != v else v for v in r) for r in got] == [tuple("nan" if v != v else v for v in r) for r in want]
    per_type = {r.taxi_type: r.n for r in df.groupBy("taxi_type").agg(F.countDistinct("extracted_at").alias("n")).collect()}
    assert per_type == {"yellow": 1, "green": 1}


def test_stream_ingest_restart_loads_each_file_once(spark, small):
    from tidewater.streaming import ingest as si

    landing = new_location(spark, "landing")
    files = _split_by_load(small, landing, newest_first=False)
    target, cp = Layers.fresh(spark).ingestion, new_location(spark, "cp")
    hidden = new_location(spark, "hidden")
    os.makedirs(hidden)
    later = files[5:]
    for f in later:
        os.rename(f, os.path.join(hidden, os.path.basename(f)))
    si.ingest_stream(spark, [("yellow", landing)], target, cp)
    si.ingest_stream(spark, [("yellow", landing)], target, cp)  # nothing new: no duplicates
    for f in later:
        os.rename(os.path.join(hidden, os.path.basename(f)), f)
    si.ingest_stream(spark, [("yellow", landing)], target, cp)
    assert target.read(spark).count() == spark.read.parquet(f"{small}/ingested_trips.parquet").count()


def test_streams_and_batches_share_a_table(spark, small):
    from tidewater.plans.ingest import feed_sources, ingest_files
    from tidewater.plans.layers import Layers
    from tidewater.sinks import writes
    from tidewater.streaming import ingest as si

    table, sources = Layers.fresh(spark).ingestion, feed_sources(small)
    ingest_files(spark, sources, "2025-01-01", table)
    once = table.read(spark).count()
    si.ingest_stream(spark, [(s.taxi_type, s.path) for s in sources], table, new_location(spark, "cp"))
    assert table.read(spark).count() == 2 * once
    ingest_files(spark, sources, "2025-01-03", table)
    assert table.read(spark).count() == 3 * once
    rows = table.read(spark).limit(5).withColumn("load", F.lit("one")).cache()
    for _ in range(2):  # the second is a replay
        writes.put_loads(rows, table)
    assert table.read(spark).count() == 3 * once + 5


def test_stream_quality_monitor_matches_sql(spark, odd):
    from tidewater.streaming import monitor

    assert_same_rows(monitor.stream_load_quality_monitor_job(spark, odd), odd, monitor.STREAM_LOAD_QUALITY_MONITOR_SQL)


def test_hourly_pickups_watermark_drops_late_rows(spark):
    import datetime as dt

    import pandas as pd

    from tidewater.streaming import monitor

    landing = new_location(spark, "landing")
    os.makedirs(landing)
    load = dt.datetime(2024, 2, 1)

    def write(name, pickups):
        # Made-up pickups for the test; all loaded at the same load time.
        pd.DataFrame({"pickup_datetime": pd.to_datetime(pickups), "taxi_type": "yellow",
                      "extracted_at": pd.to_datetime([load] * len(pickups))}).to_parquet(
            os.path.join(landing, name), index=False, coerce_timestamps="us")

    write("a.parquet", ["2024-01-10 08:15", "2024-01-10 08:45", "2024-01-10 09:10", "2024-01-10 20:00"])
    target, cp = new_location(spark, "hourly"), new_location(spark, "cp")
    monitor.hourly_pickups_stream(spark, landing, target, cp, lateness="2 hours")
    # Watermark is now 18:00: the 08:00 hour is closed, so a new 08:30 pickup is late.
    write("b.parquet", ["2024-01-10 08:30", "2024-01-10 19:30", "2024-01-11 03:00"])
    monitor.hourly_pickups_stream(spark, landing, target, cp, lateness="2 hours")
    rows = {(r.hour_start, r.pickups) for r in spark.read.schema(monitor.HOURLY_SCHEMA).parquet(target).collect()}
    assert (dt.datetime(2024, 1, 10, 8), 2) in rows
    assert (dt.datetime(2024, 1, 10, 9), 1) in rows
    assert (dt.datetime(2024, 1, 10, 19), 1) in rows
    assert all(h != dt.datetime(2024, 1, 11, 3) for h, _ in rows)  # still open
