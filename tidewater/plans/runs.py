"""Pipeline runs: one window, resumable backfills and load-by-load folds, end to end.

Long runs are split into steps (a month, a load) and every finished step is recorded in
a progress table next to the layers.  A rerun after a stop skips recorded steps and
resumes at the first unfinished one; every step is itself idempotent (it replaces a
window or merges by key), so a step cut short by a failure is simply redone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.bounds import as_naive, timestamp_literal
from tidewater.functions.values import wall_micros
from tidewater.plans.ingest import INGEST_RUN_TIME, feed_sources, ingest_files, ingest_sql
from tidewater.plans.layers import Layers, batched_check_results, load_seed, run_report, run_staging, run_window
from tidewater.plans.staging_jobs import report_sql, staged_sql
from tidewater.plans.tripschema import SPAN_END, SPAN_START, TRIP_KEY
from tidewater.plans.trips import stage_trips
from tidewater.sinks import writes
from tidewater.sinks.table import months_of_window
from tidewater.session import fs_path, new_location, path_exists, remove_own_scratch
from tidewater.sources.tables import read_table, table_path

WINDOW_START = "2024-01-01"
WINDOW_END = "2024-02-01"


@dataclass(frozen=True)
class ProgressLog:
    """Finished steps of a long run: one empty marker file per step in a shared folder.

    Marking a step is a single file create (no Spark job); reading the log is one
    directory listing.
    """

    folder: str

    @classmethod
    def beside(cls, layers: Layers, name: str) -> ProgressLog:
        return cls(f"{layers.root}/_progress/{name}")

    @staticmethod
    def _marker(step: str) -> str:
        return step.encode().hex()

    def done(self, spark: SparkSession) -> set[str]:
        fs, path = fs_path(spark, self.folder)
        if not fs.exists(path):
            return set()
        return {bytes.fromhex(s.getPath().getName()).decode() for s in fs.listStatus(path)}

    def mark(self, spark: SparkSession, step: str) -> None:
        fs, _ = fs_path(spark, self.folder)
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self._marker(step)}")
        fs.create(marker, True).close()


# ---------------------------------------------------------------------------- one window


def run_trip_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seed, staging and report for January 2024 from the stored ingestion table.

    All 17 checks run and are recorded; failures are reported without stopping the run,
    since the stored trips carry negative distances that fail a staging check.
    """
    layers = Layers.fresh(spark, ingestion_path=table_path(folder, "ingested_trips"))
    seed = read_table(spark, folder, "payment_types")
    return run_window(spark, layers, seed, WINDOW_START, WINDOW_END, stop_on_failure=False)


RUN_TRIP_WINDOW_SQL = report_sql(f"({staged_sql(WINDOW_START, WINDOW_END)})", WINDOW_START, WINDOW_END)


# ---------------------------------------------------------------------------- backfill


def month_windows(start, end) -> list[tuple[dt.datetime, dt.datetime]]:
    """Calendar-month windows covering ``[start, end)``, clipped to it."""
    s, e = as_naive(start), as_naive(end)
    out = []
    for m in months_of_window(s, e):
        m0 = dt.datetime(m.year, m.month, 1)
        m1 = dt.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)
        out.append((max(m0, s), min(m1, e)))
    return out


def backfill(
    spark: SparkSession,
    layers: Layers,
    seed: DataFrame,
    start,
    end,
    months: list[tuple[dt.datetime, dt.datetime]] | None = None,
    log_name: str = "backfill",
) -> None:
    """Run staging and report month by month over ``[start, end)``, resuming after a stop.

    Each month replaces only its own window in both tables, so the month order and
    repeating a month do not change the result.
    """
    log = ProgressLog.beside(layers, log_name)
    if not layers.lookup.exists(spark):
        load_seed(spark, layers, seed)
    done = log.done(spark)
    for s, e in months or month_windows(start, end):
        step = f"{s.isoformat()}/{e.isoformat()}"
        if step in done:
            continue
        with batched_check_results(spark, layers):
            run_staging(spark, layers, s, e)
            run_report(spark, layers, s, e)
        log.mark(spark, step)


def backfill_trip_windows_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Backfill 2023-01 .. 2024-06 month by month; return the final report table.

    ``root`` is where the layers lie.  A job that stopped goes on with the first unfinished month when it is started
    again with the same ``root``; without one it starts with new layers.
    """
    layers = Layers.fresh(spark, table_path(folder, "ingested_trips"), root)
    backfill(spark, layers, read_table(spark, folder, "payment_types"), SPAN_START, SPAN_END)
    return layers.report.read(spark)


BACKFILL_TRIP_WINDOWS_SQL = report_sql(f"({staged_sql(SPAN_START, SPAN_END)})", SPAN_START, SPAN_END)


# ---------------------------------------------------------------------------- end to end


def trips_end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both feeds, then stage and report the whole span, writing every layer."""
    layers = Layers.fresh(spark)
    ingest_files(spark, feed_sources(folder), INGEST_RUN_TIME, layers.ingestion)
    return run_window(
        spark, layers, read_table(spark, folder, "payment_types"), SPAN_START, SPAN_END, stop_on_failure=False
    )


TRIPS_END_TO_END_SQL = report_sql(f"({staged_sql(SPAN_START, SPAN_END, source=f'({ingest_sql()})')})", SPAN_START, SPAN_END)


# ---------------------------------------------------------------------------- load-by-load fold


def fold_loads(
    spark: SparkSession,
    layers: Layers,
    start,
    end,
    log_name: str = "fold",
) -> None:
    """Merge the ingestion layer into staging one load at a time, oldest load first.

    Each load's rows are staged alone (same filters, dedup and labels as a batch run)
    and merged by trip key, so a newer load replaces the stored version.  The list of
    loads is one row per load time, small next to the rows themselves.  After a stop, only
    the loads that are not merged yet are read and staged.  Loads touch many months, so their
    months are rewritten once, after the last merge.
    """
    log = ProgressLog.beside(layers, log_name)
    done = log.done(spark)
    raw = layers.read_ingestion(spark, start, end)
    loads = [r[0] for r in raw.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    loads = [load for load in loads if load.isoformat() not in done]
    if not loads:
        writes.settle(spark, layers.staging)
        return
    # All open loads are staged by one job, written once partitioned by load; each merge then
    # reads only its own load's folder.
    still_open = raw.where(F.col("extracted_at").isin([timestamp_literal(load) for load in loads]))
    per_load = stage_trips(still_open, layers.lookup.read(spark), start, end, per_load=True).withColumn(
        "load_id", wall_micros("extracted_at")
    )
    staged_loads = new_location(spark, f"{log_name}-loads")
    per_load.drop("extracted_at").write.partitionBy("load_id").parquet(staged_loads)
    for load in loads:
        load_id = (load - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        path = f"{staged_loads}/load_id={load_id}"
        batch = spark.read.parquet(path) if path_exists(spark, path) else layers.staging.empty(spark)
        writes.merge(batch, layers.staging, TRIP_KEY, stored_batch=True, rewrite=False)
        log.mark(spark, load.isoformat())
    writes.settle(spark, layers.staging)
    remove_own_scratch(spark, staged_loads)


def incremental_load_fold_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fold every load of the stored ingestion table into the staging table under ``root``, by default a new one.

    Started again with the same ``root``, a job that stopped goes on with the first load that is not merged.
    """
    layers = Layers.fresh(spark, table_path(folder, "ingested_trips"), root)
    load_seed(spark, layers, read_table(spark, folder, "payment_types"))
    fold_loads(spark, layers, SPAN_START, SPAN_END)
    return layers.staging.read(spark)


INCREMENTAL_LOAD_FOLD_SQL = staged_sql(SPAN_START, SPAN_END)
