"""The pipeline's layer tables and the runs that fill them.

Layers: ``ingestion/trips`` (append-only raw loads), ``ingestion/payment_lookup`` (seed),
``staging/trips`` (one row per trip, replaced by pickup window) and
``reports/trips_report`` (daily rollup, replaced by pickup date).  Staging and report
are partitioned by month, so a window run reads and rewrites only its own months.
Every layer write is followed by the layer's declared checks; their results are
appended to ``quality/check_results``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.bounds import as_naive, in_window
from tidewater.operators.checks import (
    CHECK_RESULT_COLUMNS,
    custom_check,
    non_negative,
    not_null,
    run_checks,
    unique,
)
from tidewater.plans.tripschema import (
    LOOKUP_COLUMNS,
    LOOKUP_COMMENTS,
    RAW_COMMENTS,
    REPORT_COLUMNS,
    REPORT_COMMENTS,
    STAGED_COLUMNS,
    STAGED_COMMENTS,
)
from tidewater.plans.trips import label_payments, stage_trips, trips_report
from tidewater.session import new_location
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable, months_of_window

# Names the load that an ingested row came with; a partition column, not part of the rows.
LOAD = "load"

# Stored check results: one row per check and run.
_RESULT_COLUMNS = CHECK_RESULT_COLUMNS + (("checked_at", "timestamp_ntz"),)

# The 17 declared checks, per layer.
LOOKUP_CHECKS = (not_null("payment_type_id"), not_null("payment_type_name"), unique("payment_type_id"))
STAGING_CHECKS = (
    not_null("pickup_datetime"),
    not_null("dropoff_datetime"),
    not_null("taxi_type"),
    non_negative("fare_amount"),
    non_negative("trip_distance"),
    custom_check("no_duplicates", "row_number != 1"),
)
REPORT_CHECKS = (
    not_null("pickup_date"),
    not_null("taxi_type"),
    not_null("payment_type_name"),
    non_negative("trip_count"),
    non_negative("total_passengers"),
    non_negative("total_distance"),
    non_negative("avg_trip_distance"),
    non_negative("avg_fare_amount"),
)


class ChecksFailed(RuntimeError):
    """A layer's checks failed; the layer stays written and later layers do not run."""


@dataclass(frozen=True)
class Layers:
    ingestion: ParquetTable
    lookup: ParquetTable
    staging: ParquetTable
    report: ParquetTable
    check_results: ParquetTable
    # The trip versions to stage, found beforehand for several runs and stored by month; None to find them in the ingestion layer.
    versions: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def at(cls, root: str) -> Layers:
        """Layer tables under ``root``; the ingestion layer is partitioned by load and pickup month."""
        return cls(
            ingestion=ParquetTable(f"{root}/ingestion/trips", None, "pickup_datetime", "pickup_month", RAW_COMMENTS, LOAD),
            lookup=ParquetTable(f"{root}/ingestion/payment_lookup", LOOKUP_COLUMNS, comments=LOOKUP_COMMENTS),
            staging=ParquetTable(
                f"{root}/staging/trips", STAGED_COLUMNS, "pickup_datetime", "pickup_month", STAGED_COMMENTS
            ),
            report=ParquetTable(
                f"{root}/reports/trips_report", REPORT_COLUMNS, "pickup_date", "pickup_month", REPORT_COMMENTS
            ),
            check_results=ParquetTable(f"{root}/quality/check_results", _RESULT_COLUMNS),
        )

    @classmethod
    def fresh(cls, spark: SparkSession, ingestion_path: str | None = None, root: str | None = None) -> Layers:
        """New, empty layers in the work root, or those under ``root``; optionally reading an existing ingestion table."""
        layers = cls.at(root or new_location(spark, "layers"))
        if ingestion_path is not None:
            layers = replace(layers, ingestion=ParquetTable(ingestion_path))
        return layers

    @property
    def root(self) -> str:
        """The folder that holds all layers."""
        return self.staging.path.rsplit("/staging/", 1)[0]

    def read_ingestion(self, spark: SparkSession, start=None, end=None) -> DataFrame:
        """Scan the ingestion layer, pruning to the months of ``[start, end)`` when partitioned."""
        if start is None:
            return self.ingestion.read(spark)
        return self.ingestion.read_months(spark, start, end)


_PENDING: dict[str, list] = {}


@contextmanager
def batched_check_results(spark: SparkSession, layers: Layers):
    """Collect check results of a run in memory and store them with one write at the end.

    A long run (a backfill, a replay of many requests) otherwise pays one small append
    per layer; the results are also stored if the run stops with an error.
    """
    key = layers.check_results.path
    outer = key in _PENDING
    _PENDING.setdefault(key, [])
    try:
        yield
    finally:
        if not outer:
            rows = _PENDING.pop(key)
            if rows:
                writes.append(spark.createDataFrame(rows, _RESULT_DDL), layers.check_results)


_RESULT_DDL = ", ".join(f"{n} {t}" for n, t in _RESULT_COLUMNS)


def record_checks(spark: SparkSession, layers: Layers, results: DataFrame) -> list:
    """Store check results and return them as rows (one small row per check)."""
    stamped = results.withColumn("checked_at", F.localtimestamp())
    rows = stamped.collect()
    pending = _PENDING.get(layers.check_results.path)
    if pending is not None:
        pending.extend(rows)
    else:
        writes.append(spark.createDataFrame(rows, _RESULT_DDL), layers.check_results)
    return rows


def _enforce(rows: list, stop_on_failure: bool, layer: str) -> None:
    failed = [r for r in rows if not r["passed"]]
    if failed and stop_on_failure:
        names = ", ".join(f"{r['check_name']}({r['column_name']})" for r in failed)
        raise ChecksFailed(f"{layer} checks failed: {names}")


def load_seed(spark: SparkSession, layers: Layers, seed: DataFrame, stop_on_failure: bool = False) -> list:
    """Replace the lookup table with the seed and run its three checks."""
    writes.create_replace(seed, layers.lookup)
    rows = record_checks(spark, layers, run_checks(layers.lookup.read(spark), "payment_types", LOOKUP_CHECKS))
    _enforce(rows, stop_on_failure, "payment_types")
    return rows


def run_staging(
    spark: SparkSession,
    layers: Layers,
    start,
    end,
    full_refresh: bool = False,
    stop_on_failure: bool = False,
) -> list:
    """Stage ``[start, end)`` from the ingestion layer into the staging table, then check it.

    The checks cover the months the run rewrote (partition-pruned), so a backfill's
    checking cost grows with each window, not with the whole table; the table-wide
    suite is ``quality_check_suite``.
    """
    by_month = layers.versions is not None
    if by_month:
        of_months = F.col(layers.staging.partition_col).isin(months_of_window(start, end))
        found = layers.versions.where(of_months & in_window("pickup_datetime", start, end))
        staged = label_payments(found, layers.lookup.read(spark))
    else:
        staged = stage_trips(layers.read_ingestion(spark, start, end), layers.lookup.read(spark), start, end)
    if full_refresh:
        writes.full_refresh(staged, layers.staging)
    else:
        writes.replace_window(staged, layers.staging, "pickup_datetime", start, end, by_month=by_month)
    checked = layers.staging.read_months(spark, start, end)
    rows = record_checks(spark, layers, run_checks(checked, "staged_trips", STAGING_CHECKS))
    _enforce(rows, stop_on_failure, "staged_trips")
    return rows


def report_days(start, end) -> tuple[dt.datetime, dt.datetime]:
    """Widen a pickup window to whole days, since the report is replaced by date."""
    s, e = as_naive(start), as_naive(end)
    s_day = dt.datetime(s.year, s.month, s.day)
    e_day = dt.datetime(e.year, e.month, e.day)
    if e_day < e:
        e_day += dt.timedelta(days=1)
    return s_day, e_day


def run_report(
    spark: SparkSession,
    layers: Layers,
    start,
    end,
    full_refresh: bool = False,
    stop_on_failure: bool = False,
) -> list:
    """Rebuild the report rows of the window's days from the staging table, then check them.

    As for staging, the checks cover the months the run rewrote.
    """
    s, e = report_days(start, end)
    report = trips_report(layers.staging.read_months(spark, s, e), s, e)
    if full_refresh:
        writes.full_refresh(report, layers.report)
    else:
        writes.replace_window(report, layers.report, "pickup_date", s, e, granularity="date")
    rows = record_checks(spark, layers, run_checks(layers.report.read_months(spark, s, e), "trips_report", REPORT_CHECKS))
    _enforce(rows, stop_on_failure, "trips_report")
    return rows


def refresh_months(spark: SparkSession, layers: Layers, months: Sequence[dt.date]) -> None:
    """Rebuild some months, given by their first days, in staging and report, and check both.

    Only these months are read and written, each layer by one job.
    """
    if not months:
        return
    start, end = min(months), (max(months).replace(day=28) + dt.timedelta(days=4)).replace(day=1)

    def of_months(table: ParquetTable) -> DataFrame:
        return table.read(spark, with_partition=True).where(F.col(table.partition_col).isin(list(months))).drop(*table.folders)

    with batched_check_results(spark, layers):
        if layers.versions is None:
            staged = stage_trips(of_months(layers.ingestion), layers.lookup.read(spark), start, end)
        else:
            found = layers.versions.where(F.col(layers.staging.partition_col).isin(list(months)))
            staged = label_payments(found, layers.lookup.read(spark))
        writes.replace_months(staged, layers.staging, months, by_month=layers.versions is not None)
        record_checks(spark, layers, run_checks(of_months(layers.staging), "staged_trips", STAGING_CHECKS))
        writes.replace_months(trips_report(of_months(layers.staging)), layers.report, months)
        record_checks(spark, layers, run_checks(of_months(layers.report), "trips_report", REPORT_CHECKS))


def run_window(
    spark: SparkSession,
    layers: Layers,
    seed: DataFrame,
    start,
    end,
    from_layer: str | None = None,
    full_refresh: bool = False,
    stop_on_failure: bool = True,
) -> DataFrame:
    """Seed, staging and report for one pickup window, each followed by its checks.

    ``from_layer`` skips the layers above it (``staging`` keeps the stored lookup,
    ``reports`` also keeps staging).  A failing check stops the later layers and leaves
    the failing layer written.  Returns the report rows of the window's days.
    """
    order = ["ingestion", "staging", "reports"]
    first = order.index(from_layer) if from_layer else 0
    with batched_check_results(spark, layers):
        if first <= 0 or not layers.lookup.exists(spark):
            load_seed(spark, layers, seed, stop_on_failure)
        if first <= 1:
            run_staging(spark, layers, start, end, full_refresh, stop_on_failure)
        run_report(spark, layers, start, end, full_refresh, stop_on_failure)
    s, e = report_days(start, end)
    rep = layers.report.read_months(spark, s, e)
    return rep.where((F.col("pickup_date") >= F.lit(s.date())) & (F.col("pickup_date") < F.lit(e.date())))
