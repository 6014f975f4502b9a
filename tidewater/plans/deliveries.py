"""Bring the layers up to date as source files are delivered, and take faulty loads back out.

A ledger notes what became of every file: loaded, with its rows, or skipped, with the error.  A
run loads only the files that the ledger does not have as loaded, so a missing or damaged file
is tried again until it arrives intact, and no other file is loaded twice.  Each file is a load
of the ingestion table under a name of its own; if a run stops between loading a file and
noting it, the next run puts the same load again.

The loads also tell which pickup months a run touched, from the table's folders and row counts
alone, and only these months are rebuilt in staging and report.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.bounds import as_naive, in_window
from tidewater.plans.ingest import ingest_files
from tidewater.plans.layers import LOAD, Layers, load_seed, refresh_months
from tidewater.plans.staging_jobs import staged_sql
from tidewater.plans.trips import newest_by_step
from tidewater.plans.tripschema import SPAN_END, SPAN_START, TAXI_TYPES, ddl
from tidewater.session import new_location
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable, months_of_window
from tidewater.sources.files import LOAD_REPORT_SCHEMA, NothingLoaded, SourceFile
from tidewater.sources.tables import read_table

_LEDGER = (
    ("file", "string"), ("taxi_type", "string"), ("status", "string"), ("rows", "bigint"), ("error", "string"),
    ("run_time", "timestamp_ntz"),
)
_TOUCHED = (
    ("run_month", "date"), ("pickup_month", "date"), ("files", "bigint"), ("new_rows", "bigint"), ("trip_count", "bigint"),
    ("total_amount", "double"),
)


def ledger(layers: Layers) -> ParquetTable:
    """One row per file and run that tried to load it."""
    return ParquetTable(f"{layers.root}/ingestion/loaded_files", _LEDGER)


def finished_runs(layers: Layers) -> ParquetTable:
    """One row per finished monthly run and pickup month that it touched; at least one per run."""
    return ParquetTable(f"{layers.root}/quality/monthly_runs", _TOUCHED)


def load_name(path: str) -> str:
    """The name of a file's load: its own name, and a digest of its whole path."""
    return f"{path.rsplit('/', 1)[-1]}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def load_due_files(spark: SparkSession, layers: Layers, sources: Sequence[SourceFile], run_time) -> DataFrame:
    """Load the sources that no earlier run has loaded; return a report of these.

    Unreadable files are skipped and stay due.  :class:`NothingLoaded` is raised when files are due
    but none can be loaded.  Without due files nothing happens.
    """
    log = ledger(layers)
    asked = spark.createDataFrame([(i, s.path) for i, s in enumerate(sources)], "number int, file string")
    if log.exists(spark):
        asked = asked.join(log.read(spark).where("status = 'loaded'"), "file", "left_anti")
    due = [sources[r["number"]] for r in asked.orderBy("number").collect()]
    if not due:
        return spark.createDataFrame([], LOAD_REPORT_SCHEMA)

    def note(report: DataFrame) -> None:
        started = F.lit(as_naive(run_time).isoformat(sep=" ")).cast("timestamp_ntz")
        writes.append(report.withColumn("run_time", started).coalesce(1), log)

    try:
        report = ingest_files(spark, due, run_time, layers.ingestion, [load_name(s.path) for s in due])
    except NothingLoaded as exc:
        note(spark.createDataFrame(exc.report, LOAD_REPORT_SCHEMA))
        raise
    note(report)
    return report


# ---------------------------------------------------------------------------- monthly runs


def _load_delivered(
    spark: SparkSession, layers: Layers, deliveries: DataFrame, start, end, taxi_types: Sequence[str]
) -> list[str]:
    """Load the files delivered in ``[start, end)``; return the names of their loads."""
    wanted = deliveries.where(in_window("delivered_at", start, end) & F.col("taxi_type").isin(list(taxi_types)))
    files = wanted.select("path", "taxi_type", F.col("delivered_at").cast("string").alias("at")).orderBy("at", "taxi_type", "path").collect()
    if files:
        load_due_files(spark, layers, [SourceFile(r["path"], r["taxi_type"], i, r["at"]) for i, r in enumerate(files)], start)
    return [load_name(r["path"]) for r in files]


def _touched(spark: SparkSession, layers: Layers, loads: DataFrame, span: tuple) -> dict[int, list[tuple]]:
    """Per run the pickup months of its loads, with their files and rows; ``loads`` has the run of every load."""
    table = layers.ingestion
    rows = table.read(spark, with_partition=True).where(F.col(table.partition_col).isin(months_of_window(*span)))
    found = (
        rows.groupBy(table.load_col, F.col(table.partition_col).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(F.broadcast(loads), table.load_col)
        .groupBy("run", "pickup_month")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("new_rows"))
    )
    runs: dict[int, list[tuple]] = {}
    for r in found.collect():
        runs.setdefault(r["run"], []).append((r["pickup_month"], r["files"], r["new_rows"]))
    return runs


def _rebuild(spark: SparkSession, layers: Layers, seed: DataFrame, start, touched: Sequence[tuple]) -> DataFrame:
    """Rebuild the touched months in all layers; return a row for each, as :func:`run_deliveries` does."""
    load_seed(spark, layers, seed)
    months = [month for month, _, _ in touched]
    refresh_months(spark, layers, months)

    amount = F.sum(F.when(~F.isnan("total_amount"), F.col("total_amount")))
    staged = layers.staging.read(spark, with_partition=True) if months else layers.staging.empty(spark)
    month = F.col(layers.staging.partition_col) if months else F.lit(None).cast("date")
    left = staged.groupBy(month.alias("pickup_month")).agg(F.count(F.lit(1)).alias("trip_count"), amount.alias("total_amount"))
    new = spark.createDataFrame(list(touched), "pickup_month date, files bigint, new_rows bigint")
    return new.join(left.where(F.col("pickup_month").isin(months)), "pickup_month", "left").select(
        F.lit(as_naive(start).date()).alias("run_month"),
        "pickup_month",
        "files",
        "new_rows",
        F.coalesce("trip_count", F.lit(0)).alias("trip_count"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
    )


def runs_of_loads(spark: SparkSession, layers: Layers, runs: Sequence[Sequence[str]]) -> DataFrame:
    """The loads of some runs, each with the number of its run, from 1."""
    rows = [(load, number) for number, loads in enumerate(runs, 1) for load in loads]
    return spark.createDataFrame(rows, f"{layers.ingestion.load_col} string, run int").distinct()


def run_deliveries(
    spark: SparkSession,
    layers: Layers,
    seed: DataFrame,
    deliveries: DataFrame,
    start,
    end,
    taxi_types: Sequence[str] = TAXI_TYPES,
    span: tuple = (SPAN_START, SPAN_END),
) -> DataFrame:
    """Load the files delivered in ``[start, end)`` and rebuild exactly the months they touch.

    ``deliveries`` has one row per file: path, taxi_type and delivered_at, which becomes the load
    time of its rows.  Touched are the months of ``span`` in which the files have pickups, usable
    or not.  Returns one row per touched month: files and new_rows of this run with pickups in it,
    and its staged trips and revenue after the run.  Repeating a run rebuilds the same months
    from the same loads; files that are still missing are tried again.
    """
    loads = _load_delivered(spark, layers, deliveries, start, end, taxi_types)
    if not loads:
        return spark.createDataFrame([], ddl(_TOUCHED))
    touched = _touched(spark, layers, runs_of_loads(spark, layers, [loads]), span)
    return _rebuild(spark, layers, seed, start, touched.get(1, []))


def versions_of_runs(layers: Layers, rows: DataFrame, loads: DataFrame, months: Sequence[dt.date], span: tuple) -> DataFrame:
    """The versions that staging keeps of ingested rows in some months after each of several runs.

    Loads of no run count as there before the first.
    """
    table = layers.ingestion
    found = rows.where(F.col(table.partition_col).isin(list(months)))
    numbered = found.join(F.broadcast(loads), table.load_col, "left").withColumn("run", F.coalesce("run", F.lit(0)))
    return layers.staging.with_partition(newest_by_step(numbered, *span, "run"))


def store_versions(found: DataFrame, layers: Layers, path: str) -> DataFrame:
    """The versions of runs, stored by month in a new folder."""
    spark = found.sparkSession
    found.write.partitionBy(layers.staging.partition_col).parquet(path)
    # Small tasks sort their rows by month in memory when they write them to the staging table.
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    return reader.read.schema(found.schema).parquet(path)


def run_monthly_schedule(
    spark: SparkSession, layers: Layers, seed: DataFrame, deliveries: DataFrame, taxi_types: Sequence[str] = TAXI_TYPES
) -> DataFrame:
    """One run for every calendar month with deliveries, oldest first; return the rows of all runs.

    The runs that are still to be done load their files first, in order.  What each of them has to
    stage, the newest versions among the files up to its own, is then found for all by one job, so
    that late files do not have the same months sorted out again in every run.  Each run replaces its
    months from that.

    A finished run is noted with its rows and not repeated.  After a stop, the unfinished run is the
    first that is done again.  A month none of whose files can be loaded is passed over, and its
    files stay due.
    """
    log, span = finished_runs(layers), (SPAN_START, SPAN_END)
    month = F.trunc(F.col("delivered_at").cast("date"), "MM")
    asked = deliveries.where(F.col("taxi_type").isin(list(taxi_types))).select(month.alias("run_month")).distinct()
    if log.exists(spark):
        asked = asked.join(log.read(spark), "run_month", "left_anti")
    runs: dict[dt.date, list[str]] = {}
    for (run_month,) in asked.orderBy("run_month").collect():
        end = (run_month + dt.timedelta(days=31)).replace(day=1)
        try:
            runs[run_month] = _load_delivered(spark, layers, deliveries, run_month, end, taxi_types)
        except NothingLoaded:
            continue
    if runs:
        loads = runs_of_loads(spark, layers, list(runs.values()))
        touched = _touched(spark, layers, loads, span)
        months = sorted({m for rows in touched.values() for m, _, _ in rows})
        found = versions_of_runs(layers, layers.ingestion.read(spark, with_partition=True), loads, months, span)
        versions = store_versions(found, layers, new_location(spark, "versions"))
    for number, run_month in enumerate(runs, 1):
        newest = versions.where((F.col("run") <= number) & (F.col("until").isNull() | (F.col("until") > number)))
        rows = _rebuild(spark, replace(layers, versions=newest), seed, run_month, touched.get(number, []))
        found = [tuple(r) for r in rows.collect()] or [(run_month, None, 0, 0, 0, 0.0)]
        writes.append(spark.createDataFrame(found, ddl(_TOUCHED)).coalesce(1), log)
    done = log.read(spark) if log.exists(spark) else spark.createDataFrame([], ddl(_TOUCHED))
    return done.where("pickup_month IS NOT NULL")


# ---------------------------------------------------------------------------- faulty loads


def adopt_loads(rows: DataFrame, layers: Layers) -> None:
    """Take over ingested rows from elsewhere; rows of one taxi type and load time become one load."""
    name = F.concat_ws("-", "taxi_type", F.date_format("extracted_at", "yyyyMMdd-HHmmss-SSSSSS"))
    writes.put_loads(layers.ingestion.conform(rows).withColumn(LOAD, F.coalesce(name, F.lit("unknown"))), layers.ingestion)


def quarantine(layers: Layers) -> ParquetTable:
    """The loads that were taken out of the ingestion table, in its layout."""
    table = layers.ingestion
    return ParquetTable(f"{layers.root}/ingestion/faulty_trips", None, table.partition_of, table.partition_col, load_col=table.load_col)


def undo_loads(spark: SparkSession, layers: Layers, start, end, span: tuple = (SPAN_START, SPAN_END)) -> None:
    """Move the loads of ``[start, end)``, by load time, to quarantine, and rebuild the months they touched.

    Every trip returns to its newest remaining version, and one known only from these loads
    disappears.  Whole folders are moved, so no sound row is rewritten in the ingestion table.  A
    repeated call finds the months of moved loads in quarantine and rebuilds them again, so an
    undoing that stopped is finished by repeating it.
    """
    table, removed = layers.ingestion, quarantine(layers)
    faulty = F.coalesce(in_window("extracted_at", start, end), F.lit(False))
    loads = table.read(spark, with_partition=True).groupBy(table.load_col).agg(F.bool_and(faulty).alias("all"), F.bool_or(faulty).alias("any"))
    found = loads.where("any").collect()
    if mixed := [r[0] for r in found if not r["all"]]:
        raise ValueError(f"loads with rows of other load times cannot be undone: {mixed[:5]}")
    writes.move_loads(table, removed, spark, [r[0] for r in found])
    gone = removed.read(spark, with_partition=True).where(in_window("extracted_at", start, end))
    months = gone.where(F.col(table.partition_col).isin(months_of_window(*span))).select(table.partition_col).distinct()
    refresh_months(spark, layers, [r[0] for r in months.collect()])


FAULTY_START = "2024-02-01"
FAULTY_END = "2024-03-01"


def undo_faulty_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill all layers from the stored ingestion table, undo the loads of February 2024, return staging."""
    layers = Layers.fresh(spark)
    adopt_loads(read_table(spark, folder, "ingested_trips"), layers)
    load_seed(spark, layers, read_table(spark, folder, "payment_types"))
    refresh_months(spark, layers, months_of_window(SPAN_START, SPAN_END))
    undo_loads(spark, layers, FAULTY_START, FAULTY_END)
    return layers.staging.read(spark)


_SOUND_SQL = f"""(SELECT * FROM ingested_trips
WHERE NOT (extracted_at >= TIMESTAMP '{FAULTY_START}' AND extracted_at < TIMESTAMP '{FAULTY_END}'))"""
UNDO_FAULTY_LOADS_SQL = staged_sql(SPAN_START, SPAN_END, source=_SOUND_SQL)
