"""Replay operator run requests against the layers, in request order.

A request names a window (typed text), feeds, a start layer and a full-refresh flag.
Bounds are parsed once for all requests (``parse_run_windows``) and the monthly files
come from ``month_manifest``; both are small control tables with one row per request or
file.  Each request then runs its layers in order: ingestion (append the window's monthly
files, or replace the table on full refresh), staging and report (replace the window, or
rebuild on full refresh).  A request whose window does not parse or is reversed skips
the layers it cannot run; a request whose files all fail to load stops before staging.
Every request adds one row to the run log.

Requests often ask for the same months again.  The files of all requests up to the next full
refresh are therefore loaded by one job, and another finds the trip versions that each of them has
to stage, the newest among the loads up to its own.  Each request then replaces its window from these.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.deliveries import runs_of_loads, store_versions, versions_of_runs
from tidewater.plans.ingest import ingest_files, load_time, parse_run_windows
from tidewater.plans.layers import Layers, batched_check_results, load_seed, run_report, run_staging
from tidewater.session import new_location, remove_own_scratch
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable, months_of_window
from tidewater.sources.files import NothingLoaded, SourceFile, month_manifest

RUN_LOG_SCHEMA = (
    "run_id bigint, requested_at timestamp_ntz, from_layer string, full_refresh boolean, "
    "files_loaded int, files_skipped int, rows_loaded bigint, staged boolean, reported boolean, "
    "status string, message string"
)

# A request's files: number, taxi type and name.
_Files = Sequence[tuple[int, str, str]]


@dataclass(frozen=True)
class _Loaded:
    """What became of a request's files, the names of their loads, and the error if none could be loaded."""

    loaded: int = 0
    skipped: int = 0
    rows: int = 0
    loads: tuple[str, ...] = ()
    error: Exception | None = None


def run_requests(
    spark: SparkSession,
    requests: DataFrame,
    layers: Layers,
    seed: DataFrame,
    landing: str,
) -> DataFrame:
    """Execute every request in ``requested_at`` order; return the run log."""
    windows = parse_run_windows(requests)
    plan = (
        requests.select("run_id", "requested_at", "from_layer", "full_refresh")
        .join(windows, "run_id")
        .orderBy("requested_at", "run_id")
        .collect()
    )
    files: dict[int, list[tuple[int, str, str]]] = {}
    for r in month_manifest(requests).collect():
        files.setdefault(r.run_id, []).append((r.seq, r.taxi_type, r.file_name))
    todo = [(req, sorted(files.get(req.run_id, []))) for req in plan]
    log = []
    with batched_check_results(spark, layers):
        while todo:
            # Only a table kept by load can tell which rows were there at an earlier request.
            by_load = layers.ingestion.load_col and layers.ingestion.exists(spark)
            refreshes = (i for i, (req, names) in enumerate(todo) if i and req.full_refresh and _loads_files(req, names))
            count = next(refreshes, len(todo)) if by_load else 1
            log += _run_together(spark, todo[:count], layers, seed, landing)
            todo = todo[count:]
    return spark.createDataFrame(log, RUN_LOG_SCHEMA)


def _first_layer(req: Row) -> str:
    return (req.from_layer or "ingestion").strip().lower()


def _loads_files(req: Row, files: _Files) -> bool:
    return bool(_first_layer(req) == "ingestion" and req.load_valid and files)


def _run_together(
    spark: SparkSession, todo: Sequence[tuple[Row, _Files]], layers: Layers, seed: DataFrame, landing: str
) -> list[tuple]:
    """Run some requests, of which only the first may refresh the ingestion table; return their log rows."""
    asked = {n: (req, files) for n, (req, files) in enumerate(todo, 1) if _loads_files(req, files)}
    found: dict[int, _Loaded] = {}
    if 1 in asked and asked[1][0].full_refresh:
        found[1] = _refresh_ingestion(spark, asked.pop(1), layers.ingestion, landing)
    if asked:
        found |= _load(spark, asked, layers.ingestion, landing)
    scratch = new_location(spark, "versions")
    versions = _versions(spark, layers, [req for req, _ in todo], found, scratch) if len(todo) > 1 else None
    log = []
    for n, (req, files) in enumerate(todo, 1):
        so_far = layers
        if versions is not None:
            so_far = replace(layers, versions=versions.where((F.col("run") <= n) & (F.col("until").isNull() | (F.col("until") > n))))
        log.append(_run_one(spark, req, files, found.get(n, _Loaded()), so_far, seed))
    remove_own_scratch(spark, scratch)
    return log


def _load(spark: SparkSession, asked: Mapping[int, tuple[Row, _Files]], target: ParquetTable, landing: str) -> dict[int, _Loaded]:
    """Load the files of some requests, given by number, with one job; tell what became of each request's."""
    run = uuid.uuid4().hex[:12]
    loads = {n: tuple(f"{run}-{n}-{seq}" for seq, _, _ in files) for n, (_, files) in asked.items()}
    try:
        sources = [
            SourceFile(f"{landing}/{name}", taxi, seq - 1, load_time(req.requested_at, seq - 1).isoformat(sep=" "))
            for req, files in asked.values()
            for seq, taxi, name in files
        ]
        started = next(iter(asked.values()))[0].requested_at
        report = ingest_files(spark, sources, started, target, [name for names in loads.values() for name in names]).collect()
    except NothingLoaded as exc:
        report = exc.report
    except Exception as exc:
        if len(asked) == 1:
            return {n: _Loaded(error=exc) for n in asked}
        # Only the requests that cannot be loaded fail.
        return {n: one for number, request in asked.items() for n, one in _load(spark, {number: request}, target, landing).items()}
    outcomes = {r[0]: r for r in report}
    found = {}
    for n, (_, files) in asked.items():
        mine = [outcomes[f"{landing}/{name}"] for _, _, name in files]
        loaded = sum(r[2] == "loaded" for r in mine)
        error = None if loaded else NothingLoaded([(r[0], taxi, *r[2:]) for r, (_, taxi, _) in zip(mine, files)])
        found[n] = _Loaded(loaded, len(mine) - loaded, sum(r[3] or 0 for r in mine), loads[n], error)
    return found


def _refresh_ingestion(spark: SparkSession, request: tuple[Row, _Files], table: ParquetTable, landing: str) -> _Loaded:
    """Replace the ingestion table by the files of a request; it stays as it is if none can be loaded."""
    fresh = replace(table, path=new_location(spark, "refresh"))
    found = _load(spark, {1: request}, fresh, landing)[1]
    if found.error is None:
        try:
            writes.create_replace(fresh.read(spark), table)
        except Exception as exc:
            return replace(found, error=exc)
        remove_own_scratch(spark, fresh.path)
    return replace(found, loads=())


def _versions(
    spark: SparkSession, layers: Layers, requests: Sequence[Row], found: Mapping[int, _Loaded], scratch: str
) -> DataFrame | None:
    """The trip versions that the requests have to stage, as :func:`versions_of_runs` numbers them; None if none stages."""
    windows = [(r.start_ts, r.end_ts) for r in requests if r.stage_valid and _first_layer(r) in ("ingestion", "staging")]
    if not windows:
        return None
    months = sorted({month for window in windows for month in months_of_window(*window)})
    span = min(start for start, _ in windows), max(end for _, end in windows)
    loads = runs_of_loads(spark, layers, [found[n].loads if n in found else () for n in range(1, len(requests) + 1)])
    versions = versions_of_runs(layers, layers.ingestion.read(spark, with_partition=True), loads, months, span)
    try:
        return store_versions(versions, layers, scratch)
    except Exception:  # rows that cannot be staged; only the requests whose windows hold them fail
        return versions


def _run_one(spark: SparkSession, req: Row, files: _Files, found: _Loaded, layers: Layers, seed: DataFrame) -> tuple:
    """Run a request whose files have been loaded."""
    first, refresh = _first_layer(req), bool(req.full_refresh)
    staged = reported = False

    def row(status: str, message: str | None = None) -> tuple:
        return (
            req.run_id, req.requested_at, req.from_layer, req.full_refresh,
            found.loaded, found.skipped, found.rows, staged, reported, status, message,
        )

    try:
        if first not in ("ingestion", "staging", "reports"):
            raise ValueError(f"unknown start layer {req.from_layer!r}")
        if first == "ingestion" or not layers.lookup.exists(spark):
            load_seed(spark, layers, seed)
        if first == "ingestion":
            if not req.load_valid:
                return row("skipped", "window does not parse or is reversed")
            if not files:
                return row("skipped", "no files requested")
            if found.error:
                raise found.error
        if not req.stage_valid:
            return row("partial", "window empty or reversed: staging skipped")
        start, end = req.start_ts, req.end_ts
        if first in ("ingestion", "staging"):
            run_staging(spark, layers, start, end, full_refresh=refresh)
            staged = True
        run_report(spark, layers, start, end, full_refresh=refresh)
        reported = True
        return row("succeeded")
    except Exception as exc:  # recorded with the request; the later ones still run
        return row("failed", str(exc))


def adopt_layers(spark: SparkSession, layers: Layers, ingested: DataFrame, staged: DataFrame) -> None:
    """Start the layers from existing tables: copy them into the (fresh) layer tables."""
    writes.create_replace(ingested, layers.ingestion)
    writes.create_replace(staged, layers.staging)
