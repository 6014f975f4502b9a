import pytest
from comparison import assert_same_rows

from tidewater.plans import runs
from tidewater.plans.layers import ChecksFailed, Layers, run_window
from tidewater.session import new_location
from tidewater.sinks import writes
from tidewater.sources.tables import read_table, table_path


def test_run_trip_window_matches_sql(spark, odd):
    assert_same_rows(runs.run_trip_window_job(spark, odd), odd, runs.RUN_TRIP_WINDOW_SQL)


def test_run_window_is_idempotent_and_records_checks(spark, sf01):
    layers = Layers.fresh(spark, ingestion_path=table_path(sf01, "ingested_trips"))
    seed = read_table(spark, sf01, "payment_types")
    first = sorted(tuple(r) for r in run_window(spark, layers, seed, "2024-01-01", "2024-02-01", stop_on_failure=False).collect())
    second = sorted(tuple(r) for r in run_window(spark, layers, seed, "2024-01-01", "2024-02-01", stop_on_failure=False).collect())
    assert first == second
    checks = layers.check_results.read(spark)
    assert checks.count() == 2 * 17


def test_failing_check_stops_later_layers(spark, sf01):
    layers = Layers.fresh(spark, ingestion_path=table_path(sf01, "ingested_trips"))
    seed = read_table(spark, sf01, "payment_types")
    with pytest.raises(ChecksFailed):
        run_window(spark, layers, seed, "2024-01-01", "2024-02-01")
    assert layers.staging.read(spark).count() > 0  # the failing layer stays written
    assert not layers.report.exists(spark)


def stopping_after(calls, count, real):
    """The function, noting its calls in a list and failing once there are ``count`` of them."""

    def run(*args, **kwargs):
        if len(calls) == count:
            raise RuntimeError("stopped")
        calls.append(args)
        return real(*args, **kwargs)

    return run


def test_backfill_matches_sql_and_resumes(spark, odd, monkeypatch):
    root, staged, real = new_location(spark, "backfilled"), [], runs.run_staging
    monkeypatch.setattr(runs, "run_staging", stopping_after(staged, 5, real))
    with pytest.raises(RuntimeError):
        runs.backfill_trip_windows_job(spark, odd, root)
    monkeypatch.setattr(runs, "run_staging", stopping_after(staged, 18, real))
    assert_same_rows(runs.backfill_trip_windows_job(spark, odd, root), odd, runs.BACKFILL_TRIP_WINDOWS_SQL)
    assert len({args[2] for args in staged}) == 18


def test_backfill_order_and_repeats_do_not_matter(spark, sf01):
    layers = Layers.fresh(spark, ingestion_path=table_path(sf01, "ingested_trips"))
    seed = read_table(spark, sf01, "payment_types")
    months = runs.month_windows("2024-01-01", "2024-04-01")
    runs.backfill(spark, layers, seed, None, None, months=list(reversed(months)) + months[:1], log_name="a")
    got = sorted(tuple(r) for r in layers.report.read(spark).collect())
    other = Layers.fresh(spark, ingestion_path=table_path(sf01, "ingested_trips"))
    runs.backfill(spark, other, seed, "2024-01-01", "2024-04-01", log_name="b")
    assert got == sorted(tuple(r) for r in other.report.read(spark).collect())


def test_end_to_end_matches_sql(spark, odd):
    assert_same_rows(runs.trips_end_to_end_job(spark, odd), odd, runs.TRIPS_END_TO_END_SQL)


def test_fold_matches_batch_staging_and_resumes(spark, small, monkeypatch):
    root, merged, merge, stage, read = new_location(spark, "folded"), [], writes.merge, runs.stage_trips, []
    loads = read_table(spark, small, "ingested_trips").select("extracted_at").distinct().count()
    monkeypatch.setattr(runs, "stage_trips", lambda raw, *a, **k: (read.append(raw.select("extracted_at").distinct().count()), stage(raw, *a, **k))[1])
    monkeypatch.setattr(writes, "merge", stopping_after(merged, 10, merge))
    with pytest.raises(RuntimeError):
        runs.incremental_load_fold_job(spark, small, root)
    monkeypatch.setattr(writes, "merge", stopping_after(merged, loads, merge))
    assert_same_rows(runs.incremental_load_fold_job(spark, small, root), small, runs.INCREMENTAL_LOAD_FOLD_SQL)
    assert read == [loads, loads - 10]  # the second run stages only what was left


def test_backfill_resumes_after_a_stop(spark, small, monkeypatch):
    layers = Layers.fresh(spark, ingestion_path=table_path(small, "ingested_trips"))
    seed = read_table(spark, small, "payment_types")
    ran = []
    real = runs.run_staging

    def failing_after_two(spark_, layers_, s, e, *a, **k):
        if len(ran) == 2:
            raise RuntimeError("stopped")  # simulated stop in the third month
        ran.append(s)
        return real(spark_, layers_, s, e, *a, **k)

    monkeypatch.setattr(runs, "run_staging", failing_after_two)
    with pytest.raises(RuntimeError):
        runs.backfill(spark, layers, seed, "2024-01-01", "2024-05-01")
    log = runs.ProgressLog.beside(layers, "backfill")
    assert len(log.done(spark)) == 2
    monkeypatch.setattr(runs, "run_staging", real)
    resumed = []
    monkeypatch.setattr(runs, "run_report", lambda sp, la, s, e, *a, **k: (resumed.append(s), real_report(sp, la, s, e)))
    runs.backfill(spark, layers, seed, "2024-01-01", "2024-05-01")
    assert [s.month for s in resumed] == [3, 4]
    assert len(log.done(spark)) == 4


def real_report(spark, layers, s, e):
    from tidewater.plans.layers import run_report

    return run_report(spark, layers, s, e)
