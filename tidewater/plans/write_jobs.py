"""Write-strategy jobs against the stored staging table and its report.

Each job adopts the stored ``staged_trips`` as a writable staging table (a copy in fresh
layer tables under the work root, partitioned by pickup month), stages a one-month batch
from ``ingested_trips``, applies one write strategy and returns the table as read back.
The batch window is January 2024.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.bounds import in_window
from tidewater.functions.keys import null_safe_match
from tidewater.plans.layers import Layers
from tidewater.plans.staging_jobs import report_sql, staged_sql
from tidewater.plans.tripschema import SPAN_END, SPAN_START, STAGED_NAMES, TRIP_KEY
from tidewater.plans.trips import stage_trips, trips_report
from tidewater.session import materialize
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable
from tidewater.sources.tables import read_table, table_path

BATCH_START = "2024-01-01"
BATCH_END = "2024-02-01"


def _layers_with_stored_staging(spark: SparkSession, folder: str) -> Layers:
    """Fresh layers whose staging table starts as a copy of the stored staging table."""
    layers = replace(
        Layers.fresh(spark, ingestion_path=table_path(folder, "ingested_trips")),
        lookup=ParquetTable(table_path(folder, "payment_types")),
    )
    writes.create_replace(read_table(spark, folder, "staged_trips"), layers.staging)
    return layers


def _batch(spark: SparkSession, layers: Layers, start=BATCH_START, end=BATCH_END) -> DataFrame:
    return stage_trips(layers.read_ingestion(spark, start, end), layers.lookup.read(spark), start, end)


# SQL pieces: the batch B and NULL-safe key matching.
BATCH_SQL = f"({staged_sql(BATCH_START, BATCH_END)})"
_KEY_MATCH = " AND ".join(f"b.{k} IS NOT DISTINCT FROM t.{k}" for k in TRIP_KEY)
_STAGED_COLS = ", ".join(STAGED_NAMES)


def replace_staging_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace January 2024 of the staging table with a freshly staged batch."""
    layers = _layers_with_stored_staging(spark, folder)
    writes.replace_window(_batch(spark, layers), layers.staging, "pickup_datetime", BATCH_START, BATCH_END)
    return layers.staging.read(spark)


REPLACE_STAGING_WINDOW_SQL = f"""
SELECT {_STAGED_COLS} FROM staged_trips
WHERE pickup_datetime IS NULL OR NOT (pickup_datetime >= TIMESTAMP '{BATCH_START}' AND pickup_datetime < TIMESTAMP '{BATCH_END}')
UNION ALL SELECT * FROM {BATCH_SQL}
"""


def truncate_insert_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace every staging row with the batch, keeping the table's definition."""
    layers = _layers_with_stored_staging(spark, folder)
    writes.truncate_insert(_batch(spark, layers), layers.staging)
    return layers.staging.read(spark)


TRUNCATE_INSERT_STAGING_SQL = f"SELECT * FROM {BATCH_SQL}"


def delete_insert_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete staging rows whose pickup time occurs in the batch, then insert the batch."""
    layers = _layers_with_stored_staging(spark, folder)
    writes.delete_insert(_batch(spark, layers), layers.staging, "pickup_datetime")
    return layers.staging.read(spark)


DELETE_INSERT_STAGING_SQL = f"""
SELECT {_STAGED_COLS} FROM staged_trips t
WHERE NOT EXISTS (SELECT 1 FROM {BATCH_SQL} b WHERE b.pickup_datetime IS NOT DISTINCT FROM t.pickup_datetime)
UNION ALL SELECT * FROM {BATCH_SQL}
"""


def merge_staging_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the batch into the staging table by trip key."""
    layers = _layers_with_stored_staging(spark, folder)
    writes.merge(_batch(spark, layers), layers.staging, TRIP_KEY)
    return layers.staging.read(spark)


MERGE_STAGING_BY_KEY_SQL = f"""
SELECT {_STAGED_COLS} FROM staged_trips t
WHERE NOT EXISTS (SELECT 1 FROM {BATCH_SQL} b WHERE {_KEY_MATCH})
UNION ALL SELECT * FROM {BATCH_SQL}
"""


def full_refresh_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the staging table from scratch for the whole span."""
    layers = _layers_with_stored_staging(spark, folder)
    writes.full_refresh(_batch(spark, layers, SPAN_START, SPAN_END), layers.staging)
    return layers.staging.read(spark)


FULL_REFRESH_STAGING_SQL = staged_sql(SPAN_START, SPAN_END)


def _layers_with_report(spark: SparkSession, folder: str) -> Layers:
    """Stored staging plus a report table built from all of it (no window)."""
    layers = _layers_with_stored_staging(spark, folder)
    writes.create_replace(trips_report(read_table(spark, folder, "staged_trips")), layers.report)
    return layers


TARGET_REPORT_SQL = f"({report_sql('staged_trips')})"
BATCH_REPORT_SQL = f"({report_sql(BATCH_SQL, BATCH_START, BATCH_END)})"


def replace_report_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the January 2024 days of the report with the batch's report."""
    layers = _layers_with_report(spark, folder)
    batch_report = trips_report(_batch(spark, layers), BATCH_START, BATCH_END)
    writes.replace_window(batch_report, layers.report, "pickup_date", BATCH_START, BATCH_END, granularity="date")
    return layers.report.read(spark)


REPLACE_REPORT_DAYS_SQL = f"""
SELECT * FROM {TARGET_REPORT_SQL}
WHERE pickup_date < DATE '{BATCH_START}' OR pickup_date >= DATE '{BATCH_END}'
UNION ALL SELECT * FROM {BATCH_REPORT_SQL}
"""


def delete_insert_report_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete report rows of every pickup date in the batch report, then insert it."""
    layers = _layers_with_report(spark, folder)
    writes.delete_insert(trips_report(_batch(spark, layers)), layers.report, "pickup_date")
    return layers.report.read(spark)


DELETE_INSERT_REPORT_DAYS_SQL = f"""
SELECT * FROM {TARGET_REPORT_SQL} t
WHERE NOT EXISTS (SELECT 1 FROM {BATCH_REPORT_SQL} b WHERE b.pickup_date IS NOT DISTINCT FROM t.pickup_date)
UNION ALL SELECT * FROM {BATCH_REPORT_SQL}
"""


def create_replace_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and rebuild the report table from the whole staging table.

    The table first holds an older report (of the freshly staged January batch), which
    the rebuild must leave no trace of.
    """
    layers = _layers_with_stored_staging(spark, folder)
    writes.create_replace(trips_report(_batch(spark, layers)), layers.report)
    writes.create_replace(trips_report(read_table(spark, folder, "staged_trips")), layers.report)
    return layers.report.read(spark)


CREATE_REPLACE_REPORT_SQL = report_sql("staged_trips")


# Report over every row of the staging table, as a view definition (the table path is
# filled in per run).
REPORT_VIEW_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, payment_type_name,
       CAST(COUNT(1) AS BIGINT) AS trip_count,
       CAST(SUM(passenger_count) AS BIGINT) AS total_passengers,
       SUM(trip_distance) AS total_distance,
       SUM(fare_amount) AS total_fare_amount,
       SUM(tip_amount) AS total_tip_amount,
       SUM(total_amount) AS total_amount,
       AVG(trip_distance) AS avg_trip_distance,
       AVG(fare_amount) AS avg_fare_amount
FROM parquet.`{path}`
GROUP BY 1, 2, 3
"""


def report_view_follows_appends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the report as a view over the staging table, append the batch, read the view."""
    layers = _layers_with_stored_staging(spark, folder)
    root = layers.staging.path.rsplit("/staging/", 1)[0]
    view_name = "trips_report_view_" + root.rsplit("-", 1)[-1]
    writes.create_view(
        spark, view_name, REPORT_VIEW_SQL.format(path=layers.staging.path), store_at=f"{root}/reports/views"
    )
    writes.append(_batch(spark, layers), layers.staging)
    return spark.table(view_name)


REPORT_VIEW_FOLLOWS_APPENDS_SQL = report_sql(f"(SELECT * FROM staged_trips UNION ALL SELECT * FROM {BATCH_SQL})")


def rerun_window_diff(target: DataFrame, batch: DataFrame, start, end) -> DataFrame:
    """What replacing ``[start, end)`` of ``target`` with ``batch`` would change, per trip key.

    ``added`` (key only in the batch), ``removed`` (only in the target) or ``changed``
    (some target copy differs from the batch row in a non-key column, NULL-safe).
    Keys identical on both sides are left out.  Three aggregates and joins on the key;
    nothing is collected.
    """
    t = target.where(in_window("pickup_datetime", start, end))
    b = batch.where(in_window("pickup_datetime", start, end))
    others = [c for c in STAGED_NAMES if c not in TRIP_KEY]
    tc = t.groupBy(*TRIP_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("target_rows"))
    bc = b.groupBy(*TRIP_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("batch_rows"))
    differs = None
    tb = t.alias("t").join(b.alias("b"), null_safe_match(t.alias("t"), b.alias("b"), TRIP_KEY))
    for c in others:
        d = ~F.col(f"t.{c}").eqNullSafe(F.col(f"b.{c}"))
        differs = d if differs is None else differs | d
    changed = (
        tb.where(differs)
        .select(*[F.col(f"t.{k}").alias(k) for k in TRIP_KEY])
        .groupBy(*TRIP_KEY)
        .agg(F.lit(True).alias("__changed"))
    )
    both = tc.join(bc, null_safe_match(tc, bc, TRIP_KEY), "full_outer").select(
        *[F.coalesce(tc[k], bc[k]).alias(k) for k in TRIP_KEY],
        F.coalesce(tc["target_rows"], F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce(bc["batch_rows"], F.lit(0)).cast("bigint").alias("batch_rows"),
    )
    flagged = both.join(changed, null_safe_match(both, changed, TRIP_KEY), "left").select(
        *[both[k] for k in TRIP_KEY], "target_rows", "batch_rows", "__changed"
    )
    change = (
        F.when(F.col("target_rows") == 0, "added")
        .when(F.col("batch_rows") == 0, "removed")
        .when(F.col("__changed"), "changed")
    )
    return (
        flagged.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(*TRIP_KEY, "change", "target_rows", "batch_rows")
    )


def rerun_window_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Preview of rerunning January 2024 against the stored staging table."""
    layers = replace(
        Layers.fresh(spark, ingestion_path=table_path(folder, "ingested_trips")),
        lookup=ParquetTable(table_path(folder, "payment_types")),
        staging=ParquetTable(table_path(folder, "staged_trips")),
    )
    # The batch feeds three aggregates and a join: write it once instead of restaging it.
    batch = materialize(_batch(spark, layers), "rerun_batch")
    return rerun_window_diff(layers.staging.read(spark), batch, BATCH_START, BATCH_END)


RERUN_WINDOW_DIFF_SQL = f"""
WITH t AS (SELECT * FROM staged_trips
           WHERE pickup_datetime >= TIMESTAMP '{BATCH_START}' AND pickup_datetime < TIMESTAMP '{BATCH_END}'),
b AS (SELECT * FROM {BATCH_SQL}),
tc AS (SELECT {', '.join(TRIP_KEY)}, COUNT(*) AS n FROM t GROUP BY ALL),
bc AS (SELECT {', '.join(TRIP_KEY)}, COUNT(*) AS n FROM b GROUP BY ALL),
ch AS (SELECT DISTINCT {', '.join('t.' + k for k in TRIP_KEY)} FROM t JOIN b ON {_KEY_MATCH}
       WHERE {' OR '.join(f't.{c} IS DISTINCT FROM b.{c}' for c in STAGED_NAMES if c not in TRIP_KEY)}),
j AS (
  SELECT {', '.join(f'COALESCE(tc.{k}, bc.{k}) AS {k}' for k in TRIP_KEY)},
         CAST(COALESCE(tc.n, 0) AS BIGINT) AS target_rows, CAST(COALESCE(bc.n, 0) AS BIGINT) AS batch_rows
  FROM tc FULL OUTER JOIN bc ON {' AND '.join(f'tc.{k} IS NOT DISTINCT FROM bc.{k}' for k in TRIP_KEY)})
SELECT {', '.join('j.' + k for k in TRIP_KEY)},
  CASE WHEN target_rows = 0 THEN 'added' WHEN batch_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
  target_rows, batch_rows
FROM j
WHERE target_rows = 0 OR batch_rows = 0
   OR EXISTS (SELECT 1 FROM ch WHERE {' AND '.join(f'ch.{k} IS NOT DISTINCT FROM j.{k}' for k in TRIP_KEY)})
"""
