"""Staging-side jobs over a folder of stored tables.

Each ``*_job(spark, folder)`` reads the tables it needs from ``folder`` (``<name>.parquet``)
and returns its result as a DataFrame.  Jobs that write a layer do so in fresh layer
tables under the session's work root and return the table as read back.  The SQL
constants state the same results in plain SQL over tables registered under their names;
tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.bounds import in_window
from tidewater.functions.values import nan_to_null
from tidewater.operators.dedup import keep_latest
from tidewater.session import materialize

from tidewater.operators.dedup import number_versions
from tidewater.operators.enrich import enrich
from tidewater.plans.layers import Layers, run_report, run_staging
from tidewater.plans.tripschema import RAW_NAMES, SPAN_END, SPAN_START, TRIP_KEY, UNKNOWN_PAYMENT
from tidewater.plans.trips import STAGE_TIEBREAK, stageable
from tidewater.sinks.table import ParquetTable
from tidewater.sources.tables import read_table, table_path

# Report window used when rolling up the stored staging table.
REPORT_START = "2023-01-01"
REPORT_END = "2024-04-01"

# Raw columns other than the trip key and the load time, in table order: the tie-break
# between loads of one trip that share an extracted_at.
RAW_TIEBREAK = tuple(c for c in RAW_NAMES if c not in TRIP_KEY and c != "extracted_at")


def _order_sql(cols) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


def stage_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the whole span of ``ingested_trips`` into a fresh staging table and check it."""
    layers = replace(
        Layers.fresh(spark, ingestion_path=table_path(folder, "ingested_trips")),
        lookup=ParquetTable(table_path(folder, "payment_types")),
    )
    run_staging(spark, layers, SPAN_START, SPAN_END)
    return layers.staging.read(spark)


def staged_sql(start: str, end: str, source: str = "ingested_trips") -> str:
    """Staging of ``source`` (a table name or parenthesised query) for ``[start, end)`` in SQL."""
    return f"""
WITH kept AS (
  SELECT *, row_number() OVER (
      PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
      ORDER BY extracted_at DESC NULLS LAST, {_order_sql(STAGE_TIEBREAK)}) AS rn
  FROM (SELECT * REPLACE (CAST(passenger_count AS BIGINT) AS passenger_count) FROM {source})
  WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'
    AND dropoff_datetime IS NOT NULL AND fare_amount >= 0 AND NOT isnan(fare_amount)
)
SELECT k.vendor_id, k.pickup_datetime, k.dropoff_datetime, k.passenger_count, k.trip_distance,
       k.pickup_location_id, k.dropoff_location_id, k.payment_type,
       COALESCE(p.payment_type_name, '{UNKNOWN_PAYMENT}') AS payment_type_name,
       k.fare_amount, k.extra, k.mta_tax, k.tip_amount, k.tolls_amount, k.total_amount, k.taxi_type,
       CAST(1 AS BIGINT) AS row_number
FROM kept k LEFT JOIN payment_types p ON k.payment_type = p.payment_type_id
WHERE k.rn = 1
"""


STAGED_TRIPS_SQL = staged_sql(SPAN_START, SPAN_END)


def daily_trip_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Roll the stored staging table up into a fresh report table for the report window."""
    layers = replace(Layers.fresh(spark), staging=ParquetTable(table_path(folder, "staged_trips")))
    run_report(spark, layers, REPORT_START, REPORT_END)
    return layers.report.read(spark)


def report_sql(source: str, start: str | None = None, end: str | None = None) -> str:
    """The daily report over ``source`` (a table name or a parenthesised query)."""
    where = (
        f"WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'"
        if start
        else ""
    )
    return f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, payment_type_name,
       CAST(COUNT(*) AS BIGINT) AS trip_count,
       CAST(SUM(passenger_count) AS BIGINT) AS total_passengers,
       SUM(trip_distance) AS total_distance,
       SUM(fare_amount) AS total_fare_amount,
       SUM(tip_amount) AS total_tip_amount,
       SUM(total_amount) AS total_amount,
       AVG(trip_distance) AS avg_trip_distance,
       AVG(fare_amount) AS avg_fare_amount
FROM {source} {where}
GROUP BY 1, 2, 3
"""


DAILY_TRIP_REPORT_SQL = report_sql("staged_trips", REPORT_START, REPORT_END)


def filter_stageable_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested rows that pass staging's row filters for the span, before deduplication."""
    return stageable(read_table(spark, folder, "ingested_trips"), SPAN_START, SPAN_END)


FILTER_STAGEABLE_TRIPS_SQL = f"""
SELECT * FROM ingested_trips
WHERE pickup_datetime >= TIMESTAMP '{SPAN_START}' AND pickup_datetime < TIMESTAMP '{SPAN_END}'
  AND dropoff_datetime IS NOT NULL AND fare_amount >= 0 AND NOT isnan(fare_amount)
"""


def dedup_latest_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest loaded version of every trip key across the whole ingestion table."""
    raw = read_table(spark, folder, "ingested_trips")
    return keep_latest(raw, TRIP_KEY, "extracted_at", RAW_TIEBREAK).select(*raw.columns)


DEDUP_LATEST_TRIPS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
      ORDER BY extracted_at DESC NULLS LAST, {_order_sql(RAW_TIEBREAK)}) AS rn
  FROM ingested_trips)
WHERE rn = 1
"""


def rank_trip_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every ingested row numbered within its trip key, newest load first."""
    raw = read_table(spark, folder, "ingested_trips")
    return number_versions(raw, TRIP_KEY, "extracted_at", RAW_TIEBREAK)


RANK_TRIP_VERSIONS_SQL = f"""
SELECT *, CAST(row_number() OVER (
    PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
    ORDER BY extracted_at DESC NULLS LAST, {_order_sql(RAW_TIEBREAK)}) AS BIGINT) AS row_number
FROM ingested_trips
"""


def enrich_payment_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every ingested row with its payment-type name ('unknown' for NULL or unlisted codes)."""
    return enrich(
        read_table(spark, folder, "ingested_trips"),
        read_table(spark, folder, "payment_types"),
        "payment_type",
        "payment_type_id",
        {"payment_type_name": "payment_type_name"},
        {"payment_type_name": UNKNOWN_PAYMENT},
    )


ENRICH_PAYMENT_NAMES_SQL = f"""
SELECT t.*, COALESCE(p.payment_type_name, '{UNKNOWN_PAYMENT}') AS payment_type_name
FROM ingested_trips t LEFT JOIN payment_types p ON t.payment_type = p.payment_type_id
"""


def staging_rejects(raw: DataFrame, start, end) -> DataFrame:
    """Every raw row that staging drops, with the first reason that applies.

    Reasons: ``no_pickup``, ``outside_window``, ``no_dropoff``, ``bad_fare`` (NULL,
    NaN or negative) and ``superseded`` (another row of the trip key was kept, extra
    exact copies of the kept row included).  Staged rows plus rejects equal the input.
    """
    pickup, dropoff, fare = F.col("pickup_datetime"), F.col("dropoff_datetime"), F.col("fare_amount")
    filter_reason = (
        F.when(pickup.isNull(), "no_pickup")
        .when(~in_window(pickup, start, end), "outside_window")
        .when(dropoff.isNull(), "no_dropoff")
        .when(fare.isNull() | F.isnan(fare) | (fare < 0), "bad_fare")
    )
    tagged = raw.withColumn("reject_reason", filter_reason)
    filtered_out = tagged.where(F.col("reject_reason").isNotNull())
    # Same winner as staging: newest load, then staging's output columns, then the rest.
    staged = {"passenger_count": "__passengers"}  # staging compares whole numbers, NaN as NULL
    tiebreak = [staged.get(c, c) for c in STAGE_TIEBREAK] + [c for c in RAW_TIEBREAK if c not in STAGE_TIEBREAK]
    passed = tagged.where(F.col("reject_reason").isNull())
    passed = passed.withColumn("__passengers", nan_to_null("passenger_count").cast("bigint"))
    ranked = number_versions(passed, TRIP_KEY, "extracted_at", tiebreak, out="__rank")
    superseded = ranked.where(F.col("__rank") > 1).drop("__rank", "__passengers").withColumn(
        "reject_reason", F.lit("superseded")
    )
    return filtered_out.unionByName(superseded)


def staging_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of ingested rows that staging the span does not keep."""
    rejects = staging_rejects(read_table(spark, folder, "ingested_trips"), SPAN_START, SPAN_END)
    return materialize(rejects, "staging_rejects")


_REJECT_TIEBREAK = list(STAGE_TIEBREAK) + [c for c in RAW_TIEBREAK if c not in STAGE_TIEBREAK]

STAGING_REJECTS_SQL = f"""
WITH tagged AS (
  SELECT *, CASE
      WHEN pickup_datetime IS NULL THEN 'no_pickup'
      WHEN NOT (pickup_datetime >= TIMESTAMP '{SPAN_START}' AND pickup_datetime < TIMESTAMP '{SPAN_END}') THEN 'outside_window'
      WHEN dropoff_datetime IS NULL THEN 'no_dropoff'
      WHEN fare_amount IS NULL OR isnan(fare_amount) OR fare_amount < 0 THEN 'bad_fare'
    END AS reject_reason
  FROM ingested_trips
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
      ORDER BY extracted_at DESC NULLS LAST, {_order_sql(_REJECT_TIEBREAK)}) AS rn
  FROM tagged WHERE reject_reason IS NULL
)
SELECT * FROM tagged WHERE reject_reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (rn, reject_reason), 'superseded' AS reject_reason FROM ranked WHERE rn > 1
"""
