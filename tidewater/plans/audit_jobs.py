"""Audits of the layers: declared checks, profiles, key audits and load diagnostics.

Each ``*_job(spark, folder)`` reads stored tables from ``folder`` and returns a small
result.  All of them are aggregates with a map-side partial phase; none collects rows
to the driver.  SQL constants restate the exact results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.bounds import in_window, month_start
from tidewater.functions.keys import key_struct, null_safe_match
from tidewater.operators.checks import (
    Check,
    accepted_values,
    column_violations,
    key_surplus,
    non_negative,
    not_null,
    positive,
    run_checks,
    unique,
)
from tidewater.operators.dedup import keep_latest, version_sort_key
from tidewater.operators.enrich import bounded_broadcast
from tidewater.operators.rollup import row_counts, top_k
from tidewater.plans.layers import LOOKUP_CHECKS, REPORT_CHECKS, STAGING_CHECKS, Layers
from tidewater.plans.staging_jobs import RAW_TIEBREAK, _order_sql, report_sql
from tidewater.plans.tripschema import (
    REPORT_KEY,
    SPAN_END,
    SPAN_START,
    STORE_FLAGS,
    TAXI_TYPES,
    TRIP_KEY,
    UNKNOWN_PAYMENT,
)
from tidewater.plans.trips import STAGE_TIEBREAK, stage_trips, trips_report
from tidewater.sinks.table import ParquetTable
from tidewater.sinks.writes import create_replace
from tidewater.sources.tables import read_table

KEY_SQL = ", ".join(TRIP_KEY)
STORED_TABLES = (
    "ingested_trips",
    "yellow_tripdata",
    "green_tripdata",
    "staged_trips",
    "payment_types",
    "run_requests",
)


def _with_listed(df: DataFrame, lookup: DataFrame, code: str = "payment_type") -> DataFrame:
    """Add ``__listed``: whether ``code`` is a lookup id (NULL code -> false).

    The distinct lookup ids are broadcast once their count is proven small.
    """
    ids = bounded_broadcast(lookup.select(F.col("payment_type_id").alias("__id")).distinct())
    ids = ids.withColumn("__listed", F.lit(True))
    joined = df.join(ids, df[code] == ids["__id"], "left")
    return joined.drop("__id").withColumn("__listed", F.coalesce("__listed", F.lit(False)))


# ---------------------------------------------------------------------------- checks


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of the ingestion table (NaN is a value)."""
    raw = read_table(spark, folder, "ingested_trips")
    return column_violations(raw, [not_null(c) for c in raw.columns], "nulls")


def check_not_null_sql(columns) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS nulls FROM ingested_trips"
        for c in columns
    ]
    return f"SELECT column_name, nulls, nulls = 0 AS passed FROM ({' UNION ALL '.join(parts)})"


# The ingestion table's columns as stored, for the SQL restatement of the not_null check.
INGESTED_COLUMNS = (
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "rate_code_id", "store_and_fwd_flag", "pickup_location_id", "dropoff_location_id",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    "ehail_fee", "trip_type", "taxi_type", "extracted_at",
)
CHECK_NOT_NULL_SQL = check_not_null_sql(INGESTED_COLUMNS)


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows of the columns that must be unique (NULLs ignored)."""
    lookup = run_checks(
        read_table(spark, folder, "payment_types"),
        "payment_types",
        [unique("payment_type_id"), unique("payment_type_name")],
    )
    runs = run_checks(read_table(spark, folder, "run_requests"), "run_requests", [unique("run_id")])
    return lookup.unionByName(runs).select(
        "table_name", "column_name", F.col("violations").alias("surplus"), "passed"
    )


CHECK_UNIQUE_SQL = """
SELECT table_name, column_name, surplus, surplus = 0 AS passed FROM (
  SELECT 'payment_types' AS table_name, 'payment_type_id' AS column_name,
         CAST(COUNT(payment_type_id) - COUNT(DISTINCT payment_type_id) AS BIGINT) AS surplus FROM payment_types
  UNION ALL
  SELECT 'payment_types', 'payment_type_name',
         CAST(COUNT(payment_type_name) - COUNT(DISTINCT payment_type_name) AS BIGINT) FROM payment_types
  UNION ALL
  SELECT 'run_requests', 'run_id', CAST(COUNT(run_id) - COUNT(DISTINCT run_id) AS BIGINT) FROM run_requests)
"""

NON_NEGATIVE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
POSITIVE_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "total_amount")


def check_non_negative_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values below zero per numeric staging column (NULL and NaN pass)."""
    staged = read_table(spark, folder, "staged_trips")
    return column_violations(staged, [non_negative(c) for c in NON_NEGATIVE_COLUMNS])


def _count_sql(table: str, columns, cond: str) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {cond.format(c=c)}) AS BIGINT) AS violations FROM {table}"
        for c in columns
    ]
    return f"SELECT column_name, violations, violations = 0 AS passed FROM ({' UNION ALL '.join(parts)})"


CHECK_NON_NEGATIVE_SQL = _count_sql("staged_trips", NON_NEGATIVE_COLUMNS, "{c} < 0 AND NOT isnan({c})")


def check_positive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values at or below zero per ingested trip measure (NULL and NaN pass)."""
    raw = read_table(spark, folder, "ingested_trips")
    return column_violations(raw, [positive(c) for c in POSITIVE_COLUMNS])


CHECK_POSITIVE_SQL = _count_sql("ingested_trips", POSITIVE_COLUMNS, "{c} <= 0 AND NOT isnan({c})")


def check_accepted_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested values outside their accepted sets; NULL is not a violation."""
    raw = _with_listed(
        read_table(spark, folder, "ingested_trips"), read_table(spark, folder, "payment_types")
    )
    checks = [
        accepted_values("taxi_type", TAXI_TYPES),
        accepted_values("store_and_fwd_flag", STORE_FLAGS),
        Check("custom", "payment_type", predicate="payment_type IS NOT NULL AND NOT __listed"),
    ]
    return column_violations(raw, checks)


CHECK_ACCEPTED_VALUES_SQL = """
SELECT column_name, violations, violations = 0 AS passed FROM (
  SELECT 'taxi_type' AS column_name,
         CAST(COUNT(*) FILTER (WHERE taxi_type NOT IN ('yellow', 'green')) AS BIGINT) AS violations FROM ingested_trips
  UNION ALL
  SELECT 'store_and_fwd_flag', CAST(COUNT(*) FILTER (WHERE store_and_fwd_flag NOT IN ('N', 'Y')) AS BIGINT) FROM ingested_trips
  UNION ALL
  SELECT 'payment_type', CAST(COUNT(*) FILTER (
      WHERE payment_type IS NOT NULL AND payment_type NOT IN (SELECT payment_type_id FROM payment_types WHERE payment_type_id IS NOT NULL)) AS BIGINT)
  FROM ingested_trips)
"""


def check_no_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table's custom check: rows whose row_number is not 1 must number 0."""
    staged = read_table(spark, folder, "staged_trips")
    observed = F.count_if(F.col("row_number") != 1).cast("bigint")
    return staged.agg(observed.alias("observed")).select(
        F.lit("no_duplicates").alias("check_name"),
        "observed",
        F.lit(0).cast("bigint").alias("expected"),
        (F.col("observed") == 0).alias("passed"),
    )


CHECK_NO_DUPLICATES_SQL = """
SELECT 'no_duplicates' AS check_name, observed, CAST(0 AS BIGINT) AS expected, observed = 0 AS passed
FROM (SELECT CAST(COUNT(*) FILTER (WHERE row_number <> 1) AS BIGINT) AS observed FROM staged_trips)
"""


def primary_key_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys held by two or more staging rows, with their number of copies."""
    return key_surplus(read_table(spark, folder, "staged_trips"), TRIP_KEY)


PRIMARY_KEY_AUDIT_SQL = f"""
SELECT {KEY_SQL}, CAST(COUNT(*) AS BIGINT) AS copies FROM staged_trips
GROUP BY {KEY_SQL} HAVING COUNT(*) > 1
"""


def quality_check_suite_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 declared checks on the lookup, the staging table and its full report."""
    staged = read_table(spark, folder, "staged_trips")
    return (
        run_checks(read_table(spark, folder, "payment_types"), "payment_types", LOOKUP_CHECKS)
        .unionByName(run_checks(staged, "staged_trips", STAGING_CHECKS))
        .unionByName(run_checks(trips_report(staged), "trips_report", REPORT_CHECKS))
    )


def _suite_sql() -> str:
    def one(table, source, check, col, expr):
        return (
            f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{col}' AS column_name, "
            f"CAST({expr} AS BIGINT) AS violations FROM {source}"
        )

    rep = f"({report_sql('staged_trips')})"
    parts = [
        one("payment_types", "payment_types", "not_null", "payment_type_id", "COUNT(*) - COUNT(payment_type_id)"),
        one("payment_types", "payment_types", "not_null", "payment_type_name", "COUNT(*) - COUNT(payment_type_name)"),
        one("payment_types", "payment_types", "unique", "payment_type_id",
            "COUNT(payment_type_id) - COUNT(DISTINCT payment_type_id)"),
    ]
    for c in ("pickup_datetime", "dropoff_datetime", "taxi_type"):
        parts.append(one("staged_trips", "staged_trips", "not_null", c, f"COUNT(*) - COUNT({c})"))
    for c in ("fare_amount", "trip_distance"):
        parts.append(one("staged_trips", "staged_trips", "non_negative", c, f"COUNT(*) FILTER (WHERE {c} < 0)"))
    parts.append(one("staged_trips", "staged_trips", "custom", "no_duplicates",
                     "COUNT(*) FILTER (WHERE row_number <> 1)"))
    for c in ("pickup_date", "taxi_type", "payment_type_name"):
        parts.append(one("trips_report", rep, "not_null", c, f"COUNT(*) - COUNT({c})"))
    for c in ("trip_count", "total_passengers", "total_distance", "avg_trip_distance", "avg_fare_amount"):
        parts.append(one("trips_report", rep, "non_negative", c, f"COUNT(*) FILTER (WHERE {c} < 0)"))
    return f"SELECT *, violations = 0 AS passed FROM ({' UNION ALL '.join(parts)})"


QUALITY_CHECK_SUITE_SQL = _suite_sql()


# ---------------------------------------------------------------------------- catalog


def describe_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of the stored tables, in stored order, names as stored."""
    rows = []
    for name in STORED_TABLES:
        for pos, field in enumerate(read_table(spark, folder, name).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def data_dictionary(spark: SparkSession, tables: dict[str, tuple[ParquetTable, tuple[str, ...]]]) -> DataFrame:
    """Every column of stored tables with its type, description and whether it is part of the key.

    ``tables`` maps a name to the table and its key.  All is read from the files' footers.
    """
    rows = []
    for name, (table, key) in tables.items():
        fields = [f for f in spark.read.parquet(table.path).schema.fields if f.name not in table.folders]
        for pos, f in enumerate(fields, start=1):
            rows.append((name, pos, f.name, f.dataType.simpleString(), f.metadata.get("comment"), f.name in key))
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, description string, primary_key boolean",
    )


def document_layer_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the tables of all layers with their column descriptions; return the data dictionary."""
    layers = Layers.fresh(spark)
    create_replace(read_table(spark, folder, "payment_types"), layers.lookup)
    create_replace(read_table(spark, folder, "ingested_trips"), layers.ingestion)
    create_replace(read_table(spark, folder, "staged_trips"), layers.staging)
    create_replace(trips_report(layers.staging.read(spark)), layers.report)
    return data_dictionary(
        spark,
        {
            "payment_types": (layers.lookup, ("payment_type_id",)),
            "ingested_trips": (layers.ingestion, ()),
            "staged_trips": (layers.staging, TRIP_KEY),
            "trips_report": (layers.report, REPORT_KEY),
        },
    )


def table_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every stored table, repeats included."""
    return row_counts({name: read_table(spark, folder, name) for name in STORED_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}" for t in STORED_TABLES
)


# ---------------------------------------------------------------------------- profiles


def ingested_trip_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the ingestion table."""
    raw = _with_listed(read_table(spark, folder, "ingested_trips"), read_table(spark, folder, "payment_types"))
    fare = F.col("fare_amount")
    return raw.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("pickup_datetime").isNull()).cast("bigint").alias("null_pickup"),
        F.count_if(F.col("dropoff_datetime").isNull()).cast("bigint").alias("null_dropoff"),
        F.count_if(fare < 0).cast("bigint").alias("negative_fare"),
        F.count_if(fare.isNull() | F.isnan(fare)).cast("bigint").alias("null_fare"),
        F.count_if(~F.col("__listed")).cast("bigint").alias("unlabelled_payment"),
        F.count_distinct(key_struct(TRIP_KEY)).cast("bigint").alias("trip_keys"),
        F.count_distinct(F.struct("taxi_type", "extracted_at")).cast("bigint").alias("loads"),
    )


INGESTED_TRIP_PROFILE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS null_pickup,
  CAST(COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) AS BIGINT) AS null_dropoff,
  CAST(COUNT(*) FILTER (WHERE fare_amount < 0) AS BIGINT) AS negative_fare,
  CAST(COUNT(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS BIGINT) AS null_fare,
  CAST(COUNT(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN
      (SELECT payment_type_id FROM payment_types WHERE payment_type_id IS NOT NULL)) AS BIGINT) AS unlabelled_payment,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT {KEY_SQL} FROM ingested_trips)) AS trip_keys,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT taxi_type, extracted_at FROM ingested_trips)) AS loads
FROM ingested_trips
"""


def unknown_payment_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips labelled 'unknown', split by where the label came from."""
    staged = read_table(spark, folder, "staged_trips").where(F.col("payment_type_name") == UNKNOWN_PAYMENT)
    tagged = _with_listed(staged, read_table(spark, folder, "payment_types"))
    origin = (
        F.when(F.col("payment_type").isNull(), "missing")
        .when(F.col("__listed"), "listed")
        .otherwise("unlisted")
    )
    return tagged.groupBy("taxi_type", origin.alias("origin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips")
    )


UNKNOWN_PAYMENT_BREAKDOWN_SQL = f"""
SELECT taxi_type, CASE WHEN payment_type IS NULL THEN 'missing'
    WHEN payment_type IN (SELECT payment_type_id FROM payment_types) THEN 'listed' ELSE 'unlisted' END AS origin,
  CAST(COUNT(*) AS BIGINT) AS trips
FROM staged_trips WHERE payment_type_name = '{UNKNOWN_PAYMENT}'
GROUP BY 1, 2
"""


def top_payment_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten payment names with the most trips in the full daily report."""
    report = trips_report(read_table(spark, folder, "staged_trips"))
    return top_k(report, "payment_type_name", "trip_count", k=10)


TOP_PAYMENT_TYPES_SQL = f"""
SELECT payment_type_name, trip_count,
       CAST(row_number() OVER (ORDER BY trip_count DESC, payment_type_name ASC NULLS LAST) AS INT) AS rank
FROM (SELECT payment_type_name, CAST(SUM(trip_count) AS BIGINT) AS trip_count
      FROM ({report_sql('staged_trips')}) GROUP BY 1)
ORDER BY trip_count DESC, payment_type_name ASC NULLS LAST
LIMIT 10
"""


# ---------------------------------------------------------------------------- load diagnostics


def late_rows_by_month(raw: DataFrame) -> DataFrame:
    """Per taxi type and pickup month: rows and trips that arrived after the month's first load.

    Computed from two partial aggregates instead of a window over each month (a month
    can hold a large share of all rows): rows per load, and first arrival per trip key.
    """
    rows = raw.where(F.col("pickup_datetime").isNotNull()).withColumn(
        "pickup_month", month_start("pickup_datetime")
    )
    grp = ["taxi_type", "pickup_month"]
    per_load = rows.groupBy(*grp, "extracted_at").agg(F.count(F.lit(1)).alias("n"))
    per_key = rows.groupBy(*grp, *TRIP_KEY).agg(F.min("extracted_at").alias("first_seen"))
    bounds = per_load.groupBy(*grp).agg(
        F.min("extracted_at").alias("first_load"),
        F.max("extracted_at").alias("last_load"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    late = (
        per_load.join(bounds.select(*grp, "first_load"), grp)
        .groupBy(*grp)
        .agg(F.sum(F.when(F.col("extracted_at") > F.col("first_load"), F.col("n")).otherwise(0)).cast("bigint").alias("late_rows"))
    )
    new = (
        per_key.join(bounds.select(*grp, "first_load"), grp)
        .groupBy(*grp)
        .agg(F.count_if(F.col("first_seen") > F.col("first_load")).cast("bigint").alias("new_trips"))
    )
    return (
        bounds.join(late, grp)
        .join(new, grp)
        .select(*grp, "rows", "late_rows", "new_trips", "first_load", "last_load")
    )


def late_rows_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_rows_by_month(read_table(spark, folder, "ingested_trips"))


LATE_ROWS_BY_MONTH_SQL = f"""
WITH r AS (SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month
           FROM ingested_trips WHERE pickup_datetime IS NOT NULL),
g AS (SELECT taxi_type, pickup_month, MIN(extracted_at) AS first_load, MAX(extracted_at) AS last_load,
             CAST(COUNT(*) AS BIGINT) AS rows FROM r GROUP BY 1, 2),
k AS (SELECT taxi_type, pickup_month, {KEY_SQL}, MIN(extracted_at) AS first_seen FROM r GROUP BY ALL)
SELECT g.taxi_type, g.pickup_month, g.rows,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM r WHERE r.taxi_type = g.taxi_type AND r.pickup_month = g.pickup_month
      AND r.extracted_at > g.first_load) AS late_rows,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM k WHERE k.taxi_type = g.taxi_type AND k.pickup_month = g.pickup_month
      AND k.first_seen > g.first_load) AS new_trips,
  g.first_load, g.last_load
FROM g
"""


def cross_type_key_collisions(raw: DataFrame) -> DataFrame:
    """Trip keys loaded under both taxi types, with row counts and the type staging keeps."""
    counts = raw.groupBy(*TRIP_KEY).agg(
        F.count_if(F.col("taxi_type") == "yellow").cast("bigint").alias("yellow_rows"),
        F.count_if(F.col("taxi_type") == "green").cast("bigint").alias("green_rows"),
    )
    both = counts.where((F.col("yellow_rows") > 0) & (F.col("green_rows") > 0))
    # Only rows of colliding keys are ranked; the key set is joined, not broadcast blindly.
    candidates = raw.join(both.select(*TRIP_KEY), null_safe_match(raw, both, TRIP_KEY), "left_semi")
    winners = keep_latest(candidates, TRIP_KEY, "extracted_at", RAW_TIEBREAK).select(
        *TRIP_KEY, F.col("taxi_type").alias("kept_taxi_type")
    )
    return both.join(winners, null_safe_match(both, winners, TRIP_KEY)).select(
        *[both[k] for k in TRIP_KEY], "yellow_rows", "green_rows", "kept_taxi_type"
    )


def cross_type_key_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return cross_type_key_collisions(read_table(spark, folder, "ingested_trips"))


CROSS_TYPE_KEY_COLLISIONS_SQL = f"""
WITH c AS (
  SELECT {KEY_SQL},
    CAST(COUNT(*) FILTER (WHERE taxi_type = 'yellow') AS BIGINT) AS yellow_rows,
    CAST(COUNT(*) FILTER (WHERE taxi_type = 'green') AS BIGINT) AS green_rows
  FROM ingested_trips GROUP BY ALL
), w AS (
  SELECT {KEY_SQL}, taxi_type AS kept_taxi_type FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY_SQL}
        ORDER BY extracted_at DESC NULLS LAST, {_order_sql(RAW_TIEBREAK)}) AS rn FROM ingested_trips)
  WHERE rn = 1)
SELECT c.pickup_datetime, c.dropoff_datetime, c.pickup_location_id, c.dropoff_location_id, c.fare_amount,
       c.yellow_rows, c.green_rows, w.kept_taxi_type
FROM c JOIN w ON {' AND '.join(f'c.{k} IS NOT DISTINCT FROM w.{k}' for k in TRIP_KEY)}
WHERE c.yellow_rows > 0 AND c.green_rows > 0
"""


def reload_corrections(raw: DataFrame) -> DataFrame:
    """Trips whose newest load differs from their first in tip, total or passengers.

    First and last versions are picked in one aggregate with ``min_by`` over a struct
    that sorts like the version order, so each key is reduced map-side.
    """
    payload = F.struct("extracted_at", "tip_amount", "total_amount", "passenger_count")
    agg = raw.groupBy(*TRIP_KEY).agg(
        F.min_by(payload, version_sort_key("extracted_at", RAW_TIEBREAK, newest_first=False)).alias("f"),
        F.min_by(payload, version_sort_key("extracted_at", RAW_TIEBREAK, newest_first=True)).alias("l"),
    )
    differs = (
        ~F.col("f.tip_amount").eqNullSafe(F.col("l.tip_amount"))
        | ~F.col("f.total_amount").eqNullSafe(F.col("l.total_amount"))
        | ~F.col("f.passenger_count").eqNullSafe(F.col("l.passenger_count"))
    )
    return agg.where(differs).select(
        *TRIP_KEY,
        F.col("f.extracted_at").alias("first_load"),
        F.col("l.extracted_at").alias("last_load"),
        F.col("f.tip_amount").alias("first_tip"),
        F.col("l.tip_amount").alias("last_tip"),
        F.col("f.total_amount").alias("first_total"),
        F.col("l.total_amount").alias("last_total"),
        F.col("f.passenger_count").alias("first_passengers"),
        F.col("l.passenger_count").alias("last_passengers"),
    )


def reload_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    return reload_corrections(read_table(spark, folder, "ingested_trips"))


RELOAD_CORRECTIONS_SQL = f"""
WITH v AS (
  SELECT *,
    row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY extracted_at ASC NULLS LAST, {_order_sql(RAW_TIEBREAK)}) AS rf,
    row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY extracted_at DESC NULLS LAST, {_order_sql(RAW_TIEBREAK)}) AS rl
  FROM ingested_trips)
SELECT f.pickup_datetime, f.dropoff_datetime, f.pickup_location_id, f.dropoff_location_id, f.fare_amount,
  f.extracted_at AS first_load, l.extracted_at AS last_load, f.tip_amount AS first_tip, l.tip_amount AS last_tip,
  f.total_amount AS first_total, l.total_amount AS last_total,
  f.passenger_count AS first_passengers, l.passenger_count AS last_passengers
FROM (SELECT * FROM v WHERE rf = 1) f JOIN (SELECT * FROM v WHERE rl = 1) l
  ON {' AND '.join(f'f.{k} IS NOT DISTINCT FROM l.{k}' for k in TRIP_KEY)}
WHERE f.tip_amount IS DISTINCT FROM l.tip_amount OR f.total_amount IS DISTINCT FROM l.total_amount
   OR f.passenger_count IS DISTINCT FROM l.passenger_count
"""


# ---------------------------------------------------------------------------- sketches


def _key_hash():
    # NULL flags next to each part keep (a, NULL) and (NULL, a) apart: the hash skips NULLs.
    parts = []
    for k in TRIP_KEY:
        parts += [F.col(k), F.col(k).isNull()]
    return F.xxhash64(*parts)


def approx_distinct_trips_daily(raw: DataFrame, start=SPAN_START, end=SPAN_END, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct trip keys per pickup day and taxi type.

    Sketches merge map-side, so no exact distinct (and no shuffle of every key) is needed.
    ``rsd=0.01`` keeps estimates well inside 5% of the exact count.
    """
    rows = raw.where(in_window("pickup_datetime", start, end))
    return rows.groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date"), "taxi_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(_key_hash(), rsd).cast("bigint").alias("approx_trips"),
    )


def approx_distinct_trips_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_trips_daily(read_table(spark, folder, "ingested_trips"))


def approx_fare_quantiles_daily(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Trips and approximate median / 90th-percentile fare per pickup day and taxi type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; with the default
    accuracy the returned value's rank is within 0.01% of the group size of the exact one.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (
        staged.groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date"), "taxi_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), q.alias("q"))
        .select("pickup_date", "taxi_type", "trips", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90"))
    )


def approx_fare_quantiles_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_fare_quantiles_daily(read_table(spark, folder, "staged_trips"))


# ---------------------------------------------------------------------------- zones


def zone_daily_activity(staged: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup day and pickup zone.

    A few zones (airports) hold a large share of trips; the partial aggregate folds
    them map-side, so each zone-day reaches the shuffle as one row per map task.
    """
    return staged.groupBy(
        F.col("pickup_datetime").cast("date").alias("pickup_date"), "pickup_location_id"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def zone_daily_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return zone_daily_activity(read_table(spark, folder, "staged_trips"))


ZONE_DAILY_ACTIVITY_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pickup_location_id, CAST(COUNT(*) AS BIGINT) AS trips,
       SUM(total_amount) AS revenue, AVG(trip_distance) AS avg_distance
FROM staged_trips GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------- freshness


def report_freshness(staged_with_loads: DataFrame) -> DataFrame:
    """Per pickup day and taxi type: trips, the loads their kept versions came from, and the
    latest of those load times, to show which days a rerun of late loads would change."""
    return staged_with_loads.groupBy(
        F.col("pickup_datetime").cast("date").alias("pickup_date"), "taxi_type"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.count_distinct("extracted_at").cast("bigint").alias("loads"),
        F.min("extracted_at").alias("first_load"),
        F.max("extracted_at").alias("latest_load"),
    )


def report_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness of the span's report days, from staging the ingestion table with load times."""
    staged = stage_trips(
        read_table(spark, folder, "ingested_trips"), read_table(spark, folder, "payment_types"),
        SPAN_START, SPAN_END, with_load_time=True,
    )
    return report_freshness(staged)


REPORT_FRESHNESS_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY {KEY_SQL}
      ORDER BY extracted_at DESC NULLS LAST, {_order_sql(STAGE_TIEBREAK)}) AS rn
  FROM (SELECT * REPLACE (CAST(passenger_count AS BIGINT) AS passenger_count) FROM ingested_trips)
  WHERE pickup_datetime >= TIMESTAMP '{SPAN_START}' AND pickup_datetime < TIMESTAMP '{SPAN_END}'
    AND dropoff_datetime IS NOT NULL AND fare_amount >= 0 AND NOT isnan(fare_amount))
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(COUNT(DISTINCT extracted_at) AS BIGINT) AS loads, MIN(extracted_at) AS first_load,
       MAX(extracted_at) AS latest_load
FROM v WHERE rn = 1 GROUP BY 1, 2
"""
