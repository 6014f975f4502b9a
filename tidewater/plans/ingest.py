"""Ingestion layer: load trip feeds with drifting schemas, stamp provenance, append.

Every source keeps all its rows; nothing is filtered by date.  Each source row gets the
feed's taxi type and an ``extracted_at`` load time: the run time plus the source's
position in seconds, so later files of a run win a keep-latest dedup and reruns are
repeatable.  Sources are read in a case-sensitive child session, so a file holding both
``airport_fee`` and ``Airport_fee`` can be read and merged.  Every file's rows lie in folders of
their own load, so a load can be put again, or taken out, without touching others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.bounds import as_naive, parse_bound
from tidewater.functions.values import nan_to_null
from tidewater.operators.normalize import normalised_columns
from tidewater.plans.layers import LOAD, Layers, load_seed
from tidewater.plans.tripschema import DECLARED_RAW, LOOKUP_COLUMNS, RAW_COLUMNS, RAW_NAMES, SOURCE_RENAMES, ddl
from tidewater.session import new_location, work_root
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable
from tidewater.sources.files import SOURCE, SourceFile, load_sources, month_manifest
from tidewater.sources.tables import read_seed, read_table, table_path

RAW_LAYOUT = tuple((n, t) for n, t, _ in RAW_COLUMNS)

# Logical run time of the registered ingestion jobs (a scheduler's run date).
INGEST_RUN_TIME = "2025-06-01 00:00:00"


def load_time(run_time, position: int) -> dt.datetime:
    """``extracted_at`` of the source at ``position`` in a run started at ``run_time``."""
    return as_naive(run_time) + dt.timedelta(seconds=position)


def normalise_source(df: DataFrame, run_time, loads: Mapping[int, str]) -> DataFrame:
    """Case twins, exact renames, lower-case names, NaN to NULL, then provenance.

    The whole normalisation is planned from the source schema and applied as a single
    projection, so it fuses into the scan and costs one analysis pass per scan.
    """
    started = F.lit(as_naive(run_time).isoformat(sep=" ")).cast("timestamp_ntz")
    names = F.create_map(*[F.lit(x) for item in loads.items() for x in item])
    provenance = {
        "taxi_type": F.col(f"{SOURCE}.taxi_type"),
        "extracted_at": F.coalesce(
            F.col(f"{SOURCE}.loaded_at").cast("timestamp_ntz"), F.timestamp_add("SECOND", F.col(f"{SOURCE}.position"), started)
        ),
        LOAD: names[F.col(f"{SOURCE}.number")],
    }
    columns = StructType([f for f in df.schema.fields if f.name != SOURCE])
    return df.select(*normalised_columns(columns, RAW_LAYOUT, SOURCE_RENAMES, provenance))


def _case_sensitive(spark: SparkSession) -> SparkSession:
    child = spark.newSession()
    child.conf.set("spark.sql.caseSensitive", "true")
    work_root(spark)  # the child shares the SparkContext and with it the work root
    return child


def ingest_files(
    spark: SparkSession, sources: Sequence[SourceFile], run_time, target: ParquetTable, loads: Sequence[str] | None = None
) -> DataFrame:
    """Add every readable source to the ingestion table; return the per-file load report.

    Unreadable sources are skipped and reported; :class:`NothingLoaded` is raised when
    none loads.  Every call adds its sources anew, unless ``loads`` names them: a load whose name
    the table already has is replaced.  Named loads are deliveries, which mostly hold the trips of one
    month; their rows are not shuffled.
    """
    run = uuid.uuid4().hex[:12]
    names = dict(enumerate(loads or [f"{run}-{i}" for i in range(len(sources))]))

    def put(rows: DataFrame) -> None:
        if target.load_col:
            writes.put_loads(target.conform(rows), target, by_load=loads is not None)
        else:
            writes.append(rows.drop(LOAD), target)

    return load_sources(
        _case_sensitive(spark), sources, lambda df: normalise_source(df, run_time, names), put, share_repeats=loads is None
    )


def feed_sources(folder: str) -> list[SourceFile]:
    """The two stored feeds as sources, yellow loaded before green."""
    return [
        SourceFile(table_path(folder, "yellow_tripdata"), "yellow", 0),
        SourceFile(table_path(folder, "green_tripdata"), "green", 1),
    ]


def ingestion_table(spark: SparkSession) -> ParquetTable:
    """A fresh ingestion table, partitioned by pickup month."""
    return Layers.at(new_location(spark, "layers")).ingestion


def ingest_trip_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds into a fresh ingestion table at the logical run time."""
    target = ingestion_table(spark)
    ingest_files(spark, feed_sources(folder), INGEST_RUN_TIME, target)
    return target.read(spark).select(*RAW_NAMES)


def _feed_sql(table: str, taxi_type: str, extracted_at: str, columns: Sequence[str]) -> str:
    """SQL for one normalised feed, given its stored column names."""
    renamed = {}
    for c in columns:
        renamed[SOURCE_RENAMES.get(c, c).lower()] = c
    parts = []
    for name, typ, _ in RAW_COLUMNS:
        if name == "taxi_type":
            parts.append(f"'{taxi_type}' AS taxi_type")
        elif name == "extracted_at":
            parts.append(f"TIMESTAMP '{extracted_at}' AS extracted_at")
        elif name in renamed:
            src = f'"{renamed[name]}"'
            expr = f"CASE WHEN isnan({src}) THEN NULL ELSE {src} END" if typ == "double" else src
            parts.append(f"{expr} AS {name}")
        else:
            parts.append(f"CAST(NULL AS {'TIMESTAMP' if typ == 'timestamp_ntz' else typ.upper()}) AS {name}")
    return f"SELECT {', '.join(parts)} FROM {table}"


YELLOW_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee",
)
GREEN_COLUMNS = (
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
    "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "trip_type", "congestion_surcharge",
)


def ingest_sql(run_time: str = INGEST_RUN_TIME) -> str:
    """Both feeds normalised and stamped, as one SQL query."""
    yellow_at = load_time(run_time, 0).isoformat(sep=" ")
    green_at = load_time(run_time, 1).isoformat(sep=" ")
    return (
        _feed_sql("yellow_tripdata", "yellow", yellow_at, YELLOW_COLUMNS)
        + " UNION ALL "
        + _feed_sql("green_tripdata", "green", green_at, GREEN_COLUMNS)
    )


INGEST_TRIP_FILES_SQL = ingest_sql()


def next_run_time(existing: DataFrame) -> str:
    """A run time later than every stored ``extracted_at``: the next whole hour after the latest."""
    latest = existing.agg(F.max("extracted_at")).first()[0]
    if latest is None:
        return INGEST_RUN_TIME
    nxt = latest.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    return nxt.isoformat(sep=" ")


def append_ingestion_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append a new load of both feeds to a copy of the stored ingestion table."""
    target = ingestion_table(spark)
    writes.create_replace(read_table(spark, folder, "ingested_trips"), target)
    run_time = next_run_time(target.read(spark))
    ingest_files(spark, feed_sources(folder), run_time, target)
    return target.read(spark).select(*RAW_NAMES)


def append_ingestion_load_sql() -> str:
    nxt = "date_trunc('hour', (SELECT MAX(extracted_at) FROM ingested_trips)) + INTERVAL 1 HOUR"
    body = ingest_sql("2000-01-01 00:00:00")
    body = body.replace("TIMESTAMP '2000-01-01 00:00:00'", f"({nxt})").replace(
        "TIMESTAMP '2000-01-01 00:00:01'", f"({nxt} + INTERVAL 1 SECOND)"
    )
    return f"SELECT * FROM ingested_trips UNION ALL {body}"


APPEND_INGESTION_LOAD_SQL = append_ingestion_load_sql()


def file_load_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load report of ingesting both feeds: per file, loaded or skipped, rows or error."""
    return ingest_files(spark, feed_sources(folder), INGEST_RUN_TIME, ingestion_table(spark))


# ---------------------------------------------------------------------------- conform


def conform_raw(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast raw rows to the declared raw types; return (conformed, quarantined).

    NaN becomes NULL in every double column.  A declared whole-number column holding a
    fraction or an infinity would silently truncate (or fail) in a cast, so such rows go
    to quarantine with the offending column's name instead.  Other columns keep their
    values and types.
    """
    doubles = [f.name for f in raw.schema.fields if f.dataType.simpleString() in ("double", "float")]
    whole = [c for c, t in DECLARED_RAW.items() if t == "bigint" and c in doubles]
    bad = None
    for c in whole:
        v = F.col(c)
        cond = v.isNotNull() & ~F.isnan(v) & ((v != F.floor(v)) | (F.abs(v) == float("inf")))
        bad = F.when(cond, F.lit(c)) if bad is None else bad.when(cond, F.lit(c))
    tagged = raw.withColumn("__bad", bad if bad is not None else F.lit(None).cast("string"))
    cleaned = [
        (nan_to_null(c).cast("bigint") if c in whole else nan_to_null(c)).alias(c) if c in doubles else F.col(c)
        for c in raw.columns
    ]
    conformed = tagged.where(F.col("__bad").isNull()).select(*cleaned)
    quarantined = tagged.where(F.col("__bad").isNotNull()).withColumnRenamed("__bad", "offending_column")
    return conformed, quarantined


def conform_ingested_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed ingestion rows; quarantined rows are written to their own table."""
    conformed, quarantined = conform_raw(read_table(spark, folder, "ingested_trips"))
    quarantined.write.mode("errorifexists").parquet(new_location(spark, "quarantine/conform_ingested_trips"))
    return conformed


CONFORM_INGESTED_TRIPS_SQL = """
SELECT vendor_id, pickup_datetime, dropoff_datetime,
  CAST(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS BIGINT) AS passenger_count,
  """ + ",\n  ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if t == "double" else c
    for c, t, _ in RAW_COLUMNS
    if c not in ("vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count")
) + """
FROM ingested_trips
WHERE passenger_count IS NULL OR isnan(passenger_count)
   OR (passenger_count = floor(passenger_count) AND NOT isinf(passenger_count))
"""


# ---------------------------------------------------------------------------- metadata


def source_schema_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed column's stored name and type against the ingestion names and declared types."""
    rows = []
    for name in ("yellow_tripdata", "green_tripdata"):
        for f in read_table(spark, folder, name).schema.fields:
            source_type = f.dataType.simpleString()
            target = SOURCE_RENAMES.get(f.name, f.name).lower()
            declared = target in DECLARED_RAW
            matches = (source_type == DECLARED_RAW[target]) if declared else None
            rows.append((name, f.name, source_type, target, declared, matches))
    return spark.createDataFrame(
        rows,
        "source string, source_column string, source_type string, target_column string, "
        "declared boolean, type_matches boolean",
    )


def load_payment_types(spark: SparkSession, layers: Layers, path: str) -> DataFrame:
    """Replace the lookup table with a CSV seed, run its checks, and return the table."""
    load_seed(spark, layers, read_seed(spark, path, ddl(LOOKUP_COLUMNS)))
    return layers.lookup.read(spark)


LOAD_PAYMENT_TYPES_SQL = "SELECT payment_type_id, payment_type_name FROM payment_types"


# ---------------------------------------------------------------------------- run requests


def month_file_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly files each requested run must load."""
    return month_manifest(read_table(spark, folder, "run_requests"))


MONTH_FILE_MANIFEST_SQL = """
WITH r AS (
  SELECT run_id,
    CAST(date_trunc('month', TRY_CAST(regexp_extract(trim(start_date), '^(\\d{4}-\\d{2}-\\d{2})([ T].*)?$', 1) AS DATE)) AS DATE) AS s,
    CAST(date_trunc('month', TRY_CAST(regexp_extract(trim(end_date), '^(\\d{4}-\\d{2}-\\d{2})([ T].*)?$', 1) AS DATE)) AS DATE) AS e,
    list_filter(COALESCE(taxi_types, ['yellow', 'green']), lambda x: x IS NOT NULL) AS types
  FROM run_requests
), m AS (
  SELECT run_id, types, CAST(unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS DATE) AS file_month
  FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
), mi AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY file_month) - 1 AS midx FROM m
), t AS (
  SELECT run_id, file_month, midx, len(types) AS nt, unnest(types) AS taxi_type,
         unnest(range(len(types))) AS tidx
  FROM mi
)
SELECT run_id, CAST(midx * nt + tidx + 1 AS INTEGER) AS seq, file_month, taxi_type,
       taxi_type || '_tripdata_' || strftime(file_month, '%Y-%m') || '.parquet' AS file_name
FROM t
"""


def parse_run_windows(requests: DataFrame) -> DataFrame:
    """Typed window bounds per request and whether the window is usable.

    ``load_valid``: both bounds parse and the start's month is not after the end's.
    ``stage_valid``: both parse and start < end.
    """
    s, e = parse_bound("start_date"), parse_bound("end_date")
    both = s.isNotNull() & e.isNotNull()
    return requests.select(
        "run_id",
        s.alias("start_ts"),
        e.alias("end_ts"),
        (both & (F.trunc(s.cast("date"), "MM") <= F.trunc(e.cast("date"), "MM"))).alias("load_valid"),
        (both & (s < e)).alias("stage_valid"),
    ).withColumns(
        {
            "load_valid": F.coalesce("load_valid", F.lit(False)),
            "stage_valid": F.coalesce("stage_valid", F.lit(False)),
        }
    )


def parse_run_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_run_windows(read_table(spark, folder, "run_requests"))


PARSE_RUN_WINDOWS_SQL = """
WITH p AS (
  SELECT run_id,
    CASE WHEN regexp_matches(trim(start_date), '^\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?)?$')
         THEN TRY_CAST(replace(trim(start_date), 'T', ' ') AS TIMESTAMP) END AS start_ts,
    CASE WHEN regexp_matches(trim(end_date), '^\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?)?$')
         THEN TRY_CAST(replace(trim(end_date), 'T', ' ') AS TIMESTAMP) END AS end_ts
  FROM run_requests)
SELECT run_id, start_ts, end_ts,
  COALESCE(start_ts IS NOT NULL AND end_ts IS NOT NULL
           AND date_trunc('month', start_ts) <= date_trunc('month', end_ts), false) AS load_valid,
  COALESCE(start_ts IS NOT NULL AND end_ts IS NOT NULL AND start_ts < end_ts, false) AS stage_valid
FROM p
"""
