"""Streaming staging: keep the staging table (and its daily report) current as loads arrive.

The newest version of every trip key is kept as Spark streaming state: a streaming
aggregate over the trip key with ``min_by`` on a struct that sorts like the version
order (newest ``extracted_at``, then the other staging columns ascending, NULLs last).
In update mode each micro-batch emits the keys it touched with their best version so
far, and ``foreachBatch`` merges them into the staging table by key.  Arrival order does
not matter (an older version arriving late leaves the state's best version in place),
and a replayed batch re-merges the same rows, so a restart from the checkpoint neither
loses nor duplicates trips.  State holds one small row per trip key; for very large
histories configure the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedup import version_sort_key
from tidewater.operators.enrich import bounded_broadcast, enrich
from tidewater.plans.layers import Layers, load_seed
from tidewater.plans.staging_jobs import STAGED_TRIPS_SQL, report_sql
from tidewater.plans.tripschema import SPAN_END, SPAN_START, STAGED_NAMES, TRIP_KEY, UNKNOWN_PAYMENT
from tidewater.plans.trips import STAGE_TIEBREAK, stageable, trips_report
from tidewater.functions.values import nan_to_null
from tidewater.session import new_location
from tidewater.sinks import writes
from tidewater.sources.tables import read_table, table_path
from tidewater.streaming.common import read_stream, run_available

_PAYLOAD = [c for c in STAGED_NAMES if c not in TRIP_KEY and c not in ("payment_type_name", "row_number")]


def latest_versions(stream: DataFrame, start, end) -> DataFrame:
    """Streaming aggregate: per trip key, the best version seen so far (staging columns)."""
    rows = stageable(stream, start, end).withColumn(
        "passenger_count", nan_to_null("passenger_count").cast("bigint")
    )
    best = F.min_by(
        F.struct(*_PAYLOAD), version_sort_key("extracted_at", STAGE_TIEBREAK, newest_first=True)
    )
    return rows.groupBy(*TRIP_KEY).agg(best.alias("v")).select(*TRIP_KEY, "v.*")


def _labelled(batch: DataFrame, lookup: DataFrame) -> DataFrame:
    labelled = enrich(
        batch, lookup, "payment_type", "payment_type_id",
        {"payment_type_name": "payment_type_name"}, {"payment_type_name": UNKNOWN_PAYMENT},
    )
    return labelled.withColumn("row_number", F.lit(1).cast("bigint")).select(*STAGED_NAMES)


def stage_latest_stream(
    spark: SparkSession,
    source_path: str,
    layers: Layers,
    checkpoint: str,
    start=SPAN_START,
    end=SPAN_END,
    with_report: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the staging stream over all files available under ``source_path``.

    With ``with_report`` every batch also rebuilds the report rows of the pickup dates
    it touched (delete+insert by date), so groups whose trips moved elsewhere vanish.
    """
    stream = read_stream(spark, source_path, max_files_per_trigger)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession  # the stream's own session; read tables through it
        staged = _labelled(batch, layers.lookup.read(session))
        writes.merge(staged, layers.staging, TRIP_KEY)
        if with_report:
            # Only the months holding touched days are scanned (one row per month here).
            days = batch.select(F.col("pickup_datetime").cast("date").alias("d")).distinct()
            months = [r[0] for r in days.select(F.trunc("d", "MM")).distinct().collect()]
            part = layers.staging.partition_col
            stored = layers.staging.read(session, with_partition=True).where(F.col(part).isin(months))
            touched = stored.drop(part).join(
                bounded_broadcast(days), F.col("pickup_datetime").cast("date") == F.col("d"), "left_semi"
            )
            writes.delete_insert(trips_report(touched), layers.report, "pickup_date")

    run_available(latest_versions(stream, start, end).writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def _stream_layers(spark: SparkSession, folder: str) -> Layers:
    layers = Layers.fresh(spark)
    load_seed(spark, layers, read_table(spark, folder, "payment_types"))
    return layers


def stream_stage_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored ingestion table into a fresh staging table; return the table."""
    layers = _stream_layers(spark, folder)
    stage_latest_stream(spark, table_path(folder, "ingested_trips"), layers, new_location(spark, "streams/stage"))
    return layers.staging.read(spark)


def stream_daily_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored ingestion table through staging into a daily report; return the report."""
    layers = _stream_layers(spark, folder)
    stage_latest_stream(
        spark, table_path(folder, "ingested_trips"), layers, new_location(spark, "streams/report"), with_report=True
    )
    return layers.report.read(spark)


# The stream's end state equals batch staging of the span, and its report the daily
# report over that staging.
STREAM_STAGE_LATEST_SQL = STAGED_TRIPS_SQL
STREAM_DAILY_REPORT_SQL = report_sql(f"({STAGED_TRIPS_SQL})")
