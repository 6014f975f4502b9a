"""Streaming monitors over the ingestion table: per-load quality counts and hourly pickups.

``quality per load`` is a streaming aggregate keyed by load (taxi type, extracted_at);
each batch upserts the touched loads' running totals, which are absolute values, so a
replayed batch writes the same numbers again.  ``hourly pickups`` is an event-time
window count with a watermark: an hour is emitted once the watermark passes its end,
and rows arriving for an hour already closed are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.enrich import bounded_broadcast
from tidewater.session import new_location
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable
from tidewater.sources.tables import read_table, table_path
from tidewater.streaming.common import event_time, read_stream, run_available, wall_clock

LOAD_KEY = ("taxi_type", "extracted_at")
MONITOR_COLUMNS = (
    ("taxi_type", "string"),
    ("extracted_at", "timestamp_ntz"),
    ("rows", "bigint"),
    ("null_pickup", "bigint"),
    ("null_dropoff", "bigint"),
    ("negative_fare", "bigint"),
    ("null_fare", "bigint"),
    ("unlabelled_payment", "bigint"),
)


def load_quality(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Quality counts per load; works on a stream (stream-static join) or a table."""
    ids = bounded_broadcast(lookup.select(F.col("payment_type_id").alias("__id")).distinct()).withColumn(
        "__listed", F.lit(True)
    )
    tagged = rows.join(ids, rows["payment_type"] == ids["__id"], "left")
    fare = F.col("fare_amount")
    return tagged.groupBy(*LOAD_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("pickup_datetime").isNull()).cast("bigint").alias("null_pickup"),
        F.count_if(F.col("dropoff_datetime").isNull()).cast("bigint").alias("null_dropoff"),
        F.count_if(fare < 0).cast("bigint").alias("negative_fare"),
        F.count_if(fare.isNull() | F.isnan(fare)).cast("bigint").alias("null_fare"),
        F.count_if(F.col("__listed").isNull()).cast("bigint").alias("unlabelled_payment"),
    )


def quality_monitor_stream(
    spark: SparkSession, source_path: str, lookup: DataFrame, target: ParquetTable, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep ``target`` holding the quality counts of every load seen so far."""
    counts = load_quality(read_stream(spark, source_path, max_files_per_trigger), lookup)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        writes.merge(batch, target, LOAD_KEY)

    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def stream_load_quality_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    target = ParquetTable(new_location(spark, "monitor/load_quality"), MONITOR_COLUMNS)
    quality_monitor_stream(
        spark,
        table_path(folder, "ingested_trips"),
        read_table(spark, folder, "payment_types"),
        target,
        new_location(spark, "streams/quality"),
    )
    return target.read(spark)


STREAM_LOAD_QUALITY_MONITOR_SQL = """
SELECT taxi_type, extracted_at, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS null_pickup,
  CAST(COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) AS BIGINT) AS null_dropoff,
  CAST(COUNT(*) FILTER (WHERE fare_amount < 0) AS BIGINT) AS negative_fare,
  CAST(COUNT(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS BIGINT) AS null_fare,
  CAST(COUNT(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN
      (SELECT payment_type_id FROM payment_types WHERE payment_type_id IS NOT NULL)) AS BIGINT) AS unlabelled_payment
FROM ingested_trips GROUP BY 1, 2
"""


def hourly_pickups(stream: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Pickups per hour and taxi type, each hour closed ``lateness`` after the newest pickup seen.

    Only pickups at or before their load time are valid event times; a pickup stamped
    after the file was extracted (a clock error, such as a pickup in 2038) would drag
    the watermark forward and close every real hour at once, so such rows are left out.
    """
    valid = stream.where(
        F.col("pickup_datetime").isNotNull() & (F.col("pickup_datetime") <= F.col("extracted_at"))
    ).withColumn("event_time", event_time("pickup_datetime"))
    counts = (
        valid.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "taxi_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("pickups"))
    )
    return counts.select(wall_clock(F.col("window.start")).alias("hour_start"), "taxi_type", "pickups")


def hourly_pickups_stream(
    spark: SparkSession, source_path: str, target_path: str, checkpoint: str,
    lateness: str = "6 hours", max_files_per_trigger: int | None = None,
) -> None:
    """Append each closed hour's counts to a Parquet file sink (exactly once)."""
    counts = hourly_pickups(read_stream(spark, source_path, max_files_per_trigger), lateness)
    run_available(counts.writeStream.outputMode("append").format("parquet").option("path", target_path), checkpoint)


def stream_hourly_pickups_watermarked_job(spark: SparkSession, folder: str) -> DataFrame:
    target = new_location(spark, "monitor/hourly_pickups")
    hourly_pickups_stream(spark, table_path(folder, "ingested_trips"), target, new_location(spark, "streams/hourly"))
    return spark.read.schema(HOURLY_SCHEMA).parquet(target)


HOURLY_SCHEMA = "hour_start timestamp_ntz, taxi_type string, pickups bigint"
