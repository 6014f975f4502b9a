"""Streaming ingestion: normalise trip files as they land and append them to the ingestion table.

Each feed's landing folder is a file stream; rows are normalised exactly as the batch
loader does (case twins, renames, lower-case names, NaN to NULL, taxi type) and stamped
with the processing time of the micro-batch that read them, which is one value per file
because a file is never split across batches.  Every batch is a load of the table by its own
name, which Spark's writer commits as a whole and a replay replaces; batch loads can share the
table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.normalize import normalised_columns
from tidewater.plans.ingest import RAW_LAYOUT
from tidewater.plans.layers import LOAD, Layers
from tidewater.plans.tripschema import RAW_NAMES, SOURCE_RENAMES
from tidewater.session import new_location, work_root
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable
from tidewater.sources.tables import table_path
from tidewater.streaming.common import read_stream, run_available, wall_clock


def normalised_stream(spark: SparkSession, path: str, taxi_type: str) -> DataFrame:
    """One feed's file stream in the ingestion layout, stamped with batch time."""
    df = read_stream(spark, path)
    extra = {
        "taxi_type": F.lit(taxi_type),
        # current_timestamp() is fixed per micro-batch in a stream: the batch's time.
        "extracted_at": wall_clock(F.current_timestamp()),
    }
    return df.select(*normalised_columns(df.schema, RAW_LAYOUT, SOURCE_RENAMES, extra))


def ingest_stream(
    spark: SparkSession,
    feeds: Sequence[tuple[str, str]],
    table: ParquetTable,
    checkpoint: str,
) -> None:
    """Append every file available now under the feeds' folders to the ingestion table.

    ``feeds`` are ``(taxi_type, landing path)`` pairs and ``table`` is an ingestion layer.
    Progress lives in ``checkpoint``; rerunning with the same checkpoint loads only files not yet
    committed.
    """
    child = spark.newSession()
    child.conf.set("spark.sql.caseSensitive", "true")
    work_root(spark)
    streams = [normalised_stream(child, path, taxi) for taxi, path in feeds]
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s, allowMissingColumns=True)
    # A batch that is replayed after a stop has the same number, and so replaces itself.
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def land(batch: DataFrame, number: int) -> None:
        writes.put_loads(batch.withColumn(LOAD, F.lit(f"stream-{stream}-{number}")), table)

    run_available(rows.writeStream.foreachBatch(land), checkpoint)


def stream_ingest_trip_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both stored feeds into a fresh ingestion table; return its rows."""
    layers = Layers.fresh(spark)
    feeds = [("yellow", table_path(folder, "yellow_tripdata")), ("green", table_path(folder, "green_tripdata"))]
    ingest_stream(spark, feeds, layers.ingestion, new_location(spark, "streams/ingest"))
    return layers.ingestion.read(spark).select(*RAW_NAMES)
