"""Shared pieces of the streaming jobs: file-stream sources and event-time conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.values import wall_micros
from tidewater.session import fs_path

_EPOCH = "1970-01-01 00:00:00"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file-stream source accepts: folders as they are, a single file as a glob.

    The file source lists a folder for new files; a one-file dataset is watched through
    a glob matching just that file.
    """
    fs, hpath = fs_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (schema taken from the files present now)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def event_time(col: str) -> Column:
    """A wall-clock ``timestamp_ntz`` as a zoned timestamp with the same digits in UTC.

    Watermarks need a zoned timestamp; this conversion is arithmetic, so it does not
    depend on the session time zone or its daylight-saving shifts.
    """
    return F.timestamp_micros(wall_micros(col))


def wall_clock(col: Column) -> Column:
    """Inverse of :func:`event_time`: back to a wall-clock ``timestamp_ntz``."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch)


def run_available(query_builder, checkpoint: str):
    """Start a streaming write that processes all data available now, then wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
