"""Scans of stored tables.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.  Scans
are lazy: Catalyst prunes columns and pushes filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A small CSV seed with a header row, read with its declared types.

    ``FAILFAST`` makes a malformed row or a value that does not fit its type an error
    instead of a silent NULL.  A remote seed is fetched to shared storage first
    (``tidewater.sources.fetch``) and read from there.
    """
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST")
