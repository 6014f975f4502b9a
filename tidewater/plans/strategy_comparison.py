"""What each write strategy leaves behind, and which can be repeated without harm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.keys import key_struct
from tidewater.operators.fingerprint import fingerprint
from tidewater.plans.assets import STRATEGIES
from tidewater.plans.assets import materialize as write_asset
from tidewater.plans.layers import Layers
from tidewater.plans.tripschema import TRIP_KEY
from tidewater.plans.trips import stage_trips
from tidewater.plans.write_jobs import (
    BATCH_END,
    BATCH_SQL,
    BATCH_START,
    DELETE_INSERT_STAGING_SQL,
    MERGE_STAGING_BY_KEY_SQL,
    REPLACE_STAGING_WINDOW_SQL,
)
from tidewater.session import materialize
from tidewater.sinks import writes
from tidewater.sources.tables import read_table

COMPARISON_SCHEMA = (
    "strategy string, rows_before bigint, rows_first bigint, rows_second bigint, surplus_rows bigint, rerun_safe boolean"
)


def compare_write_strategies(stored: DataFrame, batch: DataFrame, start, end) -> DataFrame:
    """Write a staging batch of ``[start, end)`` twice with every strategy, each to its own copy of ``stored``.

    Per strategy: the target's rows before, after the first and after the second write, the rows
    beyond one per trip key at the end, and whether the second write left the same rows as the
    first.  Tables are compared by fingerprints, so no rows are collected.
    """
    spark = batch.sparkSession
    batch = materialize(batch, "batch")
    options = {"merge": {"keys": TRIP_KEY}, "delete+insert": {"key": "pickup_datetime"}}
    options["time_interval"] = {"key": "pickup_datetime", "start": start, "end": end}
    before, rows = stored.count(), []
    for strategy in STRATEGIES:
        layers = Layers.fresh(spark)
        if strategy == "view":
            target = "staged_" + layers.root.rsplit("-", 1)[-1]
            files = batch.inputFiles()[0].rsplit("/", 1)[0]
            asset = lambda session: f"SELECT * FROM parquet.`{files}`"
        else:
            target = layers.staging
            writes.create_replace(stored, target)
            asset = lambda session: batch
        first = fingerprint(write_asset(spark, asset, target, strategy, **options.get(strategy, {})))
        after = write_asset(spark, asset, target, strategy, **options.get(strategy, {}))
        second = fingerprint(after)
        keys = after.agg(F.count_distinct(key_struct(TRIP_KEY))).first()[0]
        rows.append((strategy, before, first["rows"], second["rows"], second["rows"] - keys, first == second))
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


def compare_write_strategies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the strategies with January 2024, staged anew, as batch for the stored staging table."""
    tables = [read_table(spark, folder, t) for t in ("ingested_trips", "payment_types", "staged_trips")]
    return compare_write_strategies(tables[2], stage_trips(*tables[:2], BATCH_START, BATCH_END), BATCH_START, BATCH_END)


def _strategy_sql(name: str, after: str, second: str | None = None) -> str:
    """One row of the comparison; every strategy but append leaves the same after a second write."""
    keys = ", ".join(TRIP_KEY)
    second = second or after
    return f"""
SELECT '{name}' AS strategy, (SELECT COUNT(*) FROM staged_trips) AS rows_before,
       (SELECT COUNT(*) FROM ({after})) AS rows_first, (SELECT COUNT(*) FROM ({second})) AS rows_second,
       (SELECT COUNT(*) FROM ({second})) - (SELECT COUNT(*) FROM (SELECT DISTINCT {keys} FROM ({second}))) AS surplus_rows,
       (SELECT COUNT(*) FROM ({after})) = (SELECT COUNT(*) FROM ({second})) AS rerun_safe"""


_BATCH = f"SELECT * FROM {BATCH_SQL}"
_ADDED = f"SELECT * FROM staged_trips UNION ALL {_BATCH}"
COMPARE_WRITE_STRATEGIES_SQL = " UNION ALL ".join(
    [
        *(_strategy_sql(name, _BATCH) for name in ("view", "create+replace", "truncate+insert")),
        _strategy_sql("append", _ADDED, f"{_ADDED} UNION ALL {_BATCH}"),
        _strategy_sql("delete+insert", DELETE_INSERT_STAGING_SQL),
        _strategy_sql("merge", MERGE_STAGING_BY_KEY_SQL),
        _strategy_sql("time_interval", REPLACE_STAGING_WINDOW_SQL),
    ]
)
