"""User-facing entry points: Python table functions and SQL over the layers.

``materialize`` runs a user function returning a DataFrame (or a list of dicts, for
small hand-made tables) and writes it with any write strategy.  ``register_layers``
exposes the layer tables in the catalog as ``ingestion.trips``, ``staging.trips`` and so
on, and ``query`` runs SQL over them with named, typed parameters instead of text
substitution.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.layers import Layers
from tidewater.session import new_location
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable
from tidewater.sources.tables import read_table, table_path

STRATEGIES = ("append", "create+replace", "truncate+insert", "merge", "delete+insert", "time_interval", "view")


def materialize(
    spark: SparkSession,
    fn: Callable[[SparkSession], DataFrame | Iterable[Mapping] | str],
    table: ParquetTable | str,
    strategy: str = "create+replace",
    *,
    keys: tuple[str, ...] = (),
    key: str | None = None,
    start=None,
    end=None,
    granularity: str = "timestamp",
    full_refresh: bool = False,
) -> DataFrame:
    """Run ``fn`` and write its rows to ``table`` with ``strategy``; return the table.

    A list of dicts is turned into a DataFrame (schema inferred from the rows).
    ``full_refresh`` ignores the strategy and rebuilds the table.  For the strategy ``view``,
    ``fn`` returns the view's SQL and ``table`` is its name.
    """
    out = fn(spark)
    if strategy == "view":
        return writes.create_view(spark, table, out)
    df = out if isinstance(out, DataFrame) else spark.createDataFrame(list(out))
    if full_refresh or strategy == "create+replace":
        writes.create_replace(df, table)
    elif strategy == "append":
        writes.append(df, table)
    elif strategy == "truncate+insert":
        writes.truncate_insert(df, table)
    elif strategy == "merge":
        writes.merge(df, table, keys)
    elif strategy == "delete+insert":
        writes.delete_insert(df, table, key)
    elif strategy == "time_interval":
        writes.replace_window(df, table, key, start, end, granularity)
    else:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    return table.read(spark)


# ---------------------------------------------------------------------------- example asset


def zone_activity(staged: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup zone and taxi type."""
    return staged.groupBy("pickup_location_id", "taxi_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def run_python_asset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise the zone-activity asset by key merge, twice (the second run changes nothing)."""
    table = ParquetTable(new_location(spark, "assets/zone_activity"))
    for _ in range(2):
        result = materialize(
            spark,
            lambda s: zone_activity(read_table(s, folder, "staged_trips")),
            table,
            "merge",
            keys=("pickup_location_id", "taxi_type"),
        )
    return result


RUN_PYTHON_ASSET_SQL = """
SELECT pickup_location_id, taxi_type, CAST(COUNT(*) AS BIGINT) AS trips, SUM(total_amount) AS revenue,
       AVG(trip_distance) AS avg_distance
FROM staged_trips GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------- SQL over layers


def register_layers(spark: SparkSession, layers: Layers) -> None:
    """Expose the layers to SQL as temporary views of this session.

    The views are ``ingestion_trips``, ``ingestion_payment_lookup``, ``staging_trips`` and
    ``reports_trips_report``; layers without a table are left out.  Stored tables of the
    catalog are never touched.
    """
    names = {
        "ingestion_trips": layers.ingestion,
        "ingestion_payment_lookup": layers.lookup,
        "staging_trips": layers.staging,
        "reports_trips_report": layers.report,
    }
    for name, table in names.items():
        if table.exists(spark):
            table.read(spark).createOrReplaceTempView(name)


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL with ``:name`` parameter markers bound to ``params`` (no text substitution)."""
    return spark.sql(sql, args=params) if params else spark.sql(sql)


# Per pickup day and taxi type in a window: rows in the ingestion layer against trips and
# revenue in the staging layer.  {ingestion}, {staging}, {start} and {end} are filled per
# engine: catalog names and parameter markers for Spark, table names and literals for others.
LAYER_COMPARISON_SQL = """
WITH i AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, COUNT(*) AS ingested_rows
  FROM {ingestion} WHERE pickup_datetime >= {start} AND pickup_datetime < {end} GROUP BY 1, 2),
s AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, COUNT(*) AS staged_trips,
         SUM(total_amount) AS staged_revenue
  FROM {staging} WHERE pickup_datetime >= {start} AND pickup_datetime < {end} GROUP BY 1, 2)
SELECT COALESCE(i.pickup_date, s.pickup_date) AS pickup_date, COALESCE(i.taxi_type, s.taxi_type) AS taxi_type,
       COALESCE(i.ingested_rows, 0) AS ingested_rows, COALESCE(s.staged_trips, 0) AS staged_trips,
       s.staged_revenue
FROM i FULL OUTER JOIN s ON i.pickup_date = s.pickup_date AND i.taxi_type = s.taxi_type
"""
QUERY_START = "2024-01-01 00:00:00"
QUERY_END = "2024-04-01 00:00:00"


def query_layers_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    """Window-parameterised SQL comparing the ingestion and staging layers per day."""
    layers = Layers(
        ingestion=ParquetTable(table_path(folder, "ingested_trips")),
        lookup=ParquetTable(table_path(folder, "payment_types")),
        staging=ParquetTable(table_path(folder, "staged_trips")),
        report=ParquetTable(new_location(spark, "reports")),
        check_results=ParquetTable(new_location(spark, "checks")),
    )
    register_layers(spark, layers)
    sql = LAYER_COMPARISON_SQL.format(
        ingestion="ingestion_trips",
        staging="staging_trips",
        start="CAST(:start AS TIMESTAMP_NTZ)",
        end="CAST(:end AS TIMESTAMP_NTZ)",
    )
    return query(spark, sql, start=QUERY_START, end=QUERY_END)


QUERY_LAYERS_SQL = LAYER_COMPARISON_SQL.format(
    ingestion="ingested_trips",
    staging="staged_trips",
    start=f"TIMESTAMP '{QUERY_START}'",
    end=f"TIMESTAMP '{QUERY_END}'",
)
