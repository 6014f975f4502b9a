"""Aggregations: daily rollups, counts and top-k.

All of them are hash aggregates with a partial (map-side) phase, so skewed groups are
combined before the shuffle and only one row per group and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_rollup(
    df: DataFrame,
    time_col: str,
    date_name: str,
    dims: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Group by the calendar date of ``time_col`` plus ``dims`` and compute ``measures``."""
    return df.groupBy(F.col(time_col).cast("date").alias(date_name), *dims).agg(*measures)


def count_rows(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One row, one column ``rows``: the row count, or the count of rows matching ``predicate``."""
    if predicate is None:
        return df.agg(F.count(F.lit(1)).alias("rows"))
    return df.agg(F.count_if(predicate).alias("rows"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every table; each count is its own small job stage."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_k(df: DataFrame, by: str, measure: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Sum ``measure`` per ``by`` and keep the ``k`` largest sums, ties by ``by`` ascending.

    The grouped table has one row per distinct ``by`` value; the global window over it
    runs in one task, which is fine because ``by`` is a low-cardinality label.  The
    ``rank`` filter becomes a ``TakeOrderedAndProject``-style limit.
    """
    out = out or measure
    sums = df.groupBy(by).agg(F.sum(measure).cast("bigint").alias(out))
    w = Window.orderBy(F.col(out).desc(), F.col(by).asc_nulls_last())
    return (
        sums.orderBy(F.col(out).desc(), F.col(by).asc_nulls_last())
        .limit(k)
        .withColumn("rank", F.row_number().over(w).cast("int"))
    )
