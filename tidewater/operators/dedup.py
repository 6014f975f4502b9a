"""Version ranking and keep-latest deduplication over a composite key.

Ordering rule used throughout: newest ``order_by`` first (NULL treated as oldest), then
the tie-break columns ascending with NULLs last.  With a full tie-break list two rows can
only tie when they are exact copies, so the kept row is fully determined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.values import wall_micros
from tidewater.session import materialize

ROW_NUMBER = "row_number"


def version_order(order_by: str, tiebreak: Sequence[str]) -> list[Column]:
    """Sort expressions: ``order_by`` descending, then ``tiebreak`` ascending, NULLs last."""
    return [F.col(order_by).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]


def rank_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tiebreak: Sequence[str],
    out: str = ROW_NUMBER,
) -> DataFrame:
    """Number the rows of each key 1..n, newest first (``ROW_NUMBER() OVER (...)``).

    NULL key parts group together, as in SQL's PARTITION BY.  One shuffle on the key; the
    rows of one key are sorted in one task, which spills to disk when they exceed its memory.
    """
    w = Window.partitionBy(*keys).orderBy(*version_order(order_by, tiebreak))
    return df.withColumn(out, F.row_number().over(w).cast("bigint"))


def number_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tiebreak: Sequence[str],
    out: str = ROW_NUMBER,
) -> DataFrame:
    """The numbers of :func:`rank_versions`, for tables where one key may hold most of the rows.

    Rows are dealt by ranges of key and version order, exact repeats too, so a large key spans
    several ranges.  They are numbered within each range, and the rows of the same key in the ranges
    before are added.  Only a range's last key can continue in the next, so there are fewer such
    sums than ranges.  All steps read one stored copy, so the ranges cannot shift between them.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*version_order(order_by, tiebreak), F.col("__row")]
    dealt = df.withColumn("__row", F.monotonically_increasing_id()).repartitionByRange(ranges, *keys, *order)
    stored = materialize(dealt.withColumn("__range", F.spark_partition_id()), "versions")

    key = F.struct(*keys)
    last = stored.groupBy("__range").agg(F.max(key).alias("__key")).select("__key").distinct()
    shared = stored.select("__range", key.alias("__key")).join(F.broadcast(last), "__key", "left_semi")
    before = Window.partitionBy("__key").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shared.groupBy("__key", "__range").agg(F.count(F.lit(1)).alias("__size"))
    sums = sizes.select("__range", F.col("__key").alias("__of"), F.sum("__size").over(before).alias("__before")).where("__before > 0")

    within = F.row_number().over(Window.partitionBy("__range", *keys).orderBy(*order))
    numbered = stored.withColumn("__within", within).withColumnRenamed("__range", "__in")
    joined = numbered.join(F.broadcast(sums), (F.col("__in") == F.col("__range")) & key.eqNullSafe(F.col("__of")), "left")
    return joined.select(*df.columns, (F.col("__within") + F.coalesce("__before", F.lit(0))).cast("bigint").alias(out))


def version_sort_key(order_by: str, tiebreak: Sequence[str], newest_first: bool = True) -> Column:
    """A struct whose ascending order is the version order (min = the chosen version).

    ``order_by`` (a timestamp) comes first, newest or oldest first, NULL last; then each
    tie-break column ascending with NULLs last.  Used with ``min_by`` so a version can be
    picked in an aggregate, which combines rows map-side before the shuffle.
    """
    t = F.col(order_by)
    micros = wall_micros(t)
    parts = [t.isNull().alias("o_null"), (-micros if newest_first else micros).alias("o_val")]
    for i, c in enumerate(tiebreak):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*parts)


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tiebreak: Sequence[str],
) -> DataFrame:
    """Keep the newest row of every key (rank 1 of :func:`rank_versions`).

    The rank filter sits right on top of the window, so Catalyst plans a
    ``WindowGroupLimit`` on the map side: each input partition keeps one row per key
    before the shuffle.  A key holding a large share of all rows therefore reaches its
    reducer as at most one row per map task, not as its whole group.
    """
    rn = "__version_rank"
    ranked = rank_versions(df, keys, order_by, tiebreak, out=rn)
    return ranked.where(F.col(rn) == 1).drop(rn)
