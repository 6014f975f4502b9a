"""Lookup enrichment with a size-checked broadcast."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when it has at most this many rows.  Seeds are a handful of
# rows; above the bound the join falls back to a shuffle join planned by Spark.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast after proving it holds at most ``max_rows`` rows.

    The proof is a ``limit(max_rows + 1).count()``: it stops reading once the bound is
    passed, so checking a large table costs little.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    values: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left-join ``lookup`` on ``df[left_key] = lookup[right_key]`` and attach ``values``.

    ``values`` maps lookup columns to output names.  ``defaults`` fills an output when
    the key is NULL or has no lookup row.  A lookup key present twice repeats the row
    once per match, as a SQL LEFT JOIN does.
    """
    defaults = dict(defaults or {})
    right = lookup.select(
        F.col(right_key).alias("__lookup_key"),
        *[F.col(src).alias(f"__lookup_{dst}") for src, dst in values.items()],
    )
    right = bounded_broadcast(right)
    joined = df.join(right, df[left_key] == right["__lookup_key"], "left")
    outs = []
    for dst in values.values():
        c = F.col(f"__lookup_{dst}")
        if dst in defaults:
            c = F.coalesce(c, F.lit(defaults[dst]))
        outs.append(c.alias(dst))
    return joined.select(*[df[c] for c in df.columns], *outs)
