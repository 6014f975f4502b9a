"""Row filters.  All are plain predicates, so Catalyst pushes them into the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_negative_pred(cols: Sequence[str]) -> Column:
    """``c >= 0`` with NULL and NaN failing (Spark orders NaN above every number)."""
    return reduce(lambda a, b: a & b, [(F.col(c) >= 0) & ~F.isnan(F.col(c)) for c in cols], F.lit(True))
