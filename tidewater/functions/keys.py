"""Composite keys that compare NULLs as equal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition ``left.k <=> right.k`` for every key column.

    ``<=>`` keeps the join an equi-join (hash / sort-merge / broadcast), unlike
    ``(a = b OR a IS NULL AND b IS NULL)`` which would force a nested-loop join.
    """
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def key_struct(keys: Sequence[str]) -> Column:
    """The key columns packed into one struct, usable in ``count(DISTINCT ...)``.

    A struct is never NULL itself, so a key whose parts are NULL still counts once.
    """
    return F.struct(*[F.col(k) for k in keys])
