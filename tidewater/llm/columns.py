"""Column helpers shared by the operators that stay within DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas read it repeatedly."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of non-blank characters of a text, in order; blanks are U+0020 and U+0009 to U+000D."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")

