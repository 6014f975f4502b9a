"""Data-quality checks as aggregate expressions.

Each check counts violations and passes at zero (a custom check compares with its own
expected value).  All checks of one table are fused into a single aggregate, so the
table is scanned once however many checks it has; the result is unpivoted into one row
per check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_RESULT_COLUMNS = (
    ("table_name", "string"),
    ("check_name", "string"),
    ("column_name", "string"),
    ("violations", "bigint"),
    ("passed", "boolean"),
)
CHECK_RESULT_SCHEMA = ", ".join(f"{n} {t}" for n, t in CHECK_RESULT_COLUMNS)


@dataclass(frozen=True)
class Check:
    """One declared check.

    kinds: ``not_null`` (NULLs), ``unique`` (non-NULL values minus distinct ones),
    ``non_negative`` (values < 0), ``positive`` (values <= 0), ``accepted_values``
    (non-NULL values outside ``values``), ``custom`` (rows matching ``predicate``, which
    must equal ``expected``).  NULL and NaN only violate ``not_null``.
    """

    kind: str
    column: str
    values: tuple = ()
    predicate: str | None = None
    expected: int = 0
    name: str | None = field(default=None)

    @property
    def check_name(self) -> str:
        return self.name or self.kind

    def violations(self) -> Column:
        c = F.col(self.column) if self.kind != "custom" else None
        if self.kind == "not_null":
            v = F.count_if(c.isNull())
        elif self.kind == "unique":
            v = F.count(c) - F.count_distinct(c)
        elif self.kind == "non_negative":
            v = F.count_if(c < 0)
        elif self.kind == "positive":
            v = F.count_if(c <= 0)
        elif self.kind == "accepted_values":
            v = F.count_if(c.isNotNull() & ~c.isin(list(self.values)))
        elif self.kind == "custom":
            v = F.count_if(F.expr(self.predicate))
        else:
            raise ValueError(f"unknown check kind {self.kind!r}")
        return v.cast("bigint")


def not_null(col: str) -> Check:
    return Check("not_null", col)


def unique(col: str) -> Check:
    return Check("unique", col)


def non_negative(col: str) -> Check:
    return Check("non_negative", col)


def positive(col: str) -> Check:
    return Check("positive", col)


def accepted_values(col: str, values: Sequence) -> Check:
    return Check("accepted_values", col, values=tuple(values))


def custom_check(name: str, predicate: str, expected: int = 0) -> Check:
    """A custom check named ``name``: the rows matching ``predicate`` must number ``expected``.

    Its result row has check_name ``custom`` and the check's own name as column_name.
    """
    return Check("custom", name, predicate=predicate, expected=expected)


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` in one aggregate and return one row per check."""
    aggs = [ch.violations().alias(f"v{i}") for i, ch in enumerate(checks)]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(ch.check_name).alias("check_name"),
                F.lit(ch.column).alias("column_name"),
                F.col(f"v{i}").alias("violations"),
                (F.col(f"v{i}") == F.lit(ch.expected)).alias("passed"),
            )
            for i, ch in enumerate(checks)
        ]
    )
    return wide.select(F.inline(rows))


def column_violations(df: DataFrame, checks: Sequence[Check], count_name: str = "violations") -> DataFrame:
    """``(column_name, <count_name>, passed)`` for single-table column checks."""
    return run_checks(df, "", checks).select(
        "column_name", F.col("violations").alias(count_name), "passed"
    )


def key_surplus(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring in two or more rows, with ``copies``; NULL key parts compare equal.

    ``sum(copies - 1)`` over the result is the primary-key surplus; the key passes when
    the result is empty.  A hash aggregate with a map-side partial count, so a key
    repeated in a third of all rows costs one row per map task in the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


def scalar_sql_check(spark, table_name: str, name: str, sql: str, expected) -> DataFrame:
    """A custom check stated as SQL returning one value, which must equal ``expected``.

    The comparison is NULL-safe.  One result row in the shape of :func:`run_checks`.
    """
    value = spark.sql(sql).first()[0]
    passed = value == expected if value is not None and expected is not None else value is expected
    return spark.createDataFrame(
        [(table_name, "custom", name, None if value is None else int(value), bool(passed))], CHECK_RESULT_SCHEMA
    )
