"""Tell whether two tables hold the same rows, whatever their order and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> Row:
    """The number of rows and two sums of row hashes; equal rows count as often as they occur.

    Tables with the same rows have the same fingerprint, and others almost surely not.  One
    aggregate, of which a single row leaves the executors.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    total = [F.coalesce(F.sum(F.xxhash64(F.lit(salt), row).cast("decimal(38,0)")), F.lit(0)) for salt in (1, 2)]
    return df.agg(F.count(F.lit(1)).alias("rows"), total[0].alias("first"), total[1].alias("second")).first()
