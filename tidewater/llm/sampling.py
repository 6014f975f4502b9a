"""Draw the same few rows of a table every time, however large it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, hashed: Column, count: int, *ties: str) -> list[Row]:
    """The ``count`` distinct rows with the smallest hexadecimal hashes, in order; equal ones by ``ties``.

    Only rows below a cut-off are sorted.  It follows from the number of rows, so that about as
    many reach the driver however large the table is.
    """
    rows = rows.withColumn("hash", hashed)
    total = rows.count()
    share = 8 * count / max(total, 1)
    while True:
        few = rows if share >= 1 else rows.where(F.col("hash") < f"{int(share * 16**12):012x}")
        found = few.distinct().orderBy("hash", *ties).limit(count).collect()
        if len(found) == count or share >= 1:
            return found
        share *= 8
