"""Merge the small files that many appends leave in a table into few large ones.

Only months with too many files are rewritten.  Their rows are first copied and the copy compared
with the table; then the months are overwritten from it.  While that lasts, a note beside the data
names the copy, and reads take these months from there.  So a stop at any moment leaves every row
readable once, and the next write or compaction finishes the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.fingerprint import fingerprint
from tidewater.session import fs_path, new_location, remove_own_scratch
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable

#: A month may hold one file per started so many bytes, and one more.
SMALL = 64 * 2**20
#: Bytes of stored data that go into one new file; well above ``SMALL``, since merged files shrink.
LARGE = 4 * SMALL

REPORT = "month date, files_before long, bytes_before long, files_after long, bytes_after long"


def files_and_bytes(spark: SparkSession, table: ParquetTable) -> dict[dt.date | None, tuple[int, int]]:
    """Number and size of each month's files, from the file system alone."""
    found = {}
    for month in writes.stored_months(spark, table):
        fs, path = fs_path(spark, table.partition_path(month))
        summary = fs.getContentSummary(path)
        found[month] = summary.getFileCount(), summary.getLength()
    return found


def compact(spark: SparkSession, table: ParquetTable) -> DataFrame:
    """Rewrite the months that hold too many files; return files and bytes before and after, a row for each.

    The table is partitioned by month and not kept by load.  Rows, repeated ones too, columns and types stay.  A table
    without crowded months is left alone.
    """
    if not table.partitioned or table.load_col:
        raise ValueError(f"{table.path} is not partitioned by month alone")
    writes.finish_rewrite(spark, table)
    writes.settle(spark, table)
    before = files_and_bytes(spark, table)
    crowded = {m: -(-size // LARGE) for m, (files, size) in before.items() if files > 1 + -(-size // SMALL)}
    if not crowded:
        return spark.createDataFrame([], REPORT)

    rows = table.read_stored(spark).where(table.of_months(list(crowded)))
    copy = new_location(spark, "compacted")
    # Rows are dealt to the files of their month by position, so that repeated rows spread as well.
    files = F.create_map(*[F.lit(v) for m, n in crowded.items() for v in (str(m), max(n, 1))])
    month = F.coalesce(F.col(table.partition_col).cast("string"), F.lit("None"))
    dealt = rows.withColumn("_file", F.pmod(F.monotonically_increasing_id(), files[month]))
    dealt = dealt.repartition(sum(max(n, 1) for n in crowded.values()), table.partition_col, "_file").drop("_file")
    dealt.write.partitionBy(table.partition_col).parquet(copy)
    if fingerprint(rows) != fingerprint(spark.read.schema(rows.schema).parquet(copy)):
        raise RuntimeError(f"the copy in {copy} differs from {table.path}, which was left as it was")

    table.note_rewrite(spark, copy, list(crowded))
    writes.finish_rewrite(spark, table)
    remove_own_scratch(spark, copy)
    after = files_and_bytes(spark, table)
    return spark.createDataFrame([(m, *before[m], *after[m]) for m in crowded], REPORT)
