"""Write strategies on Parquet tables.

Plain Parquet has no row-level DELETE or MERGE, so every strategy that removes rows rewrites
whole partitions: the new rows and those that stay go through one write, a dynamic partition
overwrite, which stages its files and swaps partitions only when all of them are complete.
The rules of a strategy are part of that write: a row that breaks one stops it, and the table
stays as it was.  The write also notes which partitions it fills, so that those left without
rows can be emptied.  Untouched partitions are never read or written.  One writer per table is
assumed.

Many merges in a row would rewrite the same months again and again.  They can lay their batches
beside the months instead, which the next write of another kind, or ``settle``, rewrites once.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

from tidewater.functions.bounds import as_naive, in_window
from tidewater.functions.keys import null_safe_match
from tidewater.session import fs_path, new_location, path_exists, read_text, remove_own_scratch, write_text
from tidewater.sinks.table import MERGE, REFUSED, ParquetTable, fitted, holds, months_of_window


class WriteRefused(ValueError):
    """A batch broke a rule of the write strategy; the target was left unchanged."""


# ---------------------------------------------------------------------------- helpers


def stored_months(spark: SparkSession, table: ParquetTable) -> set[dt.date | None]:
    """The months that a table has folders for, from a directory listing (no data read)."""
    fs, hpath = fs_path(spark, table.path)
    out: set[dt.date | None] = set()
    if not fs.exists(hpath):
        return out
    prefix = f"{table.partition_col}="
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            value = name[len(prefix) :]
            out.add(None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value))
    return out


def finish_rewrite(spark: SparkSession, table: ParquetTable) -> None:
    """Overwrite the months that a compaction has copied from their copy, if it has not come to that yet.

    The copy's files are taken as they are.  The step can be repeated until the note is cleared.
    """
    unfinished = table.unfinished_rewrite(spark)
    if unfinished is None:
        return
    copy = spark.read.schema(table.read_stored(spark).schema).parquet(unfinished[0])
    copy.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(table.partition_col).parquet(table.path)
    write_text(spark, table.rewrite_note, "")
    spark.catalog.refreshByPath(table.path)


@contextmanager
def _guarded(spark: SparkSession, table: ParquetTable, stored: StructType | None) -> Iterator[None]:
    """Keep an open table's list of columns in step with a write; turn refused rows into an error.

    Added columns are listed before the rows arrive, where older readers see them as NULL, and
    taken back if the write fails.
    """
    before = read_text(spark, table.schema_file) if stored is not None else None
    if before is not None and before != stored.json():
        table.save_columns(spark, stored)
    try:
        yield
    except Exception as exc:
        if before is not None and before != stored.json():
            write_text(spark, table.schema_file, before)
        if refused := re.search(f"{REFUSED}(.*?)( SQLSTATE|$)", str(exc), re.MULTILINE):
            raise WriteRefused(refused[1]) from exc
        raise
    if stored is not None and before is None:
        table.save_columns(spark, stored)


def _write(table: ParquetTable, rows: DataFrame, mode: str, replaces: str = "dynamic", in_place: bool = False) -> set[dt.date | None]:
    """Write rows that have their partition columns; return the months that they fill.

    With mode ``overwrite`` the rows replace the partitions they fill (``dynamic``) or the whole
    table (``static``), whatever the session's own setting is.  Rows that are written ``in_place``
    are not shuffled: each of their tasks has rows of few partitions.
    """
    spark = rows.sparkSession
    if replaces == "dynamic":
        finish_rewrite(spark, table)
    stored = None
    if table.columns is None:
        known = replaces == "dynamic" and table.exists(spark)
        rows, stored = table.as_stored(rows, table.stored_columns(spark) if known else StructType())
    seen = Observation()
    if table.partitioned:
        # Files follow the size of the data and not tasks times months; adaptive execution
        # splits large months and joins small ones.
        month = F.coalesce(F.col(table.partition_col).cast("string"), F.lit(""))
        rows = rows.observe(seen, F.collect_set(month).alias("months"))
        if not in_place:
            rows = rows.hint("rebalance", *[F.col(c) for c in table.folders])
    writer = rows.write.mode(mode).option("partitionOverwriteMode", replaces)
    with _guarded(spark, table, stored):
        (writer.partitionBy(*table.folders) if table.folders else writer).parquet(table.path)
    # Drop cached file listings, so that views and later scans see the new files.
    spark.catalog.refreshByPath(table.path)
    return _months_seen(seen) if table.partitioned else set()


def _months_seen(seen: Observation) -> set[dt.date | None]:
    try:
        months = seen.get["months"]
    except Py4JJavaError:  # a plan without any rows is cut short, and nothing is observed
        return set()
    return {dt.date.fromisoformat(m) if m else None for m in months}


def _replace_all(table: ParquetTable, df: DataFrame) -> None:
    if table.load_col:
        df = df.withColumn(table.load_col, F.lit("first"))
    spark = df.sparkSession
    filled = _write(table, table.with_partition(df), "overwrite", "static")
    if table.partitioned and not filled and table.columns is not None:
        # An empty file carries the columns of a table without rows.
        table.empty(spark).write.mode("overwrite").parquet(table.partition_path(dt.date(1970, 1, 1)))
        spark.catalog.refreshByPath(table.path)


def _replace_months(table: ParquetTable, rows: DataFrame, months: Sequence[dt.date | None], by_month: bool = False) -> None:
    """Replace all rows of some months, among them months that get none."""
    spark = rows.sparkSession
    present = stored_months(spark, table)
    filled = _write(table, rows, "overwrite", in_place=by_month)
    for month in (set(months) & present) - filled:
        table.empty(spark).write.mode("overwrite").parquet(table.partition_path(month))
    if not present and not filled:
        table.empty(spark).write.mode("overwrite").parquet(table.partition_path(dt.date(1970, 1, 1)))
    spark.catalog.refreshByPath(table.path)


def _rewrite(table: ParquetTable, stays: DataFrame | None, batch: DataFrame) -> None:
    """Replace a table by some of its own rows and a batch, by way of a copy."""
    spark = batch.sparkSession
    rows = batch if stays is None else stays.unionByName(batch, allowMissingColumns=table.columns is None)
    scratch = new_location(spark, "scratch")
    with _guarded(spark, table, None):
        rows.write.mode("errorifexists").parquet(scratch)
    _replace_all(table, spark.read.schema(rows.schema).parquet(scratch))
    remove_own_scratch(spark, scratch)


@contextmanager
def _computed_once(batch: DataFrame, stored: bool) -> Iterator[DataFrame]:
    """The batch, kept on the executors' disks while its keys are looked at and its rows written.

    A batch that is read from files as it is (``stored``) needs no copy.
    """
    if stored:
        yield batch
        return
    batch = batch.persist(StorageLevel.DISK_ONLY)
    try:
        yield batch
    finally:
        batch.unpersist()


def _no_loads(table: ParquetTable) -> None:
    if table.load_col:
        raise ValueError(f"{table.path} is kept by load: its rows can only be added or replaced as whole loads")


# ---------------------------------------------------------------------------- strategies


def append(df: DataFrame, table: ParquetTable) -> None:
    """Add the batch's rows; existing rows stay.  Running it twice adds the rows twice.

    Columns new to an open table are added, and its types widen where the batch needs it.
    """
    settle(df.sparkSession, table)
    rows = table.with_partition(table.conform(df))
    if table.load_col:
        rows = rows.withColumn(table.load_col, F.lit(uuid.uuid4().hex))
    _write(table, rows, "append")


def put_loads(df: DataFrame, table: ParquetTable, by_load: bool = False) -> None:
    """Add whole loads, named in the table's load column; a load that is there already is replaced.

    So a load that stopped half-way, or whose end was not noted, can simply be put again.  With
    ``by_load`` the rows are read from a file or few per load, and written as they lie, without a shuffle.
    """
    _write(table, table.with_partition(df), "overwrite", in_place=by_load)


def _replace_checked(table: ParquetTable, given: DataFrame, rows: DataFrame) -> None:
    """Replace all rows; where types differ, look for values to refuse before the old rows go."""
    kinds = {f.name: f.dataType.simpleString() for f in given.schema.fields}
    safe = all(holds(f.dataType.simpleString(), kinds[f.name]) for f in rows.schema.fields)
    with _computed_once(rows, stored=safe) as batch:
        if not safe:
            with _guarded(batch.sparkSession, table, None):
                batch.write.format("noop").mode("overwrite").save()
        _replace_all(table, batch)


def create_replace(df: DataFrame, table: ParquetTable) -> None:
    """Drop and rebuild the table from the batch; its schema becomes the batch's."""
    _replace_checked(table, df, table.conform(df))


def truncate_insert(df: DataFrame, table: ParquetTable) -> None:
    """Replace every row with the batch, keeping the table's column names, order and types."""
    spark, rows = df.sparkSession, df
    if table.exists(spark):
        rows = df.select(*[fitted(df.schema[f.name], f.dataType.simpleString()) for f in table.read(spark).schema.fields])
    _replace_checked(table, df, table.conform(rows))


def replace_window(
    df: DataFrame,
    table: ParquetTable,
    key: str,
    start,
    end,
    granularity: str = "timestamp",
    by_month: bool = False,
) -> None:
    """Delete the rows whose ``key`` lies in ``[start, end)``, then insert the batch.

    The delete follows the window, not the batch: an empty batch clears the window, and
    stored rows with a NULL key are kept.  A batch row outside the window is refused, since a
    rerun would otherwise duplicate it.  With ``granularity='date'`` the key is a DATE and both
    bounds must be midnight.  Windows of whole months do not read the stored rows.  ``by_month`` is
    that of :func:`replace_months`.
    """
    _no_loads(table)
    spark = df.sparkSession
    settle(spark, table)
    s, e = as_naive(start), as_naive(end)
    if granularity == "date" and (late := [b for b in (s, e) if b.time() != dt.time(0)]):
        raise WriteRefused(f"date window bounds must be midnight, got {late[0]}")
    inside = F.coalesce(in_window(F.col(key).cast("timestamp_ntz"), s, e), F.lit(False))
    batch = table.conform(df)
    refusal = F.raise_error(F.lit(f"{REFUSED}batch has rows with {key} outside [{s}, {e})"))
    checked = F.when(inside, F.col(key)).otherwise(refusal).alias(key, metadata=batch.schema[key].metadata)
    batch = batch.select(*[checked if c == key else F.col(f"`{c}`") for c in batch.columns])
    old = table.read(spark, with_partition=True) if table.exists(spark) else None
    if not table.partitioned:
        _rewrite(table, None if old is None else old.where(~inside), batch)
        return
    months = months_of_window(s, e)
    rows = table.with_partition(batch)
    whole = all(b == dt.datetime(b.year, b.month, 1) for b in (s, e))
    if old is not None and not whole:
        rows = old.where(table.of_months(months) & ~inside).unionByName(rows, allowMissingColumns=table.columns is None)
    _replace_months(table, rows, months, by_month)


def replace_months(df: DataFrame, table: ParquetTable, months: Sequence[dt.date], by_month: bool = False) -> None:
    """Replace all rows of some months, given by their first days; those without new rows end up empty.

    A batch row of another month is refused.  ``by_month`` says that the batch is read from files that
    hold one or few months each: it is then written as it lies, without a shuffle.
    """
    _no_loads(table)
    settle(df.sparkSession, table)
    rows = table.with_partition(table.conform(df))
    month = F.col(table.partition_col)
    refusal = F.raise_error(F.lit(f"{REFUSED}batch has rows outside the months to replace"))
    inside = F.coalesce(table.of_months(months), F.lit(False))
    _replace_months(table, rows.withColumn(table.partition_col, F.when(inside, month).otherwise(refusal)), months, by_month)


def move_loads(source: ParquetTable, target: ParquetTable, spark: SparkSession, loads: Sequence[str]) -> None:
    """Move whole loads to another table of the same layout, one folder at a time.

    No row is read or written.  Loads that the source no longer has are passed over, so a move that
    stopped can be repeated.
    """
    fs, root = fs_path(spark, target.path)
    fs.mkdirs(root)
    target.save_columns(spark, source.stored_columns(spark))
    for load in loads:
        folder = source.load_folder(load)
        if path_exists(spark, folder) and not fs.rename(fs_path(spark, folder)[1], fs_path(spark, target.load_folder(load))[1]):
            raise OSError(f"could not move {folder} to {target.path}")
    for table in (source, target):
        spark.catalog.refreshByPath(table.path)


def delete_insert(df: DataFrame, table: ParquetTable, key: str, stored_batch: bool = False) -> None:
    """Remove every stored row whose ``key`` value occurs in the batch, then insert the batch.

    Keys match NULL-safely.  Batch repeats are kept.  When the table is partitioned by
    the month of ``key`` only the batch's months are rewritten.
    """
    _no_loads(table)
    settle(df.sparkSession, table)
    with _computed_once(table.conform(df), stored_batch) as batch:
        months = None
        if table.partition_of == key:
            with _guarded(df.sparkSession, table, None):
                months = [r[0] for r in table.with_partition(batch).select(table.partition_col).distinct().collect()]
        _replace_keys(table, batch, [key], months)


def merge(df: DataFrame, table: ParquetTable, keys: Sequence[str], stored_batch: bool = False, rewrite: bool = True) -> None:
    """Upsert by primary key: every stored row of a batch key is replaced by the batch row.

    Keys match NULL-safely.  A batch holding a key twice is refused before any write.
    When the partition column derives from a key column only the batch's months are
    rewritten; otherwise the whole table is.

    Without ``rewrite`` the batch is stored beside its months, which stay as they are until
    :func:`settle`; reads see the same rows either way.  A series of merges then costs as much as
    its batches and not as much as the months that they touch.  The table must have declared columns
    and be partitioned by the month of a key column.
    """
    _no_loads(table)
    spark = df.sparkSession
    by_month = table.partition_of in keys
    if not rewrite and not (by_month and table.columns):
        raise ValueError(f"{table.path} has no declared columns or is not partitioned by the month of a key column")
    beside = table.unsettled_merges(spark)
    if beside and (rewrite or beside[0] != list(keys)):
        settle(spark, table)
        beside = None
    with _computed_once(table.conform(df), stored_batch) as batch:
        month = table.partition_value() if by_month else F.lit(None).cast("date")
        # Equal keys have equal hashes, so the keys themselves are compared only if a hash is repeated.
        counts = batch.groupBy(F.xxhash64(*keys).alias("key"), month.alias("month")).agg(F.count(F.lit(1)).alias("rows"))
        # One row per month: which months the batch fills, and whether a key may be repeated.
        with _guarded(spark, table, None):
            summary = counts.groupBy("month").agg(F.max("rows").alias("most")).collect()
        if any(r["most"] > 1 for r in summary) and batch.groupBy(*keys).count().where("count > 1").head(1):
            raise WriteRefused(f"batch holds a key of {tuple(keys)} more than once")
        months = [r["month"] for r in summary] if by_month else None
        if rewrite:
            _replace_keys(table, batch, keys, months)
            return
        _, count, before = beside or (keys, 0, [])
        batch.write.mode("overwrite").parquet(f"{table.merged_folder}/{MERGE}={count + 1}")
        table.note_merges(spark, keys, count + 1, list({*before, *months}))
        spark.catalog.refreshByPath(table.path)


def settle(spark: SparkSession, table: ParquetTable) -> None:
    """Rewrite the months that merged batches lie beside, each once, so that its files hold what reads see.

    After a stop it can simply be repeated.
    """
    merged = table.unsettled_merges(spark)
    if merged is None:
        return
    keys, _, months = merged
    _replace_months(table, table.read(spark, with_partition=True).where(table.of_months(months)), months)
    table.note_merges(spark, keys, 0, [])
    table.empty(spark).write.mode("overwrite").parquet(table.merged_folder)
    spark.catalog.refreshByPath(table.path)


def _replace_keys(table: ParquetTable, batch: DataFrame, keys: Sequence[str], months: list | None) -> None:
    """Replace the stored rows of the batch's keys by the batch, in its months or everywhere."""
    spark = batch.sparkSession
    old = table.read(spark, with_partition=months is not None) if table.exists(spark) else None
    if old is not None:
        scope = old if months is None else old.where(table.of_months(months))
        given = batch.select(*keys).distinct()
        old = scope.join(given, null_safe_match(scope, given, keys), "left_anti")
    if months is None:
        _rewrite(table, old, batch)
        return
    rows = table.with_partition(batch)
    if old is not None:
        rows = old.unionByName(rows, allowMissingColumns=table.columns is None)
    _replace_months(table, rows, months)


def create_view(spark: SparkSession, name: str, sql: str, store_at: str | None = None) -> DataFrame:
    """Define ``name`` as a view over ``sql``, so its rows follow the tables it reads.

    The definition is stored in the catalog as SQL text and resolved again on every
    read, so new files of the tables it scans show up.  When ``store_at`` is given the
    definition is also saved there, so another session can re-create it.
    """
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {sql}")
    if store_at is not None:
        spark.createDataFrame([(name, sql)], "name string, definition string").coalesce(1).write.mode(
            "overwrite"
        ).json(store_at)
    return spark.table(name)


def full_refresh(df: DataFrame, table: ParquetTable) -> None:
    """Rebuild from scratch, ignoring the incremental strategy: create and replace."""
    create_replace(df, table)
