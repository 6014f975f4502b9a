"""Parquet tables as folders, optionally partitioned by load and by the month of a time column.

A table is a plain Parquet dataset at ``path``.  When ``partition_of`` is set, rows are
stored under ``<partition_col>=<first day of month>/`` folders derived from that column,
so window writes rewrite only the months they touch and window reads prune the rest.  When
``load_col`` is set, the months lie under one folder per load.

A table with declared ``columns`` keeps them.  An open table takes the columns that its rows
bring, and their types may widen: a column that first held whole numbers and later holds
fractions is stored as two columns of the files, one for each type, which a read puts together
again.  So files never disagree about a column's type, nothing is rewritten, and every value
stays as it was loaded.  The list of stored columns lies beside the data in ``_schema.json``, so
that no read has to merge the footers of all files.  Column descriptions are stored with it.

While months are being rewritten from a copy, ``_rewriting.json`` names the copy, and reads take
these months from it.

Merged batches may lie beside the months for a while, in ``_merged``; ``_merged.json`` tells how many
there are.  Reads put their rows in the place of the stored rows with the same key.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from tidewater.functions.bounds import as_naive, month_start
from tidewater.session import path_exists, read_text, write_text

#: Types in the order in which each holds all values of those before it.
_WIDENING = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
)
#: Start of the messages of rows that a write refuses.
REFUSED = "refused: "
#: Field metadata that names the table column a stored column belongs to.
_PART_OF = "column"
#: Numbers the merged batches that lie beside the months, oldest first.
MERGE = "merge"


def holds(wide: str, narrow: str) -> bool:
    """Whether a type has room for every value of another."""
    return wide == narrow or any(narrow in c and wide in c[c.index(narrow) :] for c in _WIDENING)


def _column_of(field: StructField) -> str:
    return field.metadata.get(_PART_OF, field.name)


def _together(name: str, fields: Sequence[StructField]) -> Column:
    """A table column from the stored columns that hold its values, in their common type."""
    parts = [F.col(f"`{f.name}`") for f in fields]
    if len(fields) == 1:
        return parts[0].alias(name)
    numbers = all(re.match("(tiny|small|big)?int|float|double|decimal", f.dataType.simpleString()) for f in fields)
    times = all(f.dataType.simpleString() in ("date", "timestamp_ntz") for f in fields)
    described = {"comment": c} if (c := fields[0].metadata.get("comment")) else {}
    return F.coalesce(*(parts if numbers or times else [p.cast("string") for p in parts])).alias(name, metadata=described)


@dataclass(frozen=True)
class ParquetTable:
    path: str
    columns: tuple[tuple[str, str], ...] | None = None
    partition_of: str | None = None
    partition_col: str = "part_month"
    comments: Mapping[str, str] | None = None
    load_col: str | None = None

    @property
    def names(self) -> tuple[str, ...] | None:
        return None if self.columns is None else tuple(c[0] for c in self.columns)

    @property
    def partitioned(self) -> bool:
        return self.partition_of is not None

    @property
    def folders(self) -> list[str]:
        """The partition columns, outermost first."""
        return [c for c in (self.load_col, self.partition_col if self.partitioned else None) if c]

    def _ddl(self) -> str:
        """The declared columns with their descriptions, as a Spark schema string."""
        texts = {n: c.replace("'", "\\'") for n, c in (self.comments or {}).items()}
        return ", ".join(f"`{n}` {t}" + (f" COMMENT '{texts[n]}'" if n in texts else "") for n, t in self.columns)

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    @property
    def schema_file(self) -> str:
        return f"{self.path}/_schema.json"

    def stored_columns(self, spark: SparkSession) -> StructType:
        """The columns that the files hold, without partition columns."""
        if self.columns is not None:
            return StructType.fromDDL(self._ddl())
        if text := read_text(spark, self.schema_file):
            return StructType.fromJson(json.loads(text))
        try:
            merged = spark.read.option("mergeSchema", "true").parquet(self.path).schema
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return StructType()  # a folder without files: a first write that failed
        return StructType([f for f in merged.fields if f.name not in self.folders])

    def read(self, spark: SparkSession, with_partition: bool = False) -> DataFrame:
        """Scan the table; files written with fewer columns read those columns as NULL.

        ``with_partition`` adds the partition columns.
        """
        df = self.read_stored(spark)
        columns: dict[str, list[StructField]] = {}
        for field in df.schema.fields[: len(df.columns) - len(self.folders)]:
            columns.setdefault(_column_of(field), []).append(field)
        return df.select(*[_together(n, f) for n, f in columns.items()], *(self.folders if with_partition else []))

    def read_stored(self, spark: SparkSession) -> DataFrame:
        """The columns as the files hold them, and the partition columns."""
        folders = [StructField(c, StringType() if c == self.load_col else DateType()) for c in self.folders]
        reader = spark.read.schema(StructType(self.stored_columns(spark).fields + folders))
        df = reader.parquet(self.path)
        if unfinished := self.unfinished_rewrite(spark):
            copy, months = unfinished
            df = df.where(~F.coalesce(self.of_months(months), F.lit(False))).unionByName(reader.parquet(copy))
        if merged := self.unsettled_merges(spark):
            keys, count, _ = merged
            fields = StructType([*self.stored_columns(spark).fields, StructField(MERGE, IntegerType())])
            batches = self.with_partition(spark.read.schema(fields).parquet(self.merged_folder).where(F.col(MERGE) <= count))
            # The newest batch with a key has its rows; the month is part of the key, so that reads can skip others.
            newest = F.rank().over(Window.partitionBy(self.partition_col, *keys).orderBy(F.desc(MERGE)))
            both = df.withColumn(MERGE, F.lit(0)).unionByName(batches)
            df = both.withColumn("__age", newest).where("__age = 1").select(*df.columns)
        return df

    def of_months(self, months: Sequence[dt.date | None]) -> Column:
        """Whether a row with its partition column is of one of the months; None stands for rows without a time."""
        real = [m for m in months if m is not None]
        found = F.col(self.partition_col).isin(real) if real else F.lit(False)
        return found | F.col(self.partition_col).isNull() if None in months else found

    @property
    def rewrite_note(self) -> str:
        return f"{self.path}/_rewriting.json"

    def unfinished_rewrite(self, spark: SparkSession) -> tuple[str, list[dt.date | None]] | None:
        """The copy that months are being rewritten from, and these months."""
        text = read_text(spark, self.rewrite_note) if self.partitioned else None
        if not text:
            return None
        note = json.loads(text)
        return note["copy"], [dt.date.fromisoformat(m) if m else None for m in note["months"]]

    def note_rewrite(self, spark: SparkSession, copy: str, months: Sequence[dt.date | None]) -> None:
        write_text(spark, self.rewrite_note, json.dumps({"copy": copy, "months": [m and m.isoformat() for m in months]}))

    @property
    def merged_folder(self) -> str:
        return f"{self.path}/_merged"

    def unsettled_merges(self, spark: SparkSession) -> tuple[list[str], int, list[dt.date | None]] | None:
        """Key, number and months of the merged batches that lie beside the months."""
        text = read_text(spark, f"{self.merged_folder}.json") if self.partitioned else None
        if not text:
            return None
        note = json.loads(text)
        return note["keys"], note["count"], [dt.date.fromisoformat(m) if m else None for m in note["months"]]

    def note_merges(self, spark: SparkSession, keys: Sequence[str], count: int, months: Sequence[dt.date | None]) -> None:
        note = {"keys": list(keys), "count": count, "months": [m and m.isoformat() for m in months]}
        write_text(spark, f"{self.merged_folder}.json", json.dumps(note) if count else "")

    def as_stored(self, df: DataFrame, stored: StructType) -> tuple[DataFrame, StructType]:
        """Rows in the columns of the files, and the stored columns with those that the rows add.

        A value goes to the stored column of its type, or else to one that holds all values of
        its type, or else to a new one.
        """
        stored = list(stored.fields)
        out = []
        for field in df.schema.fields:
            kind = field.dataType.simpleString()
            if field.name in self.folders:
                out.append(F.col(f"`{field.name}`"))
                continue
            mine = [f for f in stored if _column_of(f) == field.name]
            fitting = [f for f in mine if kind == "void" or holds(f.dataType.simpleString(), kind)]
            place = next((f for f in fitting if f.dataType == field.dataType), fitting[0] if fitting else None)
            if place is None:
                name = f"{field.name}__{re.sub('[^a-z0-9]+', '_', kind)}" if mine else field.name
                described = dict(field.metadata) | ({_PART_OF: field.name} if mine else {})
                place = StructField(name, StringType() if kind == "void" else field.dataType, True, described)
                stored.append(place)
            out.append(F.col(f"`{field.name}`").cast(place.dataType).alias(place.name, metadata=place.metadata))
        return df.select(*out), StructType(stored)

    def save_columns(self, spark: SparkSession, stored: StructType) -> None:
        write_text(spark, self.schema_file, stored.json())

    def read_months(self, spark: SparkSession, start, end) -> DataFrame:
        """Scan only the partitions overlapping ``[start, end)`` (all rows if unpartitioned).

        The partition predicate is a literal list, so whole month folders are skipped at
        planning time; callers still apply their exact window filter.
        """
        if not self.partitioned:
            return self.read(spark)
        df = self.read(spark, with_partition=True)
        return df.where(F.col(self.partition_col).isin(months_of_window(start, end))).drop(*self.folders)

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.stored_columns(spark))

    def partition_value(self) -> Column:
        return month_start(self.partition_of)

    def with_partition(self, df: DataFrame) -> DataFrame:
        if not self.partitioned:
            return df
        return df.withColumn(self.partition_col, self.partition_value())

    def partition_path(self, month: dt.date | None) -> str:
        value = "__HIVE_DEFAULT_PARTITION__" if month is None else month.isoformat()
        return f"{self.path}/{self.partition_col}={value}"

    def load_folder(self, load: str) -> str:
        return f"{self.path}/{self.load_col}={load}"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order, in the declared types, with descriptions.

        A value that the declared type cannot hold unchanged raises an error when it is written.
        """
        if self.columns is not None:
            df = df.select(*[fitted(df.schema[n], t) for n, t in self.columns])
        if not self.comments:
            return df
        described = {n: {"comment": text} for n, text in self.comments.items()}
        return df.select(*[F.col(f"`{n}`").alias(n, metadata=described.get(n, {})) for n in df.columns])


def fitted(field: StructField, kind: str) -> Column:
    """The column in another type; a value that would change raises an error."""
    column = F.col(f"`{field.name}`")
    if holds(kind, given := field.dataType.simpleString()) or given == "void":
        return column.cast(kind).alias(field.name)
    cast = column.try_cast(kind)
    changed = column.isNotNull() & ~cast.cast(field.dataType).eqNullSafe(column)
    message = F.concat(F.lit(f"{REFUSED}{field.name}: {kind} cannot hold "), column.cast("string"))
    return F.when(changed, F.raise_error(message)).otherwise(cast).alias(field.name)


def months_of_window(start, end) -> list[dt.date]:
    """First days of every month overlapping the half-open window ``[start, end)``."""
    s, e = as_naive(start), as_naive(end)
    if e <= s:
        return []
    last = e - dt.timedelta(microseconds=1)
    out = []
    y, m = s.year, s.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
