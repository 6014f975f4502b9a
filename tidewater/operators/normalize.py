"""Column normalisation for drifting source schemas.

Per source file, case twins are merged, names mapped and lower-cased, NaN turned into NULL
and provenance stamped, all in one projection that fuses into the scan's code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidewater.functions.values import nan_to_null


def normalised_columns(schema, layout, renames: Mapping[str, str], extra: Mapping[str, object]) -> list:
    """The projection that normalises a source, planned from ``schema`` alone.

    Case twins are merged (lower-case twin first), names renamed by exact match and
    lower-cased, NaN turned into NULL in floating-point columns, ``extra`` columns (such
    as provenance literals) added, and the result laid out as ``layout`` followed by any
    undeclared source columns.
    """
    fields = {f.name: f for f in schema.fields}
    groups: dict[str, list[str]] = {}
    for name in fields:
        groups.setdefault(name.lower(), []).append(name)
    exprs: dict[str, object] = {}
    for key, names in groups.items():
        ordered = sorted(names, key=lambda n: (n != key, names.index(n)))
        cols = []
        for n in ordered:
            c = F.col(f"`{n}`")
            if isinstance(fields[n].dataType, (DoubleType, FloatType)):
                c = nan_to_null(c)
            cols.append(c)
        expr = cols[0] if len(cols) == 1 else F.coalesce(*cols)
        target = renames.get(ordered[0], ordered[0]).lower()
        # Two source columns for one name: the first fills the row, the second its gaps.
        exprs[target] = F.coalesce(exprs[target], expr) if target in exprs else expr
    for name, col in extra.items():
        exprs[name] = col
    declared = [n for n, _ in layout]
    out = [exprs[n].alias(n) if n in exprs else F.lit(None).cast(t).alias(n) for n, t in layout]
    out += [c.alias(n) for n, c in exprs.items() if n not in declared]
    return out


def conform(df: DataFrame, spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select declared ``(name, type, description)`` columns in order, cast, described.

    Descriptions travel as column metadata (``comment``), so they are kept in Parquet
    footers and shown by :func:`describe`.
    """
    return df.select(*[F.col(n).cast(t).alias(n, metadata={"comment": d}) for n, t, d in spec])


def describe(df: DataFrame) -> DataFrame:
    """``(column, type, description)`` for every column, from the schema and its metadata."""
    rows = [(f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column string, type string, description string")
