"""Value clean-up helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """Turn a floating-point NaN into NULL, as pandas treats it; other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def wall_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 to a wall-clock time, whatever the session's time zone."""
    c = F.col(col) if isinstance(col, str) else col
    minutes = (F.unix_date(F.to_date(c)).cast("bigint") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
