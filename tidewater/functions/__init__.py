"""Column-level helpers built only from ``pyspark.sql.functions`` (JVM-side, codegen'd)."""

from tidewater.functions.bounds import in_window, month_start, parse_bound, timestamp_literal
from tidewater.functions.keys import key_struct, null_safe_match
from tidewater.functions.values import nan_to_null

__all__ = [
    "in_window",
    "key_struct",
    "month_start",
    "nan_to_null",
    "null_safe_match",
    "parse_bound",
    "timestamp_literal",
]
