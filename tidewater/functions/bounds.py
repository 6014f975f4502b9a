"""Run-window bounds: parsing typed text and building half-open window predicates.

Window bounds are wall-clock ``timestamp_ntz`` values.  They are bound as typed literals
(never Python ``datetime`` objects, which Spark would read in the session time zone), so
a bound's meaning does not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 shapes accepted for a bound: a date alone, or a date and a time joined by a
# space or 'T', with seconds and fractions of a second optional.
BOUND_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"


def parse_bound(text: Column | str) -> Column:
    """Parse window-bound text into ``timestamp_ntz``; text that does not parse gives NULL.

    Surrounding blanks are ignored, a date alone means midnight and no zone is applied.
    """
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    # The pattern gate rejects shapes the cast would also accept (a year alone, a zone
    # suffix, one-digit months); the cast rejects impossible dates such as 02-30.
    return F.when(c.rlike(BOUND_PATTERN), c.try_cast("timestamp_ntz"))


def timestamp_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal for a bound given as ISO text, date or naive datetime."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value).strip()
    return F.lit(text).cast("timestamp_ntz")


def as_naive(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A bound as a naive Python datetime (date means midnight)."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip().replace("T", " "))


def in_window(col: Column | str, start, end) -> Column:
    """Half-open window predicate ``start <= col < end`` on a timestamp column.

    Not ``between``, which would include the end instant.  Both bounds are constants, so
    Catalyst folds them and pushes the range down to the Parquet scan.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= timestamp_literal(start)) & (c < timestamp_literal(end))


def month_start(col: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "MM")
