"""Write strategies against a plain-Python model, on random small tables (made-up rows)."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.session import new_location
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable

COLUMNS = (("k", "bigint"), ("day", "date"), ("v", "string"))
SCHEMA = "k bigint, day date, v string"
DAYS = [None, dt.date(2024, 1, 5), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 3, 9)]
row = st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(DAYS), st.sampled_from(["a", "b", "c"]))
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _table(spark, rows):
    t = ParquetTable(new_location(spark, "prop"), COLUMNS, "day", "day_month")
    writes.create_replace(spark.createDataFrame(rows, SCHEMA), t)
    return t


def _got(spark, t):
    return Counter(tuple(r) for r in t.read(spark).collect())


@SETTINGS
@given(target=st.lists(row, max_size=8), batch=st.lists(row, max_size=5))
def test_delete_insert_on_day(spark, target, batch):
    t = _table(spark, target)
    writes.delete_insert(spark.createDataFrame(batch, SCHEMA), t, "day")
    days = {r[1] for r in batch}
    assert _got(spark, t) == Counter([r for r in target if r[1] not in days] + batch)


@SETTINGS
@given(target=st.lists(row, max_size=8), batch=st.lists(row, max_size=5))
def test_merge_on_key_and_day(spark, target, batch):
    t = _table(spark, target)
    keys = [(r[0], r[1]) for r in batch]
    if len(set(keys)) < len(keys):
        with pytest.raises(writes.WriteRefused):
            writes.merge(spark.createDataFrame(batch, SCHEMA), t, ["k", "day"])
        assert _got(spark, t) == Counter(target)
        return
    writes.merge(spark.createDataFrame(batch, SCHEMA), t, ["k", "day"])
    assert _got(spark, t) == Counter([r for r in target if (r[0], r[1]) not in set(keys)] + batch)


@SETTINGS
@given(target=st.lists(row, max_size=8), batch=st.lists(row, max_size=5),
       bounds=st.sampled_from([("2024-01-01", "2024-02-01"), ("2024-01-10", "2024-02-02"), ("2024-01-01", "2024-03-01")]))
def test_replace_window(spark, target, batch, bounds):
    s, e = (dt.date.fromisoformat(b) for b in bounds)
    t = _table(spark, target)
    inside = [r for r in batch if r[1] is not None and s <= r[1] < e]
    if len(inside) < len(batch):
        with pytest.raises(writes.WriteRefused):
            writes.replace_window(spark.createDataFrame(batch, SCHEMA), t, "day", *bounds, granularity="date")
        assert _got(spark, t) == Counter(target)
        return
    writes.replace_window(spark.createDataFrame(batch, SCHEMA), t, "day", *bounds, granularity="date")
    kept = [r for r in target if r[1] is None or not (s <= r[1] < e)]
    assert _got(spark, t) == Counter(kept + batch)
