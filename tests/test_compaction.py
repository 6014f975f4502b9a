import datetime as dt

import pytest

from tidewater.plans.layers import Layers
from tidewater.session import new_location
from tidewater.sinks import compaction, writes
from tidewater.sinks.compaction import compact, files_and_bytes
from tidewater.sinks.table import ParquetTable

SCHEMA = "at timestamp_ntz, fare double, note string"
JAN, FEB = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)


@pytest.fixture
def table(spark):
    """Five loads in January, with a repeated row and rows without a time, and one in February."""
    made = ParquetTable(new_location(spark, "trips"), None, "at", "month")
    for i in range(5):
        writes.append(spark.createDataFrame([(JAN, float(i), None), (JAN, 7.5, "twice"), (None, None, "no time")], SCHEMA), made)
    writes.append(spark.createDataFrame([(FEB, float("nan"), "")], SCHEMA), made)
    return made


def contents(spark, table):
    return sorted(map(str, table.read(spark).collect()))


def test_only_crowded_months_are_rewritten(spark, table):
    before, files = contents(spark, table), files_and_bytes(spark, table)
    assert {m: n for m, (n, _) in files.items()} == {dt.date(2024, 1, 1): 5, None: 5, dt.date(2024, 2, 1): 1}
    report = compact(spark, table).collect()
    assert {(r.month, r.files_before, r.files_after) for r in report} == {(dt.date(2024, 1, 1), 5, 1), (None, 5, 1)}
    assert contents(spark, table) == before and table.read(spark).schema.simpleString() == "struct<at:timestamp_ntz,fare:double,note:string>"
    assert files_and_bytes(spark, table)[dt.date(2024, 2, 1)] == files[dt.date(2024, 2, 1)]
    assert compact(spark, table).collect() == []


def test_large_months_keep_several_files(spark, table, monkeypatch):
    before, size = contents(spark, table), files_and_bytes(spark, table)[dt.date(2024, 1, 1)][1]
    monkeypatch.setattr(compaction, "SMALL", size // 2)
    monkeypatch.setattr(compaction, "LARGE", size // 2 + 1)
    compact(spark, table)
    assert files_and_bytes(spark, table)[dt.date(2024, 1, 1)][0] == 2
    assert contents(spark, table) == before


def test_loads_and_wider_types_are_appended_afterwards(spark, table):
    writes.append(spark.createDataFrame([(JAN, "free")], "at timestamp_ntz, fare string"), table)
    compact(spark, table)
    before = contents(spark, table)
    writes.append(spark.createDataFrame([(JAN, 1.25, 3)], "at timestamp_ntz, fare double, extra int"), table)
    assert table.read(spark).count() == len(before) + 1
    compact(spark, table)
    assert table.read(spark).where("extra = 3 AND fare = '1.25'").count() == 1


@pytest.mark.parametrize("then", ["compact", "append", "replace"])
def test_a_stop_loses_and_doubles_nothing(spark, table, monkeypatch, then):
    before = contents(spark, table)

    def stop(*_):
        raise RuntimeError("stopped")

    # Stopped before the copy is agreed on: the table is as it was.
    with monkeypatch.context() as m:
        m.setattr(compaction, "fingerprint", stop)
        with pytest.raises(RuntimeError):
            compact(spark, table)
    assert contents(spark, table) == before
    # Stopped while months are overwritten: the worst case is a month whose old files are gone.
    with monkeypatch.context() as m:
        finish = writes.finish_rewrite
        m.setattr(writes, "finish_rewrite", lambda s, t: stop() if t.unfinished_rewrite(s) else finish(s, t))
        with pytest.raises(RuntimeError):
            compact(spark, table)
    table.read_stored(spark).limit(0).drop("month").write.mode("overwrite").parquet(table.partition_path(dt.date(2024, 1, 1)))
    assert contents(spark, table) == before
    if then == "compact":
        compact(spark, table)
    elif then == "append":
        writes.append(spark.createDataFrame([(JAN, 99.0, "new")], SCHEMA), table)
        before = sorted([*before, *map(str, table.read(spark).where("fare = 99").collect())])
    else:
        writes.replace_window(spark.createDataFrame([], SCHEMA), table, "at", "2024-01-05 12:00:00", "2024-01-06")
    assert table.unfinished_rewrite(spark) is None
    assert contents(spark, table) == before


def test_tables_kept_by_load_are_refused(spark):
    with pytest.raises(ValueError, match="not partitioned by month alone"):
        compact(spark, Layers.fresh(spark).ingestion)
