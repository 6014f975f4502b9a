import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from comparison import assert_same_rows

from tidewater.plans import write_jobs as wj
from tidewater.session import new_location
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable

SCHEMA = "id bigint, day date, v string"
COLUMNS = (("id", "bigint"), ("day", "date"), ("v", "string"))
D = dt.date
TARGET = [(1, D(2024, 1, 1), "a"), (2, D(2024, 1, 1), "b"), (3, D(2024, 1, 2), "c"), (4, D(2024, 2, 1), "d")]
BATCH = [(1, D(2024, 1, 1), "x"), (5, D(2024, 1, 3), "y")]


@pytest.fixture(params=[True, False], ids=["by_month", "flat"])
def target(spark, request):
    table = ParquetTable(new_location(spark, "t"), COLUMNS, "day" if request.param else None)
    writes.create_replace(spark.createDataFrame(TARGET, SCHEMA), table)
    return table


def values(spark, table):
    return sorted(r.v for r in table.read(spark).collect())


def batch(spark, rows=BATCH):
    return spark.createDataFrame(rows, SCHEMA)


def test_append(spark, target):
    writes.append(batch(spark), target)
    assert values(spark, target) == list("abcdxy")


@pytest.mark.parametrize("strategy", [writes.create_replace, writes.truncate_insert, writes.full_refresh])
def test_replace_all(spark, target, strategy):
    for _ in range(2):
        strategy(batch(spark), target)
        assert values(spark, target) == ["x", "y"]


def test_merge_on_id(spark, target):
    for _ in range(2):
        writes.merge(batch(spark), target, ["id"])
        assert values(spark, target) == list("bcdxy")


def test_merge_refuses_repeated_keys(spark, target):
    with pytest.raises(writes.WriteRefused):
        writes.merge(batch(spark, BATCH + [(5, D(2024, 1, 9), "z")]), target, ["id"])
    assert values(spark, target) == list("abcd")


def test_delete_insert_on_day(spark, target):
    for _ in range(2):
        writes.delete_insert(batch(spark), target, "day")
        assert values(spark, target) == list("cdxy")


def test_time_interval(spark, target):
    for _ in range(2):
        writes.replace_window(batch(spark), target, "day", "2024-01-01", "2024-02-01", "date")
        assert values(spark, target) == list("dxy")


def test_time_interval_empty_batch_clears_window(spark, target):
    writes.replace_window(batch(spark, []), target, "day", "2024-01-01", "2024-02-01", "date")
    assert values(spark, target) == ["d"]


def test_time_interval_narrow_window(spark, target):
    writes.replace_window(batch(spark, BATCH[1:]), target, "day", "2024-01-02", "2024-01-04", "date")
    assert values(spark, target) == list("abdy")


def test_time_interval_refuses_rows_outside(spark, target):
    with pytest.raises(writes.WriteRefused):
        writes.replace_window(batch(spark), target, "day", "2024-01-02", "2024-01-04", "date")
    assert values(spark, target) == list("abcd")


def test_view_follows_append(spark, target):
    writes.create_view(spark, "v_follow", f"SELECT * FROM parquet.`{target.path}`")
    writes.append(batch(spark), target)
    assert sorted(r.v for r in spark.table("v_follow").collect()) == list("abcdxy")


def test_append_adds_new_column(spark):
    table = ParquetTable(new_location(spark, "open"), None, "day", "day_month")
    writes.append(batch(spark), table)
    writes.append(spark.createDataFrame([(9, D(2024, 3, 1), "z", 1.5)], SCHEMA + ", extra double"), table)
    rows = {r.v: r.extra for r in table.read(spark).collect()}
    assert rows == {"x": None, "y": None, "z": 1.5}


JOBS = [
    ("replace_staging_window_job", "REPLACE_STAGING_WINDOW_SQL"),
    ("truncate_insert_staging_job", "TRUNCATE_INSERT_STAGING_SQL"),
    ("delete_insert_staging_job", "DELETE_INSERT_STAGING_SQL"),
    ("merge_staging_by_key_job", "MERGE_STAGING_BY_KEY_SQL"),
    ("full_refresh_staging_job", "FULL_REFRESH_STAGING_SQL"),
    ("replace_report_days_job", "REPLACE_REPORT_DAYS_SQL"),
    ("delete_insert_report_days_job", "DELETE_INSERT_REPORT_DAYS_SQL"),
    ("create_replace_report_job", "CREATE_REPLACE_REPORT_SQL"),
    ("report_view_follows_appends_job", "REPORT_VIEW_FOLLOWS_APPENDS_SQL"),
    ("rerun_window_diff_job", "RERUN_WINDOW_DIFF_SQL"),
]


@pytest.mark.parametrize("job,sql", JOBS)
def test_write_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(getattr(wj, job)(spark, odd), odd, getattr(wj, sql))


STRATEGIES = {
    "append": writes.append,
    "truncate+insert": writes.truncate_insert,
    "create+replace": writes.create_replace,
    "merge": lambda df, t: writes.merge(df, t, ["id", "day"]),
    "delete+insert": lambda df, t: writes.delete_insert(df, t, "day"),
    "time_interval": lambda df, t: writes.replace_window(df, t, "day", "2024-01-01", "2024-02-01", "date"),
}
WIDER = "id double, day date, v string"


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_declared_types_refuse_values_that_would_change(spark, target, strategy):
    whole = spark.createDataFrame([(7.0, D(2024, 1, 5), "w"), (None, D(2024, 1, 6), "n")], WIDER)
    with pytest.raises(writes.WriteRefused, match="bigint cannot hold 1.7"):
        STRATEGIES[strategy](whole.union(spark.createDataFrame([(1.7, D(2024, 1, 5), "x")], WIDER)), target)
    assert values(spark, target) == list("abcd")
    STRATEGIES[strategy](whole, target)
    assert {(r.id, r.v) for r in target.read(spark).collect()} >= {(7, "w"), (None, "n")}


@pytest.mark.parametrize("partition_of", ["day", None])
@pytest.mark.parametrize("strategy", sorted(set(STRATEGIES) - {"truncate+insert", "create+replace"}))
def test_open_tables_widen(spark, strategy, partition_of):
    """Whole numbers, then fractions, then text: every value stays, and so do the files of other months."""
    table = ParquetTable(new_location(spark, "open"), None, partition_of)
    large = 2**53 + 1
    writes.append(spark.createDataFrame([(large, D(2023, 5, 1), "a"), (None, D(2024, 1, 9), "b")], SCHEMA), table)
    STRATEGIES[strategy](spark.createDataFrame([(1.25, D(2024, 1, 2), "c")], WIDER), table)
    got = {r.v: r.id for r in table.read(spark).collect()}
    assert got["c"] == 1.25 and got["a" if "a" in got else "c"] in (float(large), 1.25)
    writes.append(spark.createDataFrame([("x1", D(2024, 3, 2), "d")], "id string, day date, v string"), table)
    got = {r.v: r.id for r in table.read(spark).collect()}
    assert got["c"] == "1.25" and got["d"] == "x1"
    if strategy != "time_interval" or partition_of:
        assert "a" in got


def test_a_column_may_arrive_late_and_change_its_type_in_any_order(spark):
    day = D(2024, 1, 1)
    for order in ([1, 1.5, None], [1.5, None, 1], [None, 1, 1.5]):
        table = ParquetTable(new_location(spark, "late"), None, "day")
        writes.append(spark.createDataFrame([(day,)], "day date"), table)
        for value in order:
            kind = "double" if isinstance(value, float) else "bigint"
            writes.append(spark.createDataFrame([(day, value)], f"day date, fee {kind}"), table)
        assert sorted(map(str, (r.fee for r in table.read(spark).collect()))) == ["1.0", "1.5", "None", "None"]


def test_a_failed_append_leaves_an_open_table_as_it_was(spark):
    table = ParquetTable(new_location(spark, "open"), None, "day")
    bad = spark.createDataFrame([(1.5, D(2024, 1, 1))], "id double, day date").withColumn("more", F.raise_error(F.lit("stop")).cast("int"))
    for _ in range(2):  # before the first rows and after
        with pytest.raises(Exception, match="stop"):
            writes.append(bad, table)
        writes.append(spark.createDataFrame([(1, D(2024, 1, 1))], "id bigint, day date"), table)
        assert table.read(spark).dtypes == [("id", "bigint"), ("day", "date")]
    assert table.read(spark).count() == 2


@pytest.mark.parametrize("mode", ["dynamic", "static"])
def test_replacing_a_table_does_not_depend_on_the_session(spark, target, mode):
    other = spark.newSession()
    other.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    for strategy in (writes.create_replace, writes.truncate_insert, writes.full_refresh):
        writes.append(batch(spark, TARGET), target)
        strategy(other.createDataFrame(BATCH, SCHEMA), target)
        assert values(spark, target) == ["x", "y"]
    writes.create_replace(batch(spark, TARGET), target)
    writes.replace_window(other.createDataFrame(BATCH, SCHEMA), target, "day", "2024-01-01", "2024-02-01", "date")
    assert values(spark, target) == list("dxy")


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_a_batch_is_written_once(spark, strategy, monkeypatch):
    table = ParquetTable(new_location(spark, "t"), COLUMNS, "day")
    writes.create_replace(batch(spark, TARGET), table)
    written = []
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: (written.append(path), parquet(self, path, *a, **k))[1])
    STRATEGIES[strategy](batch(spark), table)
    assert written == [table.path]


def test_files_follow_the_size_of_the_data(spark):
    """Many tasks that each hold all months leave one small file per month."""
    table = ParquetTable(new_location(spark, "t"), None, "day")
    rows = spark.range(0, 3000, 1, 30).select("id", F.date_add(F.lit(D(2024, 1, 1)), (F.col("id") % 90).cast("int")).alias("day"))
    writes.append(rows, table)
    assert len(spark.read.parquet(table.path).inputFiles()) == 3


def month_files(path):
    return {str(p): p.stat().st_mtime_ns for p in Path(path.removeprefix("file:")).glob("*_month=*/*.parquet")}


def test_merges_laid_beside_the_months_read_like_rewritten_ones(spark):
    """Stored repeats stay unless a batch has their key; the newest batch wins; months are rewritten by settling only."""
    columns = (("id", "bigint"), ("day", "date"), ("cost", "double"), ("v", "string"))
    schema = "id bigint, day date, cost double, v string"
    keys = ["id", "day", "cost"]
    first = [(1, D(2024, 1, 2), 0.0, "a"), (2, D(2024, 1, 3), None, "b"), (2, D(2024, 1, 3), None, "c"), (3, None, 1.0, "d"),
             (4, D(2024, 3, 1), 1.0, "e"), (4, D(2024, 3, 1), 1.0, "e")]
    batches = [[(1, D(2024, 1, 2), -0.0, "f"), (5, D(2024, 2, 1), 1.0, "g")], [], [(1, D(2024, 1, 2), 0.0, "h"), (3, None, 1.0, "i")],
               [(2, D(2024, 1, 3), None, "j")]]
    tables = [ParquetTable(new_location(spark, "merged"), columns, "day", "day_month") for _ in range(2)]
    for table in tables:
        writes.create_replace(spark.createDataFrame(first, schema), table)
    files = month_files(tables[1].path)
    for batch in batches:
        for table, rewrite in zip(tables, (True, False)):
            writes.merge(spark.createDataFrame(batch, schema), table, keys, rewrite=rewrite)
        assert values(spark, tables[0]) == values(spark, tables[1])
    assert files and month_files(tables[1].path) == files
    with pytest.raises(writes.WriteRefused):
        twice = [(9, D(2024, 1, 2), 0.0, "x"), (9, D(2024, 1, 2), -0.0, "y")]
        writes.merge(spark.createDataFrame(twice, schema), tables[1], keys, rewrite=False)
    january = tables[1].read_months(spark, "2024-01-01", "2024-02-01")
    assert sorted(r.v for r in january.collect()) == ["h", "j"]
    writes.append(spark.createDataFrame([(1, D(2024, 1, 2), 0.0, "k")], schema), tables[1])
    assert tables[1].unsettled_merges(spark) is None
    assert values(spark, tables[1]) == sorted([*values(spark, tables[0]), "k"])
