from comparison import assert_same_rows

from tidewater.plans import assets
from tidewater.session import new_location
from tidewater.sinks.table import ParquetTable


def test_python_asset_matches_sql(spark, odd):
    assert_same_rows(assets.run_python_asset_job(spark, odd), odd, assets.RUN_PYTHON_ASSET_SQL)


def test_asset_from_list_of_dicts(spark):
    table = ParquetTable(new_location(spark, "asset"))
    rows = [{"id": 1, "v": "a"}, {"id": 2, "v": "b"}]
    out = assets.materialize(spark, lambda s: rows, table, "append")
    out = assets.materialize(spark, lambda s: rows[:1], table, "append")
    assert sorted(r.v for r in out.collect()) == ["a", "a", "b"]
    out = assets.materialize(spark, lambda s: rows[:1], table, "append", full_refresh=True)
    assert [r.v for r in out.collect()] == ["a"]


def test_view_asset_follows_its_table(spark):
    table = ParquetTable(new_location(spark, "asset"))
    assets.materialize(spark, lambda s: [{"id": 1}], table)
    view = assets.materialize(spark, lambda s: f"SELECT id + 1 AS next FROM parquet.`{table.path}`", "next_ids", "view")
    assert [r.next for r in view.collect()] == [2]
    assets.materialize(spark, lambda s: [{"id": 5}], table, "append")
    assert sorted(r.next for r in spark.table("next_ids").collect()) == [2, 6]
    spark.sql("DROP VIEW next_ids")


def test_query_layers_matches_sql(spark, odd):
    assert_same_rows(assets.query_layers_sql_job(spark, odd), odd, assets.QUERY_LAYERS_SQL)
    assert spark.table("staging_trips").count() == spark.read.parquet(f"{odd}/staged_trips.parquet").count()


def test_stored_tables_of_the_same_names_stay(spark, odd):
    spark.sql("CREATE DATABASE IF NOT EXISTS staging")
    spark.range(3).write.mode("overwrite").saveAsTable("staging.trips")
    assets.query_layers_sql_job(spark, odd).collect()
    assert spark.table("staging.trips").count() == 3
    spark.sql("DROP DATABASE staging CASCADE")
