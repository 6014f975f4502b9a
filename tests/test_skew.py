"""Skew handling: one trip key holding a large share of the rows."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.dedup import keep_latest, number_versions, rank_versions

KEYS = ["k1", "k2"]


def _skewed(spark):
    # Made-up rows: key (1, NULL) holds 3000 of 3300 rows, with repeats and NULL tie-breaks.
    base = dt.datetime(2024, 1, 1)
    hot = spark.range(3000).select(
        F.lit(1).alias("k1"), F.lit(None).cast("string").alias("k2"),
        (F.lit(base) + F.expr("make_interval(0, 0, 0, 0, 0, 0, id % 97)")).cast("timestamp_ntz").alias("t"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 13).alias("v"),
    )
    cold = spark.range(300).select(
        (F.col("id") % 50 + 2).alias("k1"), F.lit("x").alias("k2"),
        F.lit(base).cast("timestamp_ntz").alias("t"), (F.col("id") % 7).alias("v"),
    )
    return hot.unionByName(cold)


def test_ranks_run_without_gaps(spark):
    ranked = rank_versions(_skewed(spark), KEYS, "t", ["v"])
    per_key = ranked.groupBy(KEYS).agg(
        F.min("row_number").alias("lo"), F.max("row_number").alias("hi"),
        F.count("*").alias("n"), F.countDistinct("row_number").alias("d"),
    )
    assert ranked.count() == 3300 and per_key.where("lo != 1 OR hi != n OR d != n").count() == 0


def test_a_large_key_is_numbered_by_many_tasks(spark):
    df = _skewed(spark).repartition(6)
    df = df.unionByName(df.where("k1 = 1 AND v = 3")).withColumn("more", F.lit("x"))  # exact repeats
    got = number_versions(df, KEYS, "t", ["v"])
    want = rank_versions(df, KEYS, "t", ["v"])
    assert got.columns == want.columns and got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert number_versions(df.limit(0), KEYS, "t", ["v"]).collect() == []
    hot = spark.read.parquet(*got.inputFiles()).where("k1 = 1").groupBy("__range").count()
    assert hot.count() >= 6 and hot.agg(F.max("count")).first()[0] < 1500


def test_keep_latest_limits_rows_before_the_shuffle(spark):
    df = _skewed(spark)
    plan = keep_latest(df, KEYS, "t", ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert keep_latest(df, KEYS, "t", ["v"]).where("k1 = 1").count() == 1
