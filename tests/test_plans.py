"""Physical-plan properties the pipeline relies on at scale."""

from pyspark.sql import functions as F

from tidewater.operators.enrich import bounded_broadcast
from tidewater.plans.layers import Layers
from tidewater.plans.trips import stage_trips, trips_report
from tidewater.sinks import writes
from tidewater.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_plan(spark, small):
    staged = stage_trips(read_table(spark, small, "ingested_trips"), read_table(spark, small, "payment_types"),
                         "2024-01-01", "2024-02-01")
    p = plan(staged)
    assert "PushedFilters: [IsNotNull(pickup_datetime), IsNotNull(fare_amount), GreaterThanOrEqual(pickup_datetime" in p
    assert "WindowGroupLimit" in p
    assert "BroadcastHashJoin" in p
    assert p.count("Exchange hashpartitioning") == 1


def test_report_aggregates_map_side(spark, small):
    p = plan(trips_report(read_table(spark, small, "staged_trips")))
    assert "partial_count" in p and "partial_sum" in p


def test_window_reads_prune_month_partitions(spark, small):
    layers = Layers.fresh(spark)
    writes.create_replace(read_table(spark, small, "staged_trips"), layers.staging)
    p = plan(layers.staging.read_months(spark, "2024-01-01", "2024-02-01"))
    assert "PartitionFilters: [isnotnull(pickup_month" in p and "2024-01-01" in p


def test_broadcast_only_below_the_bound(spark, small):
    lookup = read_table(spark, small, "payment_types")
    big = spark.range(10).withColumnRenamed("id", "payment_type_id")
    trips = read_table(spark, small, "ingested_trips")
    assert "BroadcastHashJoin" in plan(trips.join(bounded_broadcast(lookup, max_rows=7), trips.payment_type == F.col("payment_type_id")))
    hinted = bounded_broadcast(big, max_rows=5)
    assert "ResolvedHint" not in hinted._jdf.queryExecution().analyzed().toString()
