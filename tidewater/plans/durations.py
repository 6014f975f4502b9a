"""Estimate how long trips take before they start, from the trips of the past.

The model is a table of median durations for groups of past trips, from fine groups (same route,
similar distance) to coarse ones (similar distance, any route).  A trip takes the median of the
finest group that holds enough past trips, so rare routes borrow from similar trips.  Medians
ignore the few trips whose meter ran for days or backwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.bounds import in_window, timestamp_literal
from tidewater.functions.values import wall_micros
from tidewater.plans.tripschema import TRIP_KEY
from tidewater.sources.tables import read_table

#: Groups of trips from fine to coarse; the last holds all.
GROUPINGS = (
    ("pickup_location_id", "dropoff_location_id", "distance_class"),
    ("pickup_location_id", "hours", "distance_class"),
    ("hours", "distance_class"),
    ("distance_class",),
    (),
)
#: Past trips that a group needs before its median counts.
LEAST_TRIPS = 50
#: Shortest and longest duration, in minutes, to learn from and to estimate; and the estimate
#: where there are no past trips at all.
SHORTEST, LONGEST, UNKNOWN = 0.5, 300.0, 12.0


def trip_minutes() -> Column:
    """Minutes from pickup to dropoff, negative if the dropoff is earlier."""
    return (wall_micros("dropoff_datetime") - wall_micros("pickup_datetime")) / 60_000_000


def _with_groups(trips: DataFrame) -> DataFrame:
    """Classes of distance grow with it, and times of day come in blocks of three hours."""
    miles = F.when((F.col("trip_distance") > 0) & (F.col("trip_distance") < 500), F.col("trip_distance"))
    return trips.withColumns(
        {
            "distance_class": F.round(4 * F.sqrt(miles)).cast("int"),
            "hours": F.floor(F.hour("pickup_datetime") / 3).cast("int"),
        }
    )


def duration_model(trips: DataFrame, groupings: Sequence[Sequence[str]] = GROUPINGS) -> list[DataFrame]:
    """Median minutes per group of past trips, one table for each grouping.

    Medians are approximate, from sketches that combine before the shuffle, so a group that holds
    most of the trips is no burden to one task.
    """
    past = _with_groups(trips).withColumn("minutes", trip_minutes()).where(F.col("minutes").between(SHORTEST, LONGEST))
    median = F.percentile_approx("minutes", 0.5, 10_000)
    return [past.groupBy(*g).agg(median.alias("median"), F.count(F.lit(1)).alias("trips")) for g in groupings]


def estimate_minutes(trips: DataFrame, model: Sequence[DataFrame], groupings: Sequence[Sequence[str]] = GROUPINGS) -> DataFrame:
    """Trips with ``estimated_minutes``, from what is known before they start; always above 0.

    Trips alike in route, distance and time get the same estimate.  A missing or implausible
    distance forms a class of its own.
    """
    rows, found = _with_groups(trips), []
    for level, (medians, grouping) in enumerate(zip(model, groupings)):
        least = LEAST_TRIPS if grouping else 1
        name = f"median_{level}"
        known = medians.where(F.col("trips") >= least).select(*[F.col(c).alias(f"of_{c}") for c in grouping], F.col("median").alias(name))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in grouping], F.lit(True))
        rows = rows.join(known, same, "left").drop(*[f"of_{c}" for c in grouping])
        found.append(name)
    return rows.withColumn("estimated_minutes", F.coalesce(*found, F.lit(UNKNOWN))).select(*trips.columns, "estimated_minutes")


ESTIMATED_START = "2024-03-01"
ESTIMATED_END = "2024-04-01"


def estimate_trip_minutes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Durations of March 2024 as estimated from the trips before, beside the real ones."""
    staged = read_table(spark, folder, "staged_trips")
    model = duration_model(staged.where(F.col("pickup_datetime") < timestamp_literal(ESTIMATED_START)))
    coming = staged.where(in_window("pickup_datetime", ESTIMATED_START, ESTIMATED_END))
    return estimate_minutes(coming, model).select(*TRIP_KEY, "taxi_type", trip_minutes().alias("actual_minutes"), "estimated_minutes")
