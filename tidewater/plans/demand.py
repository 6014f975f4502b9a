"""Forecast how many pickups every zone has in every hour to come, from the trips of the past.

A zone's forecast is its level, in trips a day, times the share of the hour of the day and a
factor for the weekday at that hour.  Levels follow recent trips; a zone's part in them is
learned from a longer time, since most zones see few trips.  A zone with many trips has a daily
course of its own, and one with few follows the course of all zones.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.bounds import as_naive, in_window, timestamp_literal
from tidewater.plans.tripschema import TRIP_KEY
from tidewater.sources.tables import read_table

#: Days before the forecast that set the level of all trips, and the zones' parts in it.
LEVEL_DAYS, SHARE_DAYS = 56, 364
#: Trips by which the common daily course counts in a zone's own, and an even week in the weekdays'.
COMMON_TRIPS, EVEN_TRIPS = 300, 200

ZONE = "pickup_location_id"


def _hour_start(column: str) -> Column:
    parts = [f(column) for f in (F.year, F.month, F.day, F.hour)]
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Trips per zone and hour; repeated rows of a trip count once, and trips without a zone or time not at all."""
    once = trips.where(F.col(ZONE).isNotNull() & F.col("pickup_datetime").isNotNull()).select(*TRIP_KEY, "taxi_type").distinct()
    return once.groupBy(ZONE, _hour_start("pickup_datetime").alias("pickup_hour")).agg(F.count(F.lit(1)).alias("pickups"))


def forecast_pickups(hourly: DataFrame, start, end) -> DataFrame:
    """Expected pickups for every zone of ``hourly`` with trips before ``start``, and every hour of ``[start, end)``.

    ``start`` is a midnight and ``end`` a full hour.  Only hours before ``start`` are learned from.  A zone without trips in the
    last year gets 0.  Everything past the first sum is as small as zones times hours of the day.
    """
    first, last = as_naive(start), as_naive(end)
    past = hourly.where(F.col("pickup_hour") < timestamp_literal(first))
    age = F.datediff(F.lit(first.date()), F.col("pickup_hour").cast("date"))
    hour, weekday = F.hour("pickup_hour").alias("hour"), F.weekday("pickup_hour").alias("weekday")
    recent = F.when(age <= LEVEL_DAYS, F.col("pickups")).otherwise(0)
    shared = F.when(age <= SHARE_DAYS, F.col("pickups")).otherwise(0)
    cells = past.groupBy(ZONE, hour, weekday).agg(F.sum(recent).alias("recent"), F.sum(shared).alias("trips"), F.max(F.when(age <= SHARE_DAYS, age)).alias("age"))

    # At most 24 x 7 rows: the week that all zones share.
    week = cells.groupBy("hour", "weekday").agg(F.sum("recent").alias("recent"), F.sum("trips").alias("trips"), F.max("age").alias("age")).collect()
    trips = sum(r.trips for r in week)
    # A history shorter than the level's days is no reason to forecast less.
    learned = max((r.age for r in week if r.age), default=1)
    level = sum(r.recent for r in week) / min(LEVEL_DAYS, learned)
    # How many of the days learned from are Mondays, and so on.
    days = Counter((first.date() - dt.timedelta(days=a)).weekday() for a in range(1, learned + 1))
    of_hour = {h: sum(r.trips for r in week if r.hour == h) for h in range(24)}
    at = {(r.hour, r.weekday): r.trips for r in week}
    course = [
        (h, d, of_hour[h] / max(trips, 1), (at.get((h, d), 0) + EVEN_TRIPS / 7) / (of_hour[h] * days[d] / learned + EVEN_TRIPS / 7))
        for h in range(24)
        for d in range(7)
    ]
    common = hourly.sparkSession.createDataFrame(course, "hour int, weekday int, common_share double, weekday_factor double")

    own = cells.groupBy(ZONE, "hour").agg(F.sum("trips").alias("at_hour"))
    last_hour = last - dt.timedelta(hours=1)
    hours = F.sequence(timestamp_literal(first), timestamp_literal(last_hour), F.expr("INTERVAL 1 HOUR"))
    coming = cells.groupBy(ZONE).agg(F.sum("trips").alias("of_zone")).select(ZONE, "of_zone", F.explode(hours).alias("pickup_hour"))
    share = (F.coalesce("at_hour", F.lit(0)) + COMMON_TRIPS * F.col("common_share")) / (F.col("of_zone") + COMMON_TRIPS)
    expected = F.lit(level / max(trips, 1)) * F.col("of_zone") * share * F.col("weekday_factor")
    return (
        coming.withColumns({"hour": F.hour("pickup_hour"), "weekday": F.weekday("pickup_hour")})
        .join(F.broadcast(common), ["hour", "weekday"])
        .join(own, [ZONE, "hour"], "left")
        .select(ZONE, "pickup_hour", expected.alias("forecast_pickups"))
    )


FORECAST_START = "2024-03-01"
FORECAST_END = "2024-04-01"


def forecast_zone_pickups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone and hour of March 2024 as forecast from the trips before, beside the real ones."""
    hourly = hourly_pickups(read_table(spark, folder, "staged_trips"))
    forecast = forecast_pickups(hourly, FORECAST_START, FORECAST_END)
    actual = hourly.where(in_window("pickup_hour", FORECAST_START, FORECAST_END))
    return forecast.join(actual, [ZONE, "pickup_hour"], "left").select(
        ZONE, "pickup_hour", F.coalesce("pickups", F.lit(0)).cast("long").alias("actual_pickups"), "forecast_pickups"
    )
