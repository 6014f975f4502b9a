"""Reports on the history of trips: revenue, versions, restatements, refunds and fleet peaks.

As elsewhere, each ``*_job(spark, folder)`` reads stored tables from ``folder`` and the SQL
constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.bounds import in_window
from tidewater.functions.values import nan_to_null
from tidewater.operators.dedup import keep_latest
from tidewater.plans.staging_jobs import RAW_TIEBREAK, staged_sql
from tidewater.plans.trips import STAGE_TIEBREAK, stage_trips, stageable
from tidewater.plans.tripschema import RAW_COLUMNS, SPAN_END, SPAN_START, TRIP_KEY
from tidewater.session import new_location
from tidewater.sinks import writes
from tidewater.sinks.table import ParquetTable
from tidewater.sources.tables import read_table

_KEY_SQL = ", ".join(TRIP_KEY)


# ---------------------------------------------------------------------------- revenue


def monthly_revenue_summary(staged: DataFrame) -> DataFrame:
    """Trips and revenue per month, with subtotals, against last month and last year.

    Rows are per month, taxi type and payment name; per month and taxi type (payment NULL);
    and per month (both NULL).  The trips are aggregated once; subtotals add up those few rows.
    """
    cells = staged.groupBy(
        F.trunc(F.col("pickup_datetime").cast("date"), "MM").alias("pickup_month"), "taxi_type", "payment_type_name"
    ).agg(F.count("*").alias("trips"), F.sum(nan_to_null("total_amount")).alias("amount"))
    totals = (
        cells.rollup("pickup_month", "taxi_type", "payment_type_name")
        .agg(
            F.grouping_id().alias("level"),
            F.sum("trips").alias("trip_count"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        )
        .where("level < 7")  # all months together
        .withColumn("month", F.year("pickup_month") * 12 + F.month("pickup_month"))
    )
    same_group = Window.partitionBy("level", "taxi_type", "payment_type_name").orderBy("month")

    def against(months: int):
        earlier = F.max("total_amount").over(same_group.rangeBetween(-months, -months))
        return F.when(earlier > 0, F.col("total_amount") / earlier)

    return totals.select(
        "pickup_month",
        "taxi_type",
        "payment_type_name",
        "trip_count",
        "total_amount",
        against(1).alias("vs_last_month"),
        against(12).alias("vs_last_year"),
    )


def monthly_revenue_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of the trips that staging keeps for the whole span."""
    raw, lookup = read_table(spark, folder, "ingested_trips"), read_table(spark, folder, "payment_types")
    return monthly_revenue_summary(stage_trips(raw, lookup, SPAN_START, SPAN_END))


MONTHLY_REVENUE_SUMMARY_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS m, taxi_type AS t, payment_type_name AS p,
         CASE WHEN NOT isnan(total_amount) THEN total_amount END AS amount
  FROM ({staged_sql(SPAN_START, SPAN_END)})
), g AS (
  SELECT 0 AS level, m, t, p, COUNT(*) AS n, COALESCE(SUM(amount), 0) AS total FROM s GROUP BY m, t, p
  UNION ALL SELECT 1, m, t, NULL, COUNT(*), COALESCE(SUM(amount), 0) FROM s GROUP BY m, t
  UNION ALL SELECT 2, m, NULL, NULL, COUNT(*), COALESCE(SUM(amount), 0) FROM s GROUP BY m
)
SELECT g.m, g.t, g.p, g.n, g.total,
       CASE WHEN l.total > 0 THEN g.total / l.total END, CASE WHEN y.total > 0 THEN g.total / y.total END
FROM g
LEFT JOIN g l ON l.level = g.level AND l.m = g.m - INTERVAL 1 MONTH
  AND l.t IS NOT DISTINCT FROM g.t AND l.p IS NOT DISTINCT FROM g.p
LEFT JOIN g y ON y.level = g.level AND y.m = g.m - INTERVAL 1 YEAR
  AND y.t IS NOT DISTINCT FROM g.t AND y.p IS NOT DISTINCT FROM g.p
"""


# ---------------------------------------------------------------------------- versions

HISTORY_COLUMNS = (
    *((name, kind) for name, kind, _ in RAW_COLUMNS if name != "extracted_at"),
    ("version", "bigint"),
    ("valid_from", "timestamp_ntz"),
    ("valid_to", "timestamp_ntz"),
)


def trip_version_history(raw: DataFrame) -> DataFrame:
    """Every trip's versions, numbered in load order, with the time each was valid.

    A load that repeats the version before it adds none.  The last version stays valid
    (``valid_to`` NULL), also when later loads lack the trip.
    """
    versions = keep_latest(raw, [*TRIP_KEY, "extracted_at"], "extracted_at", RAW_TIEBREAK)
    by_load = Window.partitionBy(*TRIP_KEY).orderBy("extracted_at")
    values = F.struct(*RAW_TIEBREAK)
    changed = versions.withColumn("changed", ~F.lag(values).over(by_load).eqNullSafe(values)).where("changed")
    history = changed.select(
        "*",
        F.row_number().over(by_load).alias("version"),
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(by_load).alias("valid_to"),
    )
    return history.select(*[name for name, _ in HISTORY_COLUMNS])


def trip_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the version history of the ingestion table, by pickup month, and return it."""
    table = ParquetTable(new_location(spark, "trip-history"), HISTORY_COLUMNS, partition_of="pickup_datetime")
    writes.create_replace(trip_version_history(read_table(spark, folder, "ingested_trips")), table)
    return table.read(spark)


TRIP_VERSION_HISTORY_SQL = f"""
WITH picked AS (
  SELECT *, row({", ".join(RAW_TIEBREAK)}) AS content FROM ingested_trips
  QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL}, extracted_at
                             ORDER BY {", ".join(f"{c} NULLS LAST" for c in RAW_TIEBREAK)}) = 1
), changed AS (
  SELECT * FROM picked
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY {_KEY_SQL} ORDER BY extracted_at)
)
SELECT {", ".join(name for name, _ in HISTORY_COLUMNS[:-3])},
       row_number() OVER w AS version, extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY {_KEY_SQL} ORDER BY extracted_at)
"""


# ---------------------------------------------------------------------------- restatements


def report_restatements(raw: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """How each day's trips and revenue changed from month to month, as later loads arrived.

    A month's newest version of a trip takes the place of the one that stood before it, so
    it adds its own amount and takes the old one back.  Only these changes are added up; no
    month's state is staged again.
    """
    loaded = stageable(raw, start, end).where("extracted_at is not null").select(
        *TRIP_KEY,
        *[c for c in STAGE_TIEBREAK if c != "passenger_count"],
        nan_to_null("passenger_count").cast("bigint").alias("passenger_count"),
        "extracted_at",
        F.trunc(F.col("extracted_at").cast("date"), "MM").alias("as_of_month"),
    )
    newest = keep_latest(loaded, [*TRIP_KEY, "as_of_month"], "extracted_at", STAGE_TIEBREAK)
    amount = F.coalesce(nan_to_null("total_amount"), F.lit(0.0))
    added = F.struct("taxi_type", F.lit(1).alias("trips"), amount.alias("amount"))
    before = F.lag(added).over(Window.partitionBy(*TRIP_KEY).orderBy("as_of_month"))
    removed = F.struct("before.taxi_type", F.lit(-1).alias("trips"), (-F.col("before.amount")).alias("amount"))
    changes = (
        newest.withColumn("before", before)
        .select(
            F.col("pickup_datetime").cast("date").alias("pickup_date"),
            "as_of_month",
            F.inline(F.when(F.col("before").isNull(), F.array(added)).otherwise(F.array(added, removed))),
        )
        .groupBy("pickup_date", "taxi_type", "as_of_month")
        .agg(F.sum("trips").alias("trips"), F.sum("amount").alias("amount"))
    )
    by_day = Window.partitionBy("pickup_date", "taxi_type").orderBy("as_of_month")  # one row per month
    states = changes.select(
        "pickup_date",
        "taxi_type",
        "as_of_month",
        F.sum("trips").over(by_day).alias("trip_count"),
        (F.round(F.sum("amount").over(by_day), 2) + 0.0).alias("revenue"),
    )
    return states.select(
        "*",
        (F.col("trip_count") - F.lag("trip_count", 1, 0).over(by_day)).alias("count_change"),
        F.round(F.col("revenue") - F.lag("revenue", 1, 0.0).over(by_day), 2).alias("revenue_change"),
    ).where("count_change <> 0 or revenue_change <> 0")


def report_restatements_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_restatements(read_table(spark, folder, "ingested_trips"))


REPORT_RESTATEMENTS_SQL = f"""
WITH t AS (
  SELECT * REPLACE (CAST(trunc(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END) AS BIGINT) AS passenger_count)
  FROM ingested_trips
  WHERE pickup_datetime >= '{SPAN_START}' AND pickup_datetime < '{SPAN_END}'
    AND dropoff_datetime IS NOT NULL AND fare_amount >= 0 AND NOT isnan(fare_amount)
), months AS (SELECT DISTINCT date_trunc('month', extracted_at) AS m FROM t WHERE extracted_at IS NOT NULL
), standing AS (
  SELECT m, CAST(pickup_datetime AS DATE) AS d, taxi_type, total_amount
  FROM months JOIN t ON extracted_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, {_KEY_SQL}
    ORDER BY extracted_at DESC, {", ".join(f"{c} NULLS LAST" for c in STAGE_TIEBREAK)}) = 1
), states AS (
  SELECT days.d, days.taxi_type, months.m, COUNT(s.m) AS n,
         round(COALESCE(SUM(s.total_amount) FILTER (WHERE NOT isnan(s.total_amount)), 0), 2) AS r
  FROM months CROSS JOIN (SELECT DISTINCT d, taxi_type FROM standing) days
  LEFT JOIN standing s ON s.m = months.m AND s.d = days.d AND s.taxi_type IS NOT DISTINCT FROM days.taxi_type
  GROUP BY ALL
), changes AS (
  SELECT *, n - lag(n, 1, 0) OVER w AS dn, round(r - lag(r, 1, 0) OVER w, 2) AS dr
  FROM states WINDOW w AS (PARTITION BY d, taxi_type ORDER BY m)
)
SELECT d AS pickup_date, taxi_type, CAST(m AS DATE) AS as_of_month, n AS trip_count, r AS revenue,
       dn AS count_change, dr AS revenue_change
FROM changes WHERE dn <> 0 OR dr <> 0
"""


# ---------------------------------------------------------------------------- settled revenue

_RIDE = ("taxi_type", *[c for c in TRIP_KEY if c != "fare_amount"])


def settled_revenue_report(raw: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """What rides earned per day and taxi type, refunds deducted, beside the staged revenue.

    A corrected fare is a new trip to staging, so both count there.  Here only the latest load
    of a ride's charges counts, and the latest of its refunds (negative fares).
    """
    whole = nan_to_null("passenger_count").cast("bigint")
    fares = raw.where(
        in_window("pickup_datetime", start, end)
        & F.col("dropoff_datetime").isNotNull()
        & nan_to_null("fare_amount").isNotNull()
    ).select(*TRIP_KEY, *[whole.alias(c) if c == "passenger_count" else c for c in STAGE_TIEBREAK], "extracted_at")
    fares = fares.withColumn("refund", F.col("fare_amount") < 0)
    latest_load = F.max("extracted_at").over(Window.partitionBy(*_RIDE, "refund"))
    counting = (
        keep_latest(fares, [*_RIDE, "refund", "fare_amount"], "extracted_at", STAGE_TIEBREAK)
        .withColumn("latest_load", latest_load)
        .where(F.col("extracted_at").eqNullSafe(F.col("latest_load")))
    )
    day, amount, none = F.col("pickup_datetime").cast("date").alias("pickup_date"), nan_to_null("total_amount"), F.lit(0.0)
    rides = counting.groupBy(*_RIDE).agg(
        F.max((~F.col("refund")).cast("bigint")).alias("rides"),
        F.sum(F.when(~F.col("refund"), amount)).alias("charged"),
        F.sum(F.when(F.col("refund"), amount)).alias("refunded"),
    ).select(day, "taxi_type", "rides", "charged", "refunded", none.alias("reported"))
    trips = keep_latest(fares.where("not refund"), TRIP_KEY, "extracted_at", STAGE_TIEBREAK).select(
        day, "taxi_type", F.lit(0).cast("bigint").alias("rides"), none.alias("charged"), none.alias("refunded"), amount.alias("reported")
    )

    def cents(value):
        return F.round(F.coalesce(value, none), 2) + none

    return rides.union(trips).groupBy("pickup_date", "taxi_type").agg(
        F.sum("rides").alias("rides"),
        cents(F.sum("charged")).alias("charged"),
        cents(F.sum("refunded")).alias("refunded"),
        cents(F.coalesce(F.sum("charged"), none) + F.coalesce(F.sum("refunded"), none)).alias("settled"),
        cents(F.sum("reported")).alias("reported"),
    )


def settled_revenue_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return settled_revenue_report(read_table(spark, folder, "ingested_trips"))


SETTLED_REVENUE_REPORT_SQL = f"""
WITH t AS (
  SELECT * REPLACE (CAST(trunc(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END) AS BIGINT) AS passenger_count,
                    CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount),
         total_amount AS amount_order, CAST(pickup_datetime AS DATE) AS d, fare_amount < 0 AS refund
  FROM ingested_trips
  WHERE pickup_datetime >= '{SPAN_START}' AND pickup_datetime < '{SPAN_END}'
    AND dropoff_datetime IS NOT NULL AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
), last_load AS (
  SELECT * FROM t QUALIFY rank() OVER (PARTITION BY {", ".join(_RIDE)}, refund ORDER BY extracted_at DESC NULLS LAST) = 1
), counting AS (
  SELECT * FROM last_load QUALIFY row_number() OVER (PARTITION BY {", ".join(_RIDE)}, fare_amount
    ORDER BY {", ".join(f"{c} NULLS LAST" for c in STAGE_TIEBREAK).replace("total_amount", "amount_order")}) = 1
), trips AS (
  SELECT * FROM t WHERE NOT refund QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY extracted_at DESC NULLS LAST,
    {", ".join(f"{c} NULLS LAST" for c in STAGE_TIEBREAK).replace("total_amount", "amount_order")}) = 1
), reported AS (SELECT d, taxi_type, SUM(total_amount) AS r FROM trips GROUP BY ALL
), earned AS (
  SELECT d, taxi_type,
    COUNT(DISTINCT row({", ".join(_RIDE)})) FILTER (WHERE NOT refund) AS rides,
    COALESCE(SUM(total_amount) FILTER (WHERE NOT refund), 0) AS c, COALESCE(SUM(total_amount) FILTER (WHERE refund), 0) AS b
  FROM counting GROUP BY ALL
)
SELECT e.d AS pickup_date, e.taxi_type, rides, round(c, 2) AS charged, round(b, 2) AS refunded,
       round(c + b, 2) AS settled, round(COALESCE(r, 0), 2) AS reported
FROM earned e LEFT JOIN reported p ON p.d = e.d AND p.taxi_type IS NOT DISTINCT FROM e.taxi_type
"""


# ---------------------------------------------------------------------------- fleet


def peak_trips_under_way(staged: DataFrame) -> DataFrame:
    """Per day and taxi type the most trips under way at once, and when that was first so.

    Trips only change the count where they start and end.  Changes are added up per moment,
    then within each day, on top of what the days before left over.  So no task counts
    through more than one day, and long trips are not repeated for every day they touch.
    """
    trips = staged.select("taxi_type", *TRIP_KEY).distinct().where("pickup_datetime < dropoff_datetime")

    def change(at, n: int):
        return F.struct(at.alias("at"), F.lit(n).alias("n"))

    def midnight(at):
        return at.cast("date").cast("timestamp_ntz")

    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    changes = (
        trips.select(
            "taxi_type",
            F.inline(F.array(change(start, 1), change(end, -1), change(midnight(start), 0), change(midnight(end), 0))),
        )
        .groupBy("taxi_type", "at")
        .agg(F.sum("n").alias("n"))
        .withColumn("day", F.col("at").cast("date"))
    )
    within_day = Window.partitionBy("taxi_type", "day").orderBy("at")
    by_day = Window.partitionBy("taxi_type").orderBy("day")  # one row per day
    days = (
        changes.withColumn("trips", F.sum("n").over(within_day))
        .groupBy("taxi_type", "day")
        .agg(
            F.sum("n").alias("n"),
            F.max("trips").alias("most"),
            F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_start"),
        )
        .withColumn("left_over", F.sum("n").over(by_day))
        .withColumn("next_day", F.lead("day").over(by_day))
    )
    peak = F.col("most") + F.col("left_over") - F.col("n")  # on top of what the day began with
    busy = days.select("day", "taxi_type", peak.alias("peak_trips"), "peak_start").where("peak_trips > 0")
    between = F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))
    quiet = (  # days on which no trip starts or ends, but some go on
        days.where("left_over > 0 and datediff(next_day, day) > 1")
        .select(F.explode(between).alias("day"), "taxi_type", F.col("left_over").alias("peak_trips"))
        .withColumn("peak_start", midnight(F.col("day")))
    )
    return busy.unionByName(quiet)


def peak_trips_under_way_job(spark: SparkSession, folder: str) -> DataFrame:
    return peak_trips_under_way(read_table(spark, folder, "staged_trips"))


PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (
  SELECT taxi_type, pickup_datetime AS s, dropoff_datetime AS e
  FROM (SELECT DISTINCT taxi_type, {_KEY_SQL} FROM staged_trips) WHERE pickup_datetime < dropoff_datetime
), moments AS (
  SELECT taxi_type, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS moment FROM t
  UNION SELECT taxi_type, s FROM t
), counted AS (
  SELECT m.taxi_type, m.moment, COUNT(*) AS n
  FROM moments m JOIN t ON t.taxi_type IS NOT DISTINCT FROM m.taxi_type AND t.s <= m.moment AND t.e > m.moment
  GROUP BY ALL
)
SELECT CAST(moment AS DATE) AS day, taxi_type, n AS peak_trips, moment AS peak_start FROM counted
QUALIFY row_number() OVER (PARTITION BY taxi_type, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""
