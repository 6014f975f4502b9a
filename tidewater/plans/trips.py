"""The trip pipeline's transforms: staging (clean, keep latest, label) and the daily report.

Both are pure ``DataFrame -> DataFrame`` functions; the layer runs in
``tidewater.plans.layers`` decide where their output is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.bounds import in_window
from tidewater.functions.values import nan_to_null
from tidewater.operators.dedup import keep_latest, version_order
from tidewater.operators.enrich import enrich
from tidewater.operators.filters import non_negative_pred
from tidewater.operators.rollup import daily_rollup
from tidewater.plans.tripschema import STAGED_NAMES, TRIP_KEY, UNKNOWN_PAYMENT

# Staged columns other than the key, in output order: the tie-break between versions
# loaded at the same instant (payment_type_name follows from payment_type).
STAGE_TIEBREAK = tuple(
    c for c in STAGED_NAMES if c not in TRIP_KEY and c not in ("payment_type_name", "row_number")
)


def stageable(raw: DataFrame, start, end) -> DataFrame:
    """Rows that pass staging's filters: pickup in ``[start, end)``, a dropoff, fare >= 0.

    Zero fares, negative tips, totals and distances, NULL passengers and dropoffs
    before pickups all stay.  NULL and NaN fares fail.
    """
    return raw.where(
        in_window("pickup_datetime", start, end)
        & F.col("dropoff_datetime").isNotNull()
        & non_negative_pred(["fare_amount"])
    )


def _candidates(raw: DataFrame, start, end, *more: str) -> DataFrame:
    """The rows that pass staging's filters, with the columns that staging takes over."""
    return stageable(raw, start, end).select(
        "vendor_id",
        *TRIP_KEY,
        nan_to_null("passenger_count").cast("bigint").alias("passenger_count"),
        "trip_distance",
        "payment_type",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "total_amount",
        "taxi_type",
        "extracted_at",
        *more,
    )


def label_payments(latest: DataFrame, lookup: DataFrame, *more: str) -> DataFrame:
    """Staging rows from the kept versions: their payment code gets its name, or 'unknown'."""
    labelled = enrich(
        latest,
        lookup,
        "payment_type",
        "payment_type_id",
        {"payment_type_name": "payment_type_name"},
        {"payment_type_name": UNKNOWN_PAYMENT},
    )
    return labelled.select(
        *[c for c in STAGED_NAMES if c != "row_number"], F.lit(1).cast("bigint").alias("row_number"), *more
    )


def stage_trips(
    raw: DataFrame, lookup: DataFrame, start, end, per_load: bool = False, with_load_time: bool = False
) -> DataFrame:
    """Staging rows for the window ``[start, end)``.

    Filter, then keep the newest load of every trip key (ties by the other output
    columns, NULLs last), then label the payment code from the lookup ('unknown' for a
    NULL or unlisted code).  Filters come first: every filtered column is part of the
    key, so the order cannot change which version wins, and the filters reach the scan.

    With ``per_load`` every load is staged on its own (the load time joins the key) and
    ``extracted_at`` is kept, so all loads of a fold are staged by one job;
    ``with_load_time`` keeps the kept version's ``extracted_at`` as a last column.
    """
    keys = (*TRIP_KEY, "extracted_at") if per_load else TRIP_KEY
    latest = keep_latest(_candidates(raw, start, end), keys, "extracted_at", STAGE_TIEBREAK)
    return label_payments(latest, lookup, *(["extracted_at"] if per_load or with_load_time else []))


def newest_by_step(raw: DataFrame, start, end, step: str) -> DataFrame:
    """The versions that staging keeps after any step, when rows arrive in numbered steps.

    A version is the newest of its trip from its own ``step`` on, until the first step that brings a
    newer one (``until``, NULL if none does).  The rows after step n, ``step <= n`` and ``until``
    later or NULL, are those that :func:`stage_trips` keeps of all rows up to step n, without
    the payment names.  They are dealt by ranges of pickup time.
    """
    # First one row per trip and step, so that a trip with very many rows does not reach one task as a whole.
    kept = keep_latest(_candidates(raw, start, end, step), (*TRIP_KEY, step), "extracted_at", STAGE_TIEBREAK)
    # The fare is left out of the ranges: 0.0 and -0.0 are one key, but could lie in two ranges.
    dealt = kept.repartitionByRange(*[c for c in TRIP_KEY if c != "fare_amount"])
    newer = Window.partitionBy(*TRIP_KEY).orderBy(*version_order("extracted_at", STAGE_TIEBREAK))
    until = F.min(step).over(newer.rowsBetween(Window.unboundedPreceding, -1))
    return dealt.withColumn("until", until).where(F.col("until").isNull() | (F.col("until") > F.col(step)))


def trips_report(staged: DataFrame, start=None, end=None) -> DataFrame:
    """Daily report: trips and money per pickup date, taxi type and payment name.

    Every staged row counts as it is.  Sums and means skip NULLs (all NULL gives NULL);
    no rounding.  A trip belongs to its pickup day even if it ends later.
    """
    rows = staged if start is None else staged.where(in_window("pickup_datetime", start, end))
    return daily_rollup(
        rows,
        "pickup_datetime",
        "pickup_date",
        ["taxi_type", "payment_type_name"],
        [
            F.count(F.lit(1)).cast("bigint").alias("trip_count"),
            F.sum("passenger_count").cast("bigint").alias("total_passengers"),
            F.sum("trip_distance").alias("total_distance"),
            F.sum("fare_amount").alias("total_fare_amount"),
            F.sum("tip_amount").alias("total_tip_amount"),
            F.sum("total_amount").alias("total_amount"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.avg("fare_amount").alias("avg_fare_amount"),
        ],
    )
