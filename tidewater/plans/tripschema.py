"""Declared tables of the taxi-trip pipeline: columns, types, keys and descriptions."""

from __future__ import annotations

# Identity of a trip: trips carry no id, so these five columns are the deduplication,
# merge and audit key.  NULLs compare equal.  taxi_type and vendor_id are not part of it.
TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
)

# Ingestion layer: names after renaming and lower-casing, types as loaded.
RAW_COLUMNS = (
    ("vendor_id", "bigint", "Provider that supplied the record"),
    ("pickup_datetime", "timestamp_ntz", "Meter engaged, wall-clock time"),
    ("dropoff_datetime", "timestamp_ntz", "Meter disengaged, wall-clock time"),
    ("passenger_count", "double", "Passengers as reported by the driver"),
    ("trip_distance", "double", "Elapsed trip distance in miles"),
    ("rate_code_id", "double", "Final rate code at the end of the trip"),
    ("store_and_fwd_flag", "string", "Y when the record was held in vehicle memory"),
    ("pickup_location_id", "bigint", "Pickup taxi zone"),
    ("dropoff_location_id", "bigint", "Dropoff taxi zone"),
    ("payment_type", "bigint", "Payment method code"),
    ("fare_amount", "double", "Time-and-distance fare"),
    ("extra", "double", "Miscellaneous extras and surcharges"),
    ("mta_tax", "double", "MTA tax"),
    ("tip_amount", "double", "Tip amount"),
    ("tolls_amount", "double", "Tolls paid"),
    ("improvement_surcharge", "double", "Improvement surcharge"),
    ("total_amount", "double", "Total charged to passengers"),
    ("congestion_surcharge", "double", "Congestion surcharge"),
    ("airport_fee", "double", "Airport pickup fee (yellow only)"),
    ("ehail_fee", "double", "E-hail fee (green only)"),
    ("trip_type", "double", "Street hail or dispatch (green only)"),
    ("taxi_type", "string", "Source feed: yellow or green"),
    ("extracted_at", "timestamp_ntz", "Load time of the file the row came from"),
)
RAW_NAMES = tuple(n for n, _, _ in RAW_COLUMNS)
RAW_TYPES = {n: t for n, t, _ in RAW_COLUMNS}

# Columns the raw layer declares with a type; the rest pass through as loaded.
DECLARED_RAW = {
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
}

# Descriptions stored with the tables; columns that pass through undeclared have none.
RAW_COMMENTS = {n: text for n, _, text in RAW_COLUMNS if n in DECLARED_RAW or n in ("taxi_type", "extracted_at")}

STAGED_COLUMNS = (
    ("vendor_id", "bigint"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("pickup_location_id", "bigint"),
    ("dropoff_location_id", "bigint"),
    ("payment_type", "bigint"),
    ("payment_type_name", "string"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("total_amount", "double"),
    ("taxi_type", "string"),
    ("row_number", "bigint"),
)
STAGED_COMMENTS = {n: RAW_COMMENTS[n] for n, _ in STAGED_COLUMNS if n in RAW_COMMENTS} | {
    "payment_type_name": "Payment method, or unknown for a code without a name",
    "row_number": "Place among the versions of the trip, newest first; always 1 here",
}
STAGED_NAMES = tuple(n for n, _ in STAGED_COLUMNS)

REPORT_COLUMNS = (
    ("pickup_date", "date"),
    ("taxi_type", "string"),
    ("payment_type_name", "string"),
    ("trip_count", "bigint"),
    ("total_passengers", "bigint"),
    ("total_distance", "double"),
    ("total_fare_amount", "double"),
    ("total_tip_amount", "double"),
    ("total_amount", "double"),
    ("avg_trip_distance", "double"),
    ("avg_fare_amount", "double"),
)
REPORT_COMMENTS = {
    "pickup_date": "Day the trips began",
    "taxi_type": "Source feed: yellow or green",
    "payment_type_name": "Payment method of the trips",
    "trip_count": "Number of trips",
    "total_passengers": "Passengers carried",
    "total_distance": "Miles driven",
    "total_fare_amount": "Sum of the fares",
    "total_tip_amount": "Sum of the tips",
    "total_amount": "Sum charged to passengers",
    "avg_trip_distance": "Mean miles per trip",
    "avg_fare_amount": "Mean fare per trip",
}
REPORT_NAMES = tuple(n for n, _ in REPORT_COLUMNS)
REPORT_KEY = ("pickup_date", "taxi_type", "payment_type_name")

LOOKUP_COLUMNS = (("payment_type_id", "bigint"), ("payment_type_name", "string"))
LOOKUP_COMMENTS = {"payment_type_id": "Payment method code", "payment_type_name": "Name of the payment method"}

# Source-feed column names that the ingestion layer renames (exact case), applied before
# every name is lower-cased.
SOURCE_RENAMES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "RatecodeID": "rate_code_id",
    "VendorID": "vendor_id",
}

TAXI_TYPES = ("yellow", "green")
STORE_FLAGS = ("N", "Y")
UNKNOWN_PAYMENT = "unknown"

# Default backfill span of the trip data, [start, end).
SPAN_START = "2023-01-01"
SPAN_END = "2024-07-01"


def ddl(columns) -> str:
    """A Spark DDL schema string for a column list."""
    return ", ".join(f"`{c[0]}` {c[1]}" for c in columns)
