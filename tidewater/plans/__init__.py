"""The taxi-trip pipeline composed from the operators: ingestion, staging, the daily report,
window runs and backfills, audits, write-strategy jobs, SQL over the layers and Python assets."""
