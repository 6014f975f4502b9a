"""tidewater: incremental ELT on time-stamped records, expressed as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - scans of tables, source files, seeds and remote downloads
* ``functions`` - column-level helpers (trip keys, window bounds, NaN handling)
* ``operators`` - DataFrame -> DataFrame transforms (normalise, filter, dedup, enrich,
  roll up, quality checks)
* ``sinks``     - write strategies on Parquet tables (append, window replace, merge, ...)
* ``plans``     - the taxi-trip pipeline and its audits, composed from the above
* ``streaming`` - Structured Streaming versions of ingestion, staging and monitoring
"""

__version__ = "0.1.0"
