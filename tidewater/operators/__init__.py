"""DataFrame -> DataFrame transforms: schema normalisation, filters, version ranking and
keep-latest dedup, lookup enrichment, rollups and data-quality checks."""
