"""Parquet tables partitioned by month and the write strategies that maintain them."""
