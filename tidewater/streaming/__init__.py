"""Structured Streaming versions of ingestion, keep-latest staging, the daily report and
load monitoring, all restartable from their checkpoints."""
