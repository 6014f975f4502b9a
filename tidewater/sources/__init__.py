"""Inputs: stored tables, CSV seeds, monthly file manifests, tolerant per-file loads and
remote downloads run as Spark jobs."""
