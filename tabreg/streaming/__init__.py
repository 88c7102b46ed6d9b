"""Structured Streaming jobs: sales ingest, snapshot scoring and running run metrics."""
