"""Structured Streaming jobs: incremental ingest and continuously kept results."""
