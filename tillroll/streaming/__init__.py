"""Structured Streaming jobs: incremental upload ingest and running revenue by month."""
