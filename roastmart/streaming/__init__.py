"""Structured Streaming jobs: file-arrival ingest and continuously updated aggregates."""
