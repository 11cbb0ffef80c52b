"""Structured Streaming jobs: run ingest, hourly counts, and upload intake."""
