"""Structured Streaming jobs: ingest, alerts, de-duplication and keyed running totals."""
