"""Structured Streaming jobs: event ingest, live daily event counts, live monthly GMV and order upserts."""
