"""Structured Streaming jobs: incremental clean load, raw ingest with quarantine, running aggregates, upserts."""
