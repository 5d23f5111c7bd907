"""Structured Streaming jobs: transcript ingest and continuous annotation."""
