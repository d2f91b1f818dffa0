"""Structured Streaming jobs: ingest rating files as they arrive and keep results current."""
