"""Structured Streaming jobs that ingest files from an inbox directory exactly once."""
