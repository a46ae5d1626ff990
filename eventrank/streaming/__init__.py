"""Structured Streaming jobs: ingest, running statistics and live reports."""
