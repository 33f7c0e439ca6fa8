"""Structured Streaming jobs: the trade ingest and stateful stream reports."""
