"""Structured Streaming ingestion of extracts that arrive over time."""
