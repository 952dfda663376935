"""Structured Streaming versions of the interval ingestion and alerts."""
