"""Structured Streaming versions of ingest and of the live dashboard state."""
