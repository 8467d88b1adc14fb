"""Structured Streaming versions of the refresh, the request reports and the dump ingest."""
