"""Structured Streaming versions of the load and analysis jobs."""
