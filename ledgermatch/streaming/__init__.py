"""Structured Streaming versions of the load and reconciliation jobs."""
