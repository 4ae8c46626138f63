"""Structured Streaming versions of the incremental listing jobs."""
