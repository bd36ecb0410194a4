"""Structured Streaming and incremental versions of the jobs."""
