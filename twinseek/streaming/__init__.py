"""Structured Streaming versions of the ingest, history and delivery jobs."""
