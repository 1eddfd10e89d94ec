"""Intermediate ingest and monitor steps exposed as tables, for debugging individual rows and metrics."""
