"""Structured Streaming jobs for blockchain ingestion, live monitoring, alerts and running totals."""
