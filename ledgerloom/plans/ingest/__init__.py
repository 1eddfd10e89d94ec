"""Ingest node documents into the ledger and keep the ledger in sync with the chain."""
