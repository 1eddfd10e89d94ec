"""Extracts and summaries of the stored ledger, for a history service and its dashboards."""
