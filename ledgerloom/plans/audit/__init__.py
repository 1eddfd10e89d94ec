"""Data quality checks for exports, the stored ledger and topics. Each reports the issues to repair."""
