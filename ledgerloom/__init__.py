"""Blockchain ledger ETL, mining-concentration monitoring and ledger analytics on Spark."""

__version__ = "0.1.0"
