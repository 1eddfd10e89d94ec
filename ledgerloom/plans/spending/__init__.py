"""Spending analysis: resolved inputs, fees, double spends and unspent outputs (UTXOs)."""
