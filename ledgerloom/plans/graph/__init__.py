"""Spend graph and block tree analysis: ownership, tracing, centrality and depth."""
