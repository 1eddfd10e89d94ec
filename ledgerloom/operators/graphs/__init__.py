"""Graph algorithms built from joins and aggregations. Edges are (src, dst) rows, and each iteration is staged."""
