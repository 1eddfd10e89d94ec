"""Machine learning models. Spark aggregates all rows into a few exact sums, so fits are independent of partitioning."""
