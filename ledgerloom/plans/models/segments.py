"""Address segmentation with deterministic k-means.

Spark's KMeans samples its initial centroids per partition, so its result depends on partitioning. Here
they are initialized from a histogram of all points, and Lloyd's iterations use exact sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log1p,
)

from ledgerloom.functions.arithmetic import total
from ledgerloom.operators.spends import filter_addressed_outputs, mark_spent
from ledgerloom.plans.models.moments import deterministic_sum
from ledgerloom.scratch import stage

FEATURES = ("log_outputs", "log_received", "spent_fraction")

# Grid steps per feature, which limits the histogram to 49^3 cells regardless of the number of points.
_GRID_STEPS = 48
_NUM_INITS = 6
_ITERATIONS_PER_INIT = 20
# Training stops once an iteration reassigns at most this fraction of the addresses.
_CONVERGENCE_TOLERANCE = 0.01


def segment_addresses(
    inputs: DataFrame, outputs: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each address that received an output, with its three features and assigned `segment`."""
    points = (
        mark_spent(filter_addressed_outputs(outputs), inputs)
        .groupBy("addr")
        .agg(
            log1p(count("*")).alias("log_outputs"),
            log1p(greatest(total("val"), lit(0))).alias("log_received"),
            (count_if("is_spent") / count("*")).alias("spent_fraction"),
        )
    )
    points = stage(points)
    cells, counts = _build_histogram(points)
    if not len(cells):
        return points.withColumn("segment", lit(0))

    centroids = _init_centroids(
        cells, counts, num_segments, np.random.default_rng(seed)
    )
    means, _ = _run_lloyd_step(points, centroids, centroids)
    while True:
        next_means, num_reassigned = _run_lloyd_step(points, means, centroids)
        if num_reassigned <= _CONVERGENCE_TOLERANCE * counts.sum():
            return points.withColumn("segment", _nearest_centroid(centroids))
        centroids, means = means, next_means


def _feature_means() -> list[Column]:
    return [
        (deterministic_sum(col(feature)) / count("*")).alias(feature)
        for feature in FEATURES
    ]


def _build_histogram(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and point count of each non-empty grid cell."""
    bin_widths = points.agg(
        *[(F.max(feature) - F.min(feature)) / _GRID_STEPS for feature in FEATURES]
    ).first()
    cell_key = [
        floor(col(feature) / (width or 1.0))
        for feature, width in zip(FEATURES, bin_widths)
    ]
    cell_stats = (
        points.groupBy(*cell_key)
        .agg(*_feature_means(), count("*").alias("count"))
        .select(*FEATURES, "count")
    )
    histogram = np.array(sorted(cell_stats.collect())).reshape(-1, len(FEATURES) + 1)
    return histogram[:, :-1], histogram[:, -1]


def _init_centroids(
    cells: np.ndarray, counts: np.ndarray, num_segments: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ on the histogram several times and return the lowest-inertia centroids in ascending order."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        seed_indices, weights = [], counts
        while len(seed_indices) < num_segments and weights.sum() > 0:
            seed_indices.append(rng.choice(len(cells), p=weights / weights.sum()))
            weights = counts * squared_distances(cells[seed_indices]).min(axis=1)
        centroids = cells[seed_indices]
        for _ in range(_ITERATIONS_PER_INIT):
            labels = squared_distances(centroids).argmin(axis=1)
            for label in np.unique(labels):
                centroids[label] = np.average(
                    cells[labels == label], axis=0, weights=counts[labels == label]
                )
        return centroids

    best = min(
        (run_kmeans() for _ in range(_NUM_INITS)),
        key=lambda centroids: counts @ squared_distances(centroids).min(axis=1),
    )
    return np.array(sorted(best.tolist()))


def _run_lloyd_step(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, int]:
    """Assign points to `centroids`; return the cluster means and the number reassigned since `prev_centroids`."""
    assigned = points.withColumns(
        {
            "segment": _nearest_centroid(centroids),
            "earlier": _nearest_centroid(prev_centroids),
        }
    )
    summary = (
        assigned.groupBy("segment")
        .agg(expr("count_if(segment != earlier)").alias("moved"), *_feature_means())
        .collect()
    )
    means = centroids.copy()
    for row in summary:
        means[row.segment] = [row[feature] for feature in FEATURES]
    return means, sum(row.moved for row in summary)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    distances_sql = ", ".join(
        " + ".join(
            f"({feature} - {coord!r}d) * ({feature} - {coord!r}d)"
            for feature, coord in zip(FEATURES, centroid)
        )
        for centroid in centroids.tolist()
    )
    return expr(
        f"int(array_position(array({distances_sql}), array_min(array({distances_sql}))) - 1)"
    )
