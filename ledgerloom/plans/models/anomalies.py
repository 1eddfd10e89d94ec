"""Anomaly detection on hourly mining metrics.

Normal hours are modelled as a multivariate Gaussian over five features. An hour's score is its
Mahalanobis distance, which detects unusual combinations of individually common values, such as many
blocks that nearly all go to one miner. The model is refitted without the flagged hours, so that a
prolonged attack doesn't contaminate the baseline.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from ledgerloom.functions.arithmetic import total
from ledgerloom.functions.calendar import floor_to_hour
from ledgerloom.operators.concentration import compute_concentration
from ledgerloom.operators.keyed import with_group_totals
from ledgerloom.plans.models.moments import compute_gram_matrix, weighted_sum
from ledgerloom.scratch import stage

# Feature name -> (SQL expression, regularization added to its variance). Regularization keeps a single fork
# in a quiet history from being flagged. All features are square roots of counts, to stabilize variance. The
# top share is also measured in blocks, since mining an hour's only block is no evidence of dominance.
FEATURES = {
    "block_rate": ("sqrt(blocks)", 0.005),
    "forks": ("sqrt(contested_blocks)", 0.1),
    "empty_blocks": ("sqrt(empty_blocks)", 0.1),
    "miners": ("sqrt(miners)", 0.005),
    "top_share": ("sqrt(greatest(max_hash_rate, 0) * blocks)", 0.005),
}

# Square root of the chi-squared 99.9th percentile (five degrees of freedom): flags 0.1% of Gaussian hours.
ANOMALY_THRESHOLD = 4.53

_NUM_REFITS = 2
_COUNT_COLUMNS = ("blocks", "contested_blocks", "empty_blocks")


def score_hours(blocks: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return the metrics, `score` and `is_anomaly` for each hour with a block, plus each anomaly's main `cause`."""
    hourly_metrics = stage(_compute_hourly_metrics(blocks))
    scored = _fit_and_score(hourly_metrics, normal=hourly_metrics)
    for _ in range(_NUM_REFITS):
        scored = _fit_and_score(
            hourly_metrics, normal=scored.filter(col("score") <= threshold)
        )
    is_anomaly = col("score") > threshold
    cause = when(is_anomaly, col("cause"))
    return scored.select(
        *hourly_metrics.columns,
        "score",
        is_anomaly.alias("is_anomaly"),
        cause.alias("cause"),
    )


def _compute_hourly_metrics(blocks: DataFrame) -> DataFrame:
    """Aggregate blocks by hour. A block is contested if another has its height, and empty if it has only a coinbase."""
    miner_totals = with_group_totals(blocks, ["height"], rivals=count("*")).groupBy(
        floor_to_hour(), "miner"
    )
    miner_totals = miner_totals.agg(
        total("rewards").alias("rewards"),
        count("*").alias("blocks"),
        count_if(col("rivals") > 1).alias("contested_blocks"),
        count_if(col("ntx") <= 1).alias("empty_blocks"),
    )
    metrics = compute_concentration(
        miner_totals, ["window_start"], "rewards", dict.fromkeys(_COUNT_COLUMNS, F.sum)
    )
    return metrics.select(
        "window_start",
        *_COUNT_COLUMNS,
        col("holders").alias("miners"),
        "gini_index",
        "max_hash_rate",
    )


def _fit_and_score(hourly_metrics: DataFrame, normal: DataFrame) -> DataFrame:
    """Fit the Gaussian on `normal`, then add each hour's Mahalanobis distance and top contributing feature."""
    features = [expr(expression) for expression, _ in FEATURES.values()]
    gram = compute_gram_matrix(normal, [lit(1.0), *features])
    moments = gram / max(gram[0, 0], 1.0)
    mean = moments[0, 1:]
    covariance = (
        moments[1:, 1:]
        - np.outer(mean, mean)
        + np.diag([reg for _, reg in FEATURES.values()])
    )

    deviations = [
        feature - float(feature_mean) for feature, feature_mean in zip(features, mean)
    ]
    terms = [
        deviation * weighted_sum(row, deviations)
        for deviation, row in zip(deviations, np.linalg.inv(covariance))
    ]
    named_terms = [
        struct(col(f"by_{name}").alias("part"), lit(name).alias("name"))
        for name in FEATURES
    ]
    squared_distance = sum(col(f"by_{name}") for name in FEATURES)
    with_terms = hourly_metrics.withColumns(
        {f"by_{name}": term for name, term in zip(FEATURES, terms)}
    )
    return with_terms.withColumns(
        {
            "score": sqrt(F.abs(squared_distance)),
            "cause": greatest(*named_terms)["name"],
        }
    )
