"""Deterministic aggregations whose results don't depend on row order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint

from ledgerloom.schemas import WIDE_INTEGER_TYPE

_FIXED_POINT_SCALE = 1e10


def deterministic_sum(value: Column) -> Column:
    """Sum doubles in fixed point with ten decimal places, which is associative, unlike floating-point addition."""
    scaled = rint(value * _FIXED_POINT_SCALE)
    # Casting a double to decimal is much faster via bigint, when the value fits.
    return (
        F.sum(coalesce(scaled.try_cast("bigint"), scaled.cast(WIDE_INTEGER_TYPE))).cast(
            "double"
        )
        / _FIXED_POINT_SCALE
    )


def compute_gram_matrix(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Compute the matrix of sum(a * b) for each pair of columns; all zeros if the DataFrame is empty."""
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = df.agg(
        *[deterministic_sum(columns[i] * columns[j]) for i, j in index_pairs]
    ).first()
    matrix = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(index_pairs, sums):
        matrix[i, j] = matrix[j, i] = value or 0.0
    return matrix


def weighted_sum(weights: Sequence[float], columns: Sequence[Column]) -> Column:
    """Return the row-wise weighted sum of the columns."""
    return sum(column * float(weight) for weight, column in zip(weights, columns))
