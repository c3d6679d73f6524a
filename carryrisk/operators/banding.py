"""Optimal binning of credit scores, as an alternative to manually defined bands.

Spark aggregates the loans to one row per valid score, giving at most 551 rows per group regardless
of loan count. Dynamic programming over those rows then finds the globally optimal boundaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from carryrisk.operators.ratings import has_valid_score, count_outcomes_by_score

NUM_BANDS = 6
_BAND_SCHEMA = "rating int, min_score int, max_score int, loan_count bigint"
# Treat total costs within this relative tolerance as tied, to allow for rounding error.
_TIE_TOLERANCE = 1e-13


def _find_optimal_boundaries(
    cost: np.ndarray, num_bands: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the bands that minimise the total cost.

    ``cost[i, j]`` is the cost of a band spanning scores i to j - 1. Ties use the lowest boundaries.
    """
    num_scores = len(cost) - 1
    cost = np.where(np.triu(np.ones_like(cost, dtype=bool), 1), cost, np.inf)
    suffix_costs = [np.where(np.arange(num_scores + 1) == num_scores, 0.0, np.inf)]
    for _ in range(min(num_bands, num_scores) - 1):
        suffix_costs.append((cost + suffix_costs[-1]).min(axis=1))
    edges = [0]
    for suffix_cost in reversed(suffix_costs):
        totals = cost[edges[-1]] + suffix_cost
        edges.append(int(np.argmax(totals <= totals.min() * (1 + _TIE_TOLERANCE))))
    return np.array(edges[:-1]), np.array(edges[1:])


def _range_sums(values: np.ndarray) -> np.ndarray:
    """Return a matrix where ``[i, j]`` sums ``values[i, i:j]`` (2-D) or ``values[i:j]`` (1-D)."""
    size = values.shape[-1]
    upper_triangle = np.triu(np.broadcast_to(values, (size, size)))
    return np.pad(upper_triangle.cumsum(axis=1), ((0, 1), (1, 0)))


def _build_band_rows(
    scores: np.ndarray, boundaries: tuple[np.ndarray, np.ndarray], **metrics: np.ndarray
) -> pd.DataFrame:
    starts, stops = boundaries
    return pd.DataFrame(
        {
            "rating": np.arange(len(starts), 0, -1),
            "min_score": scores[starts],
            "max_score": scores[stops - 1],
            **{name: matrix[starts, stops] for name, matrix in metrics.items()},
        }
    )


def _fit_max_likelihood_bands(counts: pd.DataFrame, num_bands: int) -> pd.DataFrame:
    counts = counts.sort_values("fico_score")
    loans = _range_sums(counts["loan_count"].to_numpy())
    defaults = _range_sums(counts["defaults"].to_numpy())
    size = np.maximum(loans, 1)
    log_likelihood = sum(
        k * np.log(np.maximum(k, 1) / size) for k in (defaults, loans - defaults)
    )
    return _build_band_rows(
        counts["fico_score"].to_numpy(),
        _find_optimal_boundaries(-log_likelihood, num_bands),
        loan_count=loans,
        defaults=defaults,
        default_rate=defaults / size,
        log_likelihood=log_likelihood,
    )


def _fit_least_squares_bands(counts: pd.DataFrame, num_bands: int) -> pd.DataFrame:
    counts = counts.sort_values("fico_score")
    scores = counts["fico_score"].to_numpy()
    weights = counts["loan_count"].to_numpy()
    # Offset each range by its first score to keep the sums small and avoid cancellation error.
    offsets = (scores - scores[:, None]).astype(float)
    loans, sums, sums_sq = (
        _range_sums(weights * offsets**power) for power in (0, 1, 2)
    )
    mean_offset = sums / np.maximum(loans, 1)
    squared_error = np.maximum(sums_sq - sums * mean_offset, 0)
    bands = _build_band_rows(
        scores,
        _find_optimal_boundaries(squared_error, num_bands),
        loan_count=_range_sums(weights),
        mean_score=mean_offset + np.append(scores, 0)[:, None],
        squared_error=squared_error,
    )
    return bands.assign(
        portfolio_id=counts["portfolio_id"].iloc[0],
        total_error=bands["squared_error"].sum(),
    )


def max_likelihood_bands(loans: DataFrame, num_bands: int = NUM_BANDS) -> DataFrame:
    """Fit maximum-likelihood bands to the observed defaults; rating 1 has the highest scores."""
    return (
        count_outcomes_by_score(loans)
        .groupBy()
        .applyInPandas(
            lambda counts: _fit_max_likelihood_bands(counts, num_bands),
            f"{_BAND_SCHEMA}, defaults bigint, default_rate double, log_likelihood double",
        )
    )


def least_squares_bands(loans: DataFrame, num_bands: int = NUM_BANDS) -> DataFrame:
    """Fit score bands per portfolio that minimise the within-band sum of squared errors."""
    return (
        loans.where(col("portfolio_id").isNotNull() & has_valid_score())
        .groupBy("portfolio_id", "fico_score")
        .agg(count("*").alias("loan_count"))
        .groupBy("portfolio_id")
        .applyInPandas(
            lambda counts: _fit_least_squares_bands(counts, num_bands),
            f"portfolio_id bigint, {_BAND_SCHEMA}, "
            "mean_score double, squared_error double, total_error double",
        )
    )
