"""Column expressions for credit risk: ratings, holdout splits, classification and losses."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, isnan, lit, md5, rint, substring, when

from carryrisk.functions.numbers import as_column, finite_or_null

# Standard rating scale as (min score, max score, rating); a lower rating is better.
STANDARD_BANDS = (
    (800, 850, 1),
    (750, 799, 2),
    (700, 749, 3),
    (650, 699, 4),
    (600, 649, 5),
    (300, 599, 6),
)
LOWEST_SCORE, HIGHEST_SCORE = 300, 850
UNRATED = 0

# Project conventions: loans with a PD above 60% are classified as defaults, accuracy is reported
# at a 50% threshold, the recovery rate is 10%, and holdout splits use seed 123.
CALL_THRESHOLD = 0.6
ACCURACY_THRESHOLD = 0.5
RECOVERY_RATE = 0.1
SEED = 123


def assign_rating(
    score: Column | str = "fico_score",
    bands: Sequence[tuple[int, int, int]] = STANDARD_BANDS,
) -> Column:
    """Return the first matching band's rating, or 0 for null, fractional or unmatched scores."""
    score = as_column(score)
    rating = when(score % 1 != 0, UNRATED)
    for min_score, max_score, band_rating in bands:
        rating = rating.when(score.between(min_score, max_score), band_rating)
    return rating.otherwise(UNRATED)


def is_labelled(label: Column | str = "is_default") -> Column:
    """Check whether the loan has a known outcome (a label of 0 or 1)."""
    return as_column(label).isin(0, 1)


def is_probability(pd: Column | str = "pd") -> Column:
    """Check whether the value is in [0, 1]; false for NaN."""
    return as_column(pd).between(0.0, 1.0)


def _hash_key(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to eight uniform hex digits, independent of partitioning."""
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    return substring(digest, 1, 8)


def is_held_out(
    share: float, key: Column | str = "customer_id", seed: int = SEED
) -> Column:
    """Check whether the key is in the test set, which holds a fraction ``share`` of the keys.

    For a given seed, smaller test sets are subsets of larger ones.
    """
    # Compare hex strings: they sort in numeric order, and converting them costs as much as hashing.
    max_hash = min(math.ceil(share * 2**32), 2**32) - 1
    return _hash_key(key, seed) <= (f"{max_hash:08x}" if max_hash >= 0 else "")


def assign_fold(
    num_folds: int, key: Column | str = "customer_id", seed: int = SEED
) -> Column:
    """Return the key's zero-based cross-validation fold."""
    return (conv(_hash_key(key, seed), 16, 10).cast("bigint") % num_folds).cast("int")


def round_pd(pd: Column | str = "pd", digits: int = 2) -> Column:
    """Round the PD like NumPy (scale, round half to even, unscale); ``bround`` can differ."""
    return rint(as_column(pd) * 10**digits) / 10**digits


def classify(pd: Column | str = "pd", threshold: float = CALL_THRESHOLD) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0; nulls propagate."""
    pd = as_column(pd)
    return ((pd > threshold) & ~isnan(pd)).cast("int")


def loss_given_default(
    amount: Column | str = "loan_amt_outstanding",
    recovery: Column | float = RECOVERY_RATE,
) -> Column:
    """Return the amount lost if the borrower defaults, or null if ``amount`` is not finite."""
    return (1 - recovery) * finite_or_null(amount)
