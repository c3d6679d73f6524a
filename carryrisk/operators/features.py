"""Loan book features for modelling and profiling: cleaned values, ratios, ratings and cohorts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from carryrisk.functions.credit import SEED, assign_rating, is_held_out, is_labelled
from carryrisk.functions.numbers import finite_or_null, is_complete, ratio
from carryrisk.schemas import FEATURE_TYPES, FEATURES

RATIOS = ("income_to_debt", "income_to_loan")
COHORT_SCORE_THRESHOLD = 600


def add_income_ratios(loans: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null; add income-to-debt and income-to-loan ratios."""
    amount_cols = [
        name for name, data_type in FEATURE_TYPES.items() if data_type == "double"
    ]
    return loans.withColumns(
        {
            **{name: finite_or_null(name) for name in amount_cols},
            "income_to_debt": ratio("income", "total_debt_outstanding"),
            "income_to_loan": ratio("income", "loan_amt_outstanding"),
        }
    )


def select_features(loans: DataFrame) -> DataFrame:
    """Build the modelling table with the key, features, ratios, rating and label of each loan."""
    return add_income_ratios(loans).select(
        "customer_id",
        *FEATURES,
        *RATIOS,
        assign_rating().alias("rating"),
        when(is_labelled(), col("is_default")).alias("is_default"),
        is_complete(FEATURES + RATIOS).alias("is_complete"),
    )


def outcome_cohorts() -> dict[str, Column]:
    """Return the filter conditions for the default and non-default cohorts."""
    return {"default": col("is_default") == 1, "non_default": col("is_default") == 0}


def score_cohorts() -> dict[str, Column]:
    """Return the filter conditions that split borrowers into cohorts at a FICO score of 600."""
    return {
        f"fico_{COHORT_SCORE_THRESHOLD}_up": col("fico_score")
        >= COHORT_SCORE_THRESHOLD,
        f"fico_below_{COHORT_SCORE_THRESHOLD}": col("fico_score")
        < COHORT_SCORE_THRESHOLD,
    }


def filter_cohorts(df: DataFrame, cohorts: Mapping[str, Column]) -> DataFrame:
    """Return each row once per matching ``cohort``, using a single scan."""
    cohort_names = array(
        *[when(condition, name) for name, condition in cohorts.items()]
    )
    return df.select(explode(cohort_names).alias("cohort"), "*").filter(
        col("cohort").isNotNull()
    )


def holdout_split(
    df: DataFrame,
    test_fractions: Sequence[float],
    key_col: str = "customer_id",
    seed: int = SEED,
) -> DataFrame:
    """Add an ``is_test_<percent>`` flag per test fraction, assigned deterministically by key."""
    return df.withColumns(
        {
            f"is_test_{round(fraction * 100)}": is_held_out(fraction, key_col, seed)
            for fraction in test_fractions
        }
    )
