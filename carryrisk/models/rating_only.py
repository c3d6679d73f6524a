"""Rating-only model that estimates a prior probability of default (PD) for each rating.

The model depends only on twelve counts (six ratings by two outcomes), so a single aggregation of
the loan book replaces the repeated scans of a regular fit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from carryrisk.functions.credit import ACCURACY_THRESHOLD, STANDARD_BANDS, classify
from carryrisk.functions.literals import create_literal_df
from carryrisk.models.logistic import PENALTY, LogisticModel
from carryrisk.models.newton import NewtonSolver, loss_sums
from carryrisk.models.scoring import RATING_INPUT, score_pd, filter_trainable_rows
from carryrisk.operators.ordering import with_tile
from carryrisk.operators.ratings import outcome_count_aggs

_PORTFOLIO_MODEL_SCHEMA = (
    "portfolio_id bigint, train_loans bigint, train_defaults bigint, test_loans bigint, "
    "intercept double, weight double, test_log_loss double"
)


def _cell_loss_sums(counts: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    ratings, loans, defaults = (
        counts[[RATING_INPUT, "loan_count", "defaults"]].to_numpy(float).T
    )
    return loss_sums(weights, ratings, loans, defaults)


def _fit_cells(counts: pd.DataFrame, penalty: float) -> np.ndarray | None:
    loans = counts["loan_count"].sum()
    defaults = counts["defaults"].sum()
    if not 0 < defaults < loans:
        return None
    solver = NewtonSolver([penalty], defaults, loans)
    while not solver.done:
        solver.advance(_cell_loss_sums(counts, solver.weights))
    return solver.weights


def fit_rating_only(train: DataFrame, penalty: float = PENALTY) -> LogisticModel | None:
    """Fit a logistic model on the numeric rating; return None if the rated loans lack a class."""
    counts_df = (
        filter_trainable_rows(train, [RATING_INPUT])
        .groupBy(RATING_INPUT)
        .agg(*outcome_count_aggs())
    )
    weights = _fit_cells(
        pd.DataFrame(counts_df.collect(), columns=counts_df.columns), penalty
    )
    if weights is None:
        return None
    return LogisticModel(float(weights[0]), {RATING_INPUT: float(weights[1])})


def _fit_portfolio_model(counts: pd.DataFrame, penalty: float) -> pd.DataFrame:
    train = counts[~counts["is_test"]]
    test = counts[counts["is_test"]]
    row = {
        "portfolio_id": counts["portfolio_id"].iloc[0],
        "train_loans": train["loan_count"].sum(),
        "train_defaults": train["defaults"].sum(),
        "test_loans": test["loan_count"].sum(),
        **dict.fromkeys(["intercept", "weight", "test_log_loss"]),
    }
    weights = _fit_cells(train, penalty)
    if weights is not None:
        row["intercept"], row["weight"] = weights
        if row["test_loans"]:
            row["test_log_loss"] = _cell_loss_sums(test, weights)[0] / row["test_loans"]
    return pd.DataFrame([row])


def fit_portfolio_models(loans: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Fit one model per portfolio on the executors and report its test log loss."""
    return (
        filter_trainable_rows(loans, [RATING_INPUT, "portfolio_id"])
        .groupBy("portfolio_id", "is_test", RATING_INPUT)
        .agg(*outcome_count_aggs())
        .groupBy("portfolio_id")
        .applyInPandas(
            lambda counts: _fit_portfolio_model(counts, penalty),
            _PORTFOLIO_MODEL_SCHEMA,
        )
    )


def _with_prior(stats_df: DataFrame, model: LogisticModel | None) -> DataFrame:
    return (
        score_pd(model, stats_df, "prior_pd")
        .withColumn("gap", col("prior_pd") - col("observed_rate"))
        .withColumnRenamed(RATING_INPUT, "rating")
    )


def rating_prior_pd(loans: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Compare prior PD with the observed rate per rating. A negative ``gap`` understates risk."""
    is_test = col("is_test")
    observed_df = (
        filter_trainable_rows(loans, [RATING_INPUT])
        .groupBy(RATING_INPUT)
        .agg(
            count_if(~is_test).alias("train_loans"),
            count_if(is_test).alias("test_loans"),
            count_if(is_test & (col("is_default") == 1)).alias("test_defaults"),
            avg("is_default").alias("observed_rate"),
        )
    )
    ratings = [{RATING_INPUT: rating} for _, _, rating in STANDARD_BANDS]
    stats_df = (
        create_literal_df(loans.sparkSession, ratings, f"{RATING_INPUT} int")
        .join(observed_df, RATING_INPUT, "left")
        .fillna(0, ["train_loans", "test_loans"])
    )
    prediction = classify("prior_pd", ACCURACY_THRESHOLD)
    defaults = col("test_defaults")
    num_correct = prediction * defaults + (1 - prediction) * (
        col("test_loans") - defaults
    )
    return _with_prior(stats_df, model).select(
        "rating",
        "train_loans",
        "test_loans",
        "prior_pd",
        "observed_rate",
        try_divide(num_correct, "test_loans").alias("test_accuracy"),
        "gap",
    )


def prior_gaps_by_leverage(loans: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Return the prior PD gap per rating and global income-to-debt quintile (ascending)."""
    required_cols = [RATING_INPUT, "income_to_debt"]
    valid_df = filter_trainable_rows(loans, required_cols).select(
        "customer_id", "is_default", *required_cols
    )
    stats_df = (
        with_tile(valid_df, ["income_to_debt", "customer_id"], 5, "ratio_fifth")
        .groupBy(RATING_INPUT, "ratio_fifth")
        .agg(count("*").alias("loan_count"), avg("is_default").alias("observed_rate"))
    )
    return _with_prior(stats_df, model)
