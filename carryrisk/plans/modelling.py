"""Queries that train, evaluate and apply the probability of default (PD) models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.jobs import model_review, modelling
from carryrisk.jobs.rescoring import rescore_changed_loans
from carryrisk.models import rating_only, validation
from carryrisk.models.recipes import BOOSTED, LOGISTIC, RATING_ONLY
from carryrisk.operators import features
from carryrisk.sources.tables import read_table
from carryrisk.streaming.loans import score_loan_updates
from carryrisk.workspace import new_scratch_path


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the holdout loans for each of the three test fractions used by the models."""
    test_fractions = [spec.test_share for spec in (BOOSTED, LOGISTIC, RATING_ONLY)]
    borrowers = read_table(spark, data_dir, "loans").select("customer_id")
    return features.holdout_split(borrowers, test_fractions)


def logistic_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loans by expected loss using the logistic regression model."""
    return modelling.logistic_losses(
        spark, data_dir, new_scratch_path(spark, "logistic-losses")
    )


def boosted_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loans by expected loss using the gradient-boosted tree (GBT) model."""
    return modelling.boosted_losses(
        spark, data_dir, new_scratch_path(spark, "boosted-losses")
    )


def saved_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-loan expected loss for other lenders' files with each of four saved models."""
    return model_review.score_loan_files(
        spark, data_dir, new_scratch_path(spark, "scored-files")
    )


def holdout_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's holdout loans with their label, PD and the frequency of that PD."""
    return model_review.review_holdout(
        spark, data_dir, new_scratch_path(spark, "holdout-review")
    )


def income_ratio_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-loan PD and expected loss from GBT models with and without income ratios."""
    comparison = model_review.compare_income_ratios(
        spark, data_dir, new_scratch_path(spark, "ratio-impact")
    )
    return comparison.drop("is_default", "loss_rank")


def rating_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score loans with the logistic regression model that uses rating instead of credit score."""
    return modelling.rating_model(
        spark, data_dir, new_scratch_path(spark, "rating-model")
    )


def rating_only_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior PD and observed default rate for each rating."""
    return modelling.rating_priors(
        spark, data_dir, new_scratch_path(spark, "rating-priors")
    )


def rating_prior_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the rating-only model underestimates risk, by rating and income-to-debt."""
    loans = RATING_ONLY.prepare(read_table(spark, data_dir, "loans"))
    return rating_only.prior_gaps_by_leverage(loans, RATING_ONLY.fit(loans))


def portfolio_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate rating-only model for each portfolio."""
    loans = RATING_ONLY.prepare(read_table(spark, data_dir, "loans"))
    return rating_only.fit_portfolio_models(loans)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficient for each feature."""
    return validation.coefficient_table(read_table(spark, data_dir, "loans"))


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's five-fold validation loss for three regularisation settings."""
    return validation.cross_validate(read_table(spark, data_dir, "loans"))


def default_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all four PD models on the same train/test split."""
    return validation.compare_models(read_table(spark, data_dir, "loans"))


def boosted_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and holdout loss after every ten boosting rounds."""
    return validation.boosting_curve(read_table(spark, data_dir, "loans"))


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the six features in the GBT model."""
    return validation.feature_importance(read_table(spark, data_dir, "loans"))


def changed_loans_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore updated borrowers with the saved model and return their old and new PDs."""
    return rescore_changed_loans(spark, data_dir, new_scratch_path(spark, "rescoring"))


def stream_loan_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream loan updates and return the score of every new or changed loan."""
    return score_loan_updates(
        spark, data_dir, new_scratch_path(spark, "scoring-stream")
    )
