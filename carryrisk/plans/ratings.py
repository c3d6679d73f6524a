"""Queries on credit ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.functions.credit import assign_rating
from carryrisk.operators import banding, history, ratings
from carryrisk.operators.profiling import group_value_counts
from carryrisk.sources.tables import read_table
from carryrisk.streaming.loans import track_rating_exposure
from carryrisk.workspace import new_scratch_path


def default_rate_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each standard rating."""
    return ratings.default_rate_by_rating(read_table(spark, data_dir, "loans"))


def rating_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by rating and default label, ranked by ascending count."""
    rated_loans = read_table(spark, data_dir, "loans").withColumn(
        "rating", assign_rating()
    )
    return group_value_counts(rated_loans, "rating", "is_default", bounded=True)


def portfolio_scale_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each loan using its portfolio's rating scale."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("loans", "portfolios", "rating_bands")
    ]
    return ratings.rate_on_portfolio_scales(*tables)


def rating_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each portfolio's default rate rises monotonically as the rating worsens."""
    return ratings.rating_order_check(read_table(spark, data_dir, "loans"))


def fico_cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the loans and defaults at or above each credit score cutoff."""
    return ratings.build_cutoff_table(read_table(spark, data_dir, "loans"))


def rating_bands_max_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the six credit score bands that maximise the likelihood of the observed defaults."""
    return banding.max_likelihood_bands(read_table(spark, data_dir, "loans"))


def rating_bands_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the six credit score bands that minimise squared error for each portfolio."""
    return banding.least_squares_bands(read_table(spark, data_dir, "loans"))


def rating_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borrower rating transitions between the initial and final loan book."""
    updates = read_table(spark, data_dir, "loan_updates")
    return history.rating_migration(read_table(spark, data_dir, "loans"), updates)


def rating_exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open loan counts and exposure by rating at each month-end."""
    updates = read_table(spark, data_dir, "loan_updates")
    return history.build_exposure_history(read_table(spark, data_dir, "loans"), updates)


def stream_rating_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream loan updates and return open loan counts and exposure by portfolio and rating."""
    return track_rating_exposure(
        spark, data_dir, new_scratch_path(spark, "exposure-stream")
    )
