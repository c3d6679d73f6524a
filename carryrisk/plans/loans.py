"""Queries that load, merge and profile the loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.jobs.loading import load_loans
from carryrisk.jobs.merging import merge_loan_book
from carryrisk.jobs.profiling import build_features, export_cohorts, profile_loans
from carryrisk.operators import loan_profile, profiling
from carryrisk.operators.features import RATIOS, add_income_ratios
from carryrisk.schemas import FEATURES
from carryrisk.sources.tables import read_table
from carryrisk.workspace import new_scratch_path


def loan_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the loan files into one typed row per borrower, excluding invalid records."""
    return load_loans(spark, data_dir, new_scratch_path(spark, "loan-files"))


def loan_book_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into the loan book in batches and return the open loans."""
    return merge_loan_book(spark, data_dir, new_scratch_path(spark, "book-merge"))


def loan_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profile tables and return the summary statistics for each column."""
    return profile_loans(spark, data_dir, new_scratch_path(spark, "loan-profile"))


def loan_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table used for modelling."""
    return build_features(spark, data_dir, new_scratch_path(spark, "loan-features"))


def loan_cohort_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four cohorts to separate directories and return the exported rows."""
    return export_cohorts(spark, data_dir, new_scratch_path(spark, "loan-cohorts"))


def loan_book_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last ten loans by customer ID."""
    return loan_profile.preview_loans(read_table(spark, data_dir, "loans"))


def loan_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of every loan column, including IDs."""
    return profiling.profile_columns(read_table(spark, data_dir, "loans"))


def default_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the default label."""
    return loan_profile.class_counts(read_table(spark, data_dir, "loans"))


def default_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the default label against years employed, open credit lines and rating."""
    return loan_profile.default_crosstab(read_table(spark, data_dir, "loans"))


def credit_line_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean debt, income ratios and credit score by number of open credit lines."""
    return loan_profile.credit_line_means(read_table(spark, data_dir, "loans"))


def fico_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of credit scores across the loan book."""
    return loan_profile.score_histogram(read_table(spark, data_dir, "loans"))


def cohort_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms for cohorts split by default status and at a credit score of 600."""
    return loan_profile.cohort_histograms(read_table(spark, data_dir, "loans"))


def fico_income_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint and marginal distributions of credit score and income."""
    return loan_profile.score_income_grid(read_table(spark, data_dir, "loans"))


def loan_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the features, income ratios and label."""
    return loan_profile.correlations(read_table(spark, data_dir, "loans"))


def loan_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each feature and income ratio."""
    loans = add_income_ratios(read_table(spark, data_dir, "loans"))
    return profiling.approx_quartiles(loans, FEATURES + RATIOS)
