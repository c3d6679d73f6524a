"""Jobs that profile the loan book and prepare it for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.operators import loan_profile
from carryrisk.operators.features import (
    filter_cohorts,
    outcome_cohorts,
    score_cohorts,
    select_features,
)
from carryrisk.operators.profiling import profile_columns
from carryrisk.sources.outputs import Outputs
from carryrisk.sources.tables import read_table

PROFILE_TABLES = {
    "column_summary": loan_profile.column_summary,
    "columns": profile_columns,
    "class_counts": loan_profile.class_counts,
    "fico_histogram": loan_profile.score_histogram,
    "cohort_histograms": loan_profile.cohort_histograms,
    "fico_income_grid": loan_profile.score_income_grid,
    "default_crosstab": loan_profile.default_crosstab,
    "credit_line_means": loan_profile.credit_line_means,
    "correlations": loan_profile.correlations,
}


def profile_loans(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write all profile tables for the loan book and return ``column_summary``."""
    loans = read_table(spark, input_dir, "loans")
    return Outputs(spark, output_dir).write_all(loans, PROFILE_TABLES)["column_summary"]


def build_features(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write ``features``: the key, features, income ratios, rating and label of every loan."""
    loans = read_table(spark, input_dir, "loans")
    return Outputs(spark, output_dir).write("features", select_features(loans))


def export_cohorts(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write ``cohorts``, with one partition per default status and score band (split at 600)."""
    loans = read_table(spark, input_dir, "loans").drop("portfolio_id")
    cohort_loans = filter_cohorts(loans, outcome_cohorts() | score_cohorts())
    output_df = Outputs(spark, output_dir).write(
        "cohorts", cohort_loans, partition_by=["cohort"]
    )
    return output_df.select(*cohort_loans.columns)
