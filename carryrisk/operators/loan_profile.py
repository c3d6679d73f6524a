"""Standard exploratory summaries of a loan book, for use before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carryrisk.functions.credit import assign_rating
from carryrisk.operators import profiling
from carryrisk.operators.correlation import correlation_matrix
from carryrisk.operators.features import (
    RATIOS,
    add_income_ratios,
    outcome_cohorts,
    score_cohorts,
)
from carryrisk.operators.histograms import cohort_histogram, histogram, joint_histogram
from carryrisk.schemas import FEATURES

MEASURES = (*FEATURES, "is_default", *RATIOS)


def preview_loans(loans: DataFrame, head: int = 5, tail: int = 10) -> DataFrame:
    """Return the first and last loans by customer ID, labelled in ``book_end``."""
    first = profiling.first_rows(loans, "customer_id", head)
    last = profiling.last_rows(loans, "customer_id", tail)
    return first.select(lit("head").alias("book_end"), "*").union(
        last.select(lit("tail"), "*")
    )


def column_summary(loans: DataFrame) -> DataFrame:
    """Compute summary statistics and exact quartiles for the features, label and income ratios."""
    return profiling.describe_columns(add_income_ratios(loans), MEASURES)


def class_counts(loans: DataFrame) -> DataFrame:
    """Return the class distribution of the default label."""
    return profiling.value_counts(loans, "is_default", bounded=True)


def default_crosstab(loans: DataFrame) -> DataFrame:
    """Count loans and outcomes by years employed, by open credit lines and by rating."""
    attributes = ["years_employed", "credit_lines_outstanding", "rating"]
    return profiling.label_crosstab(
        loans.withColumn("rating", assign_rating()), attributes
    )


def credit_line_means(loans: DataFrame) -> DataFrame:
    """Compute mean debt, income ratios and credit score by number of open credit lines."""
    means = {
        "mean_total_debt": "total_debt_outstanding",
        **{f"mean_{name}": name for name in (*RATIOS, "fico_score")},
    }
    return profiling.group_mean(
        add_income_ratios(loans), "credit_lines_outstanding", means
    )


def score_histogram(loans: DataFrame) -> DataFrame:
    """Compute a histogram of credit scores over the whole book."""
    return histogram(loans, "fico_score")


def cohort_histograms(loans: DataFrame) -> DataFrame:
    """Bin income, loan size and ratios for all four cohorts, and credit score by outcome only."""
    columns = ["fico_score", "income", "loan_amt_outstanding", *RATIOS]
    bins = cohort_histogram(
        add_income_ratios(loans), columns, outcome_cohorts() | score_cohorts()
    )
    is_redundant = col("cohort").isin(*score_cohorts()) & (
        col("column_name") == "fico_score"
    )
    return bins.filter(~is_redundant)


def score_income_grid(loans: DataFrame) -> DataFrame:
    """Compute the joint and marginal distributions of credit score and income."""
    return joint_histogram(loans, {"fico": "fico_score", "income": "income"})


def correlations(loans: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the features, label and income ratios."""
    return correlation_matrix(add_income_ratios(loans), MEASURES)
