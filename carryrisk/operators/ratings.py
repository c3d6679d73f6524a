"""Map credit scores to ratings and check how well the ratings rank-order default risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    try_divide,
)

from carryrisk.functions.credit import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    UNRATED,
    assign_rating,
    is_labelled,
)
from carryrisk.operators.joins import broadcast_if_small, lookup_join
from carryrisk.workspace import materialize


def has_valid_score() -> Column:
    """Check that the credit score is in range, which excludes sentinels such as 0 or 999."""
    return col("fico_score").between(LOWEST_SCORE, HIGHEST_SCORE)


def outcome_count_aggs() -> list[Column]:
    """Return the aggregate expressions for ``loan_count`` and ``defaults``."""
    return [
        count("*").alias("loan_count"),
        count_if(col("is_default") == 1).alias("defaults"),
    ]


def get_rated_labelled_loans(loans: DataFrame) -> DataFrame:
    """Filter to labelled loans with a valid score and add their standard ``rating``."""
    return loans.filter(has_valid_score() & is_labelled()).withColumn(
        "rating", assign_rating()
    )


def count_outcomes_by_score(loans: DataFrame) -> DataFrame:
    """Count labelled loans and defaults per valid score, returning at most 551 rows."""
    return (
        get_rated_labelled_loans(loans).groupBy("fico_score").agg(*outcome_count_aggs())
    )


def default_rate_by_rating(loans: DataFrame) -> DataFrame:
    """Compute outcome counts and the default rate per standard rating, including 0 (unrated)."""
    loan_count, defaults = outcome_count_aggs()
    return (
        loans.groupBy(assign_rating().alias("rating"))
        .agg(loan_count, count_if(is_labelled()).alias("labelled"), defaults)
        .withColumn("default_rate", try_divide("defaults", "labelled"))
    )


def rating_order_check(loans: DataFrame) -> DataFrame:
    """Flag ratings whose default rate is below that of the next better rating in the portfolio."""
    rating_window = Window.partitionBy("portfolio_id").orderBy("rating")
    is_inverted = col("default_rate") < col("previous_rate")
    return (
        get_rated_labelled_loans(loans.filter(col("portfolio_id").isNotNull()))
        .groupBy("portfolio_id", "rating")
        .agg(*outcome_count_aggs())
        .withColumn("default_rate", col("defaults") / col("loan_count"))
        .withColumn("previous_rating", lag("rating").over(rating_window))
        .withColumn("previous_rate", lag("default_rate").over(rating_window))
        .withColumn("is_inverted", coalesce(is_inverted, lit(False)))
    )


def build_cutoff_table(loans: DataFrame) -> DataFrame:
    """Count loans and defaults per valid score, with cumulative totals at or above that cutoff."""
    cumulative_window = Window.orderBy(desc("fico_score"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    accepted_loans = F.sum("loan_count").over(cumulative_window)
    accepted_defaults = F.sum("defaults").over(cumulative_window)
    return count_outcomes_by_score(loans).withColumns(
        {
            "kept_loans": accepted_loans,
            "kept_defaults": accepted_defaults,
            "kept_share": accepted_loans / F.sum("loan_count").over(total_window),
            "kept_default_rate": accepted_defaults / accepted_loans,
        }
    )


def flatten_bands(bands: DataFrame) -> DataFrame:
    """Split each rating scale at its band boundaries into non-overlapping intervals.

    Each interval covers ``start <= score < stop`` and has the number of ``matching_bands`` and
    the best ``rating`` among them. Gaps between bands produce no rows.
    """
    boundaries = bands.select(
        "scale_id", explode(array("lo", "hi")).alias("start")
    ).distinct()
    boundary_window = Window.partitionBy("scale_id").orderBy("start")
    return (
        boundaries.withColumn("stop", lead("start").over(boundary_window))
        .join(bands, "scale_id")
        .filter((col("lo") <= col("start")) & (col("stop") <= col("hi")))
        .groupBy("scale_id", "start", "stop")
        .agg(
            count("*").cast("int").alias("matching_bands"),
            F.min("rating").alias("rating"),
        )
    )


def rate_on_portfolio_scales(
    loans: DataFrame, portfolios: DataFrame, bands: DataFrame
) -> DataFrame:
    """Rate every loan on its portfolio's own scale; ``matching_bands`` shows gaps and overlaps.

    A score matches at most one interval, so the range join cannot fan out and the loans need no
    re-aggregation.
    """
    intervals = materialize(flatten_bands(bands).withColumnRenamed("scale_id", "scale"))
    score = col("fico_score")
    join_condition = [
        col("scale_id") == col("scale"),
        col("start") <= score,
        score < col("stop"),
    ]
    return (
        lookup_join(
            loans, portfolios.select("portfolio_id", "scale_id"), ["portfolio_id"]
        )
        .join(broadcast_if_small(intervals), join_condition, "left")
        .select("customer_id", "fico_score", "scale_id", "matching_bands", "rating")
        .fillna({"matching_bands": 0, "rating": UNRATED})
    )
