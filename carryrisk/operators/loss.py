"""Loan-level expected loss, with rollups and concentration metrics across the book.

A loan's expected loss is its probability of default (PD), rounded to two decimals, times its loss
given default (LGD), the unrecovered amount. A *book* here is the output of :func:`expected_loss`.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    floor,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from carryrisk.functions.credit import (
    RECOVERY_RATE,
    assign_rating,
    loss_given_default,
    round_pd,
)
from carryrisk.functions.literals import explode_records
from carryrisk.functions.numbers import finite_or_null, total
from carryrisk.operators.joins import null_safe_join, lookup_join
from carryrisk.operators.metrics import expand_to_book_and_portfolio_grains
from carryrisk.operators.ordering import with_row_number, with_running_sums
from carryrisk.operators.quantiles import approx_quantiles_by_group
from carryrisk.workspace import materialize

# Relative tolerance for floating-point error when comparing a running sum with its target.
_ROUNDING_TOLERANCE = 1e-13


def attach_scores(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join scores to loans. Expects at most one score per borrower."""
    return loans.join(scores, "customer_id", "left")


def expected_loss(
    scored: DataFrame, pd: str = "pd", recovery: float = RECOVERY_RATE
) -> DataFrame:
    """Set ``pd`` to the rounded probability, and add ``lgd`` and ``expected_loss``."""
    rounded_pd = round_pd(pd)
    lgd = loss_given_default(recovery=recovery)
    return scored.withColumns(
        {"pd": rounded_pd, "lgd": lgd, "expected_loss": rounded_pd * lgd}
    )


def _filter_non_null_loss(book: DataFrame) -> DataFrame:
    return book.filter(col("expected_loss").isNotNull())


def rank_by_expected_loss(
    book: DataFrame, loss_col: str = "expected_loss"
) -> DataFrame:
    """Add a 1-based ``loss_rank`` by descending loss, then customer ID; null for null losses."""
    ranked = with_row_number(
        book, [desc_nulls_last(loss_col), "customer_id"], "loss_rank"
    )
    return ranked.withColumn(
        "loss_rank", when(col(loss_col).isNotNull(), col("loss_rank"))
    )


def portfolio_loss(book: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Roll up loan counts, exposure and expected loss to portfolio, product and book ``grain``.

    Loans without a portfolio, and portfolios without a product, form their own groups.
    """
    metrics = {
        "loan_count": count("*"),
        "scored_loans": count("expected_loss"),
        "exposure": total(finite_or_null("loan_amt_outstanding")),
        "expected_loss": total("expected_loss"),
    }
    totals = book.groupBy("portfolio_id").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    products = portfolios.select("portfolio_id", "product")
    portfolio_totals = materialize(lookup_join(totals, products, ["portfolio_id"]))

    def aggregate_to_grain(grain: str, *keys: str) -> DataFrame:
        sums = portfolio_totals.groupBy(*keys).agg(
            *[total(name).alias(name) for name in metrics]
        )
        return sums.select(lit(grain).alias("grain"), "*")

    return (
        aggregate_to_grain("portfolio", "product", "portfolio_id")
        .unionByName(aggregate_to_grain("product", "product"), allowMissingColumns=True)
        .unionByName(aggregate_to_grain("book"), allowMissingColumns=True)
    )


def loss_concentration(book: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` losses in the book and each portfolio, with their share of its total.

    Spark also applies the rank limit map-side, so each task shuffles at most ``top_n`` loans per
    portfolio. The book's top losses are then selected from the per-portfolio results.
    """
    losses = materialize(
        _filter_non_null_loss(book).select(
            "portfolio_id", "customer_id", "expected_loss"
        )
    )
    keys = ["grain", "portfolio_id"]

    def get_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("expected_loss"), "customer_id"
        )
        ranked = df.withColumn("loss_rank", row_number().over(window))
        return ranked.filter(col("loss_rank") <= top_n)

    top_losses = get_top_n(
        expand_to_book_and_portfolio_grains(get_top_n(losses, "portfolio_id")), *keys
    )
    sums = losses.groupBy("portfolio_id").agg(F.sum("expected_loss").alias("whole"))
    totals = (
        expand_to_book_and_portfolio_grains(sums)
        .groupBy(*keys)
        .agg(F.sum("whole").alias("whole"))
    )
    running_window = Window.partitionBy(*keys).orderBy("loss_rank")
    return (
        null_safe_join(top_losses, totals, keys)
        .withColumn("share", try_divide("expected_loss", "whole"))
        .select(*keys, "loss_rank", "customer_id", "expected_loss", "share")
        .withColumn("running_share", F.sum("share").over(running_window))
    )


def count_loss_drivers(
    book: DataFrame, percents: Sequence[int] = (10, 25, 50, 80, 95)
) -> DataFrame:
    """Count the fewest borrowers that account for each percentage of all positive expected loss."""
    loss, ties = col("expected_loss"), col("ties")
    loss_counts = book.filter(loss > 0).groupBy(loss).agg(count("*").alias("ties"))
    cumulative = with_running_sums(
        loss_counts, [-loss], {"loans": ties, "loss": ties * loss}
    )
    target = col("total_loss") * col("loss_percent") / 100 * (1 - _ROUNDING_TOLERANCE)
    excess_loss = col("running_loss") - target
    excess_ties = least(floor(excess_loss / loss), ties - 1)
    return (
        cumulative.withColumn("loss_percent", explode(lit(list(percents))))
        .filter(excess_loss >= 0)
        .withColumn("needed", col("running_loans") - excess_ties)
        .groupBy("loss_percent")
        .agg(
            F.min("needed").alias("borrowers"),
            (F.min("needed") / F.max("total_loans")).alias("borrower_share"),
            F.max(loss).alias("smallest_loss"),
        )
    )


def approx_loss_quantiles(
    book: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of loan-level expected loss for each portfolio."""
    quantiles = approx_quantiles_by_group(
        _filter_non_null_loss(book), "expected_loss", percents, ["portfolio_id"]
    )
    return quantiles.withColumnRenamed("non_null", "loan_count")


def stress_test(
    book: DataFrame,
    recovery_percents: Sequence[int] = (0, 10, 40),
    pd_factors: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Compute each portfolio's expected loss for every recovery rate and PD multiplier.

    Amounts are pre-aggregated by rounded PD, so the scenarios explode at most 101 rows per
    portfolio rather than individual loans.
    """
    scenarios = [
        {"recovery_percent": recovery, "pd_factor": factor}
        for recovery, factor in itertools.product(recovery_percents, pd_factors)
    ]
    stressed_pd = least(col("pd") * col("pd_factor"), lit(1.0))
    lgd = loss_given_default("amount", col("recovery_percent") / 100)
    return (
        _filter_non_null_loss(book)
        .groupBy("portfolio_id", "pd")
        .agg(count("*").alias("loans"), F.sum("loan_amt_outstanding").alias("amount"))
        .select("*", explode_records(scenarios, "recovery_percent int, pd_factor int"))
        .groupBy("portfolio_id", "recovery_percent", "pd_factor")
        .agg(
            F.sum("loans").alias("loan_count"),
            F.sum(stressed_pd * lgd).alias("expected_loss"),
        )
    )


def compare_expected_and_realised_loss(
    pairs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare expected loss with realised default loss by rating for scored, labelled loans."""
    return (
        _filter_non_null_loss(expected_loss(pairs))
        .groupBy(*by, assign_rating().alias("rating"))
        .agg(
            count("*").alias("loan_count"),
            F.sum("expected_loss").alias("expected_loss"),
            total(when(col("is_default") == 1, col("lgd"))).alias("realised_loss"),
        )
        .withColumn("coverage", try_divide("expected_loss", "realised_loss"))
    )
