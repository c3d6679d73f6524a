"""Expected loss queries based on the stored probability of default (PD) scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.operators import loss
from carryrisk.operators.feeds import get_latest_borrower_scores
from carryrisk.operators.roll_forward import roll_forward_expected_loss
from carryrisk.plans.inputs import load_scored_pairs
from carryrisk.sources.tables import read_table
from carryrisk.streaming.scores import track_portfolio_loss
from carryrisk.workspace import new_scratch_path


def _load_scored_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every loan with its borrower's latest score and its expected loss."""
    scores = get_latest_borrower_scores(read_table(spark, data_dir, "pd_scores"))
    return loss.expected_loss(
        loss.attach_scores(read_table(spark, data_dir, "loans"), scores)
    )


def loan_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PD, loss given default and expected loss for each loan."""
    return _load_scored_book(spark, data_dir).select(
        "customer_id", "model_id", "pd", "lgd", "expected_loss"
    )


def expected_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loans by descending expected loss, excluding nulls."""
    losses = _load_scored_book(spark, data_dir).select(
        "customer_id", "pd", "expected_loss"
    )
    return loss.rank_by_expected_loss(losses.filter(losses.expected_loss.isNotNull()))


def portfolio_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exposure and expected loss to portfolio, product and book level."""
    return loss.portfolio_loss(
        _load_scored_book(spark, data_dir), read_table(spark, data_dir, "portfolios")
    )


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten expected losses and their shares, overall and per portfolio."""
    return loss.loss_concentration(_load_scored_book(spark, data_dir))


def loss_drivers_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fewest borrowers needed to reach each target share of total expected loss."""
    return loss.count_loss_drivers(_load_scored_book(spark, data_dir))


def loss_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and upper quantiles of per-loan expected loss by portfolio."""
    return loss.approx_loss_quantiles(_load_scored_book(spark, data_dir))


def expected_loss_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress test each portfolio's expected loss with higher PDs and varying recovery rates."""
    return loss.stress_test(_load_scored_book(spark, data_dir))


def expected_vs_realised_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected loss with realised loss by model and rating."""
    return loss.compare_expected_and_realised_loss(
        load_scored_pairs(spark, data_dir), by=["model_id"]
    )


def expected_loss_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total expected loss at each month-end, with a breakdown of the monthly change."""
    table_names = ("loans", "loan_updates", "pd_scores")
    return roll_forward_expected_loss(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def stream_portfolio_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scores and return the final expected loss by model and portfolio."""
    return track_portfolio_loss(spark, data_dir, new_scratch_path(spark, "loss-stream"))
