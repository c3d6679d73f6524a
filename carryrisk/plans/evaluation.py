"""Queries that evaluate and monitor the scorecards in the probability of default (PD) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.functions.credit import classify
from carryrisk.operators import agreement, metrics, monitoring, roc
from carryrisk.operators.feeds import get_latest_model_scores
from carryrisk.plans.inputs import load_scored_pairs
from carryrisk.sources.tables import read_table
from carryrisk.streaming.scores import monitor_daily_scores
from carryrisk.workspace import new_scratch_path

_MODEL = ["model_id"]
_SEGMENT = ["model_id", "grain", "portfolio_id"]


def scores_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current score with its label and its predicted class at a 60% threshold."""
    return load_scored_pairs(spark, data_dir).select(
        "model_id", "customer_id", "pd", "is_default", classify().alias("predicted")
    )


def pd_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borrowers per model and PD, rounded to two decimals."""
    scores = get_latest_model_scores(read_table(spark, data_dir, "pd_scores"))
    return monitoring.pd_distribution(scores, by=_MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at a 60% threshold."""
    return metrics.confusion_matrix(load_scored_pairs(spark, data_dir), by=_MODEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 per class at a 60% threshold."""
    return metrics.classification_report(load_scored_pairs(spark, data_dir), by=_MODEL)


def accuracy_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy at a 50% threshold for the book and each portfolio."""
    return metrics.accuracy(
        metrics.expand_to_book_and_portfolio_grains(load_scored_pairs(spark, data_dir)),
        by=_SEGMENT,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return roc.roc_curve(load_scored_pairs(spark, data_dir), by=_MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC for the book and each portfolio."""
    return roc.roc_auc(
        metrics.expand_to_book_and_portfolio_grains(load_scored_pairs(spark, data_dir)),
        by=_SEGMENT,
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of each model's monthly ROC AUC."""
    scores = monitoring.get_latest_monthly_scores(
        read_table(spark, data_dir, "pd_scores")
    )
    pairs = metrics.join_scores_to_labels(scores, read_table(spark, data_dir, "loans"))
    return roc.approx_roc_auc(pairs, by=["model_id", "score_month"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and F1 at every whole-percent threshold."""
    return metrics.threshold_sweep(load_scored_pairs(spark, data_dir), by=_MODEL)


def pd_decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates per model and PD decile."""
    return metrics.decile_calibration(load_scored_pairs(spark, data_dir), by=_MODEL)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the borrowers that both scored."""
    return agreement.model_agreement(load_scored_pairs(spark, data_dir))


def scored_borrowers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct borrowers scored by each model."""
    return monitoring.estimate_borrower_coverage(
        read_table(spark, data_dir, "pd_scores")
    )


def stream_daily_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score feed and return each model's daily volume, invalid count and mean PD."""
    return monitor_daily_scores(
        spark, data_dir, new_scratch_path(spark, "score-monitor")
    )
