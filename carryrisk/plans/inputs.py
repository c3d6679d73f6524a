"""Derived inputs shared by multiple query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.operators.feeds import get_current_curve, get_latest_model_scores
from carryrisk.operators.metrics import join_scores_to_labels
from carryrisk.sources.tables import read_table


def load_quoted_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current price for each series and date from the quote feed."""
    return get_current_curve(read_table(spark, data_dir, "price_quotes"))


def load_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each model's latest scores and join them to the labelled loans."""
    scores = get_latest_model_scores(read_table(spark, data_dir, "pd_scores"))
    return join_scores_to_labels(scores, read_table(spark, data_dir, "loans"))
