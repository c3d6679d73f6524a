"""Scorecard monitoring that needs no outcome labels: distribution, volume and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    rint,
    row_number,
    spark_partition_id,
    trunc,
    when,
)

from carryrisk.functions.credit import CALL_THRESHOLD, classify, is_probability
from carryrisk.operators.feeds import SCORE_ORDER, get_latest_records, get_valid_scores

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Merge each month's partial sketches in this many buckets first to avoid a single-task bottleneck.
_MERGE_BRANCHES = 64


def pd_distribution(
    scores: DataFrame,
    by: Sequence[str] = (),
    threshold: float = CALL_THRESHOLD,
    weight: str | None = None,
) -> DataFrame:
    """Count borrowers by PD rounded to a whole percent, ranked by descending frequency.

    ``predicted`` uses the rounded value, so 0.604 does not exceed a 60% threshold. Each row counts
    as one borrower unless a ``weight`` column is given.
    """
    rank_window = Window.partitionBy(*by).orderBy(desc("borrowers"), "pd_percent")
    return (
        get_valid_scores(scores)
        .groupBy(*by, rint(col("pd") * 100).cast("int").alias("pd_percent"))
        .agg((F.sum(weight) if weight else count("*")).alias("borrowers"))
        .withColumn("predicted", classify(col("pd_percent") / 100, threshold))
        .withColumn("sort_position", row_number().over(rank_window))
    )


def _valid_scores_with_month(scores: DataFrame) -> DataFrame:
    month = trunc(col("scored_at").cast("date"), "month")
    return get_valid_scores(scores).withColumn("score_month", month)


def get_latest_monthly_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score per model, borrower and ``score_month``."""
    return get_latest_records(
        _valid_scores_with_month(scores),
        ["model_id", "score_month", "customer_id"],
        SCORE_ORDER,
    )


def estimate_borrower_coverage(scores: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct borrower counts per model.

    The cumulative estimate merges the monthly HyperLogLog sketches, so the feed is read once.
    """
    running_window = Window.partitionBy("model_id").orderBy("score_month")
    return (
        _valid_scores_with_month(scores)
        .withColumn("branch", spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("model_id", "score_month", "branch")
        .agg(hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch"))
        .groupBy("model_id", "score_month")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .select(
            "model_id",
            "score_month",
            hll_sketch_estimate("sketch").alias("borrowers_estimate"),
            hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
                "to_date_estimate"
            ),
        )
    )


def aggregate_daily_scores(
    scores: DataFrame, threshold: float = CALL_THRESHOLD
) -> DataFrame:
    """Count total, invalid and flagged scores and sum the valid PDs, per model and day.

    Expects deduplicated scores.
    """
    valid_pd = when(is_probability(), col("pd"))
    return scores.groupBy(
        "model_id", col("scored_at").cast("date").alias("score_date")
    ).agg(
        count("*").alias("score_count"),
        count_if(valid_pd.isNull()).alias("invalid_count"),
        count_if(valid_pd > threshold).alias("flagged_count"),
        F.sum(valid_pd).alias("pd_sum"),
    )
