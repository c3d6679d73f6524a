"""Pairwise comparison of default predictions on the borrowers scored by both models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from carryrisk.functions.credit import CALL_THRESHOLD, classify


def model_agreement(
    predictions_df: DataFrame, threshold: float = CALL_THRESHOLD
) -> DataFrame:
    """Return correctness counts and mean absolute PD difference per model pair sharing a borrower.

    Avoids a self-join: a borrower has one prediction per model, so each task pairs its borrowers'
    predictions locally and shuffles only the partial aggregates for each model pair.
    """
    is_correct = (classify(threshold=threshold) == col("is_default")).alias("is_right")
    remaining_predictions = F.slice("calls", col("place") + 2, size("calls"))
    a_correct = col("a.is_right")
    b_correct = col("b.is_right")
    return (
        predictions_df.groupBy("customer_id")
        .agg(
            sort_array(collect_list(struct("model_id", "pd", is_correct))).alias(
                "calls"
            )
        )
        .select("calls", posexplode("calls").alias("place", "a"))
        .select("a", explode(remaining_predictions).alias("b"))
        .groupBy(col("a.model_id").alias("model_a"), col("b.model_id").alias("model_b"))
        .agg(
            count("*").alias("borrowers"),
            count_if(a_correct & b_correct).alias("both_right"),
            count_if(a_correct & ~b_correct).alias("only_a_right"),
            count_if(~a_correct & b_correct).alias("only_b_right"),
            count_if(~a_correct & ~b_correct).alias("both_wrong"),
            avg(F.abs(col("a.pd") - col("b.pd"))).alias("mean_abs_difference"),
        )
    )
