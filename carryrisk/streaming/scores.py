"""Streaming jobs over PD scores: expected loss and score quality monitoring per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from carryrisk.functions.credit import classify
from carryrisk.functions.numbers import total
from carryrisk.operators.feeds import SCORE_ORDER, get_valid_scores
from carryrisk.operators.joins import broadcast_if_small
from carryrisk.operators.loss import expected_loss
from carryrisk.operators.monitoring import aggregate_daily_scores
from carryrisk.sources.keyed_table import KeyedTable, get_newer_records
from carryrisk.sources.tables import stream_table, list_table_files
from carryrisk.streaming.runner import Pace, run_stream
from carryrisk.streaming.standing import build_static_lookup
from carryrisk.streaming.totals import (
    add_to_totals,
    split_signed_amount,
    to_signed_deltas,
    combine_amount_totals,
)
from carryrisk.workspace import materialize


def track_portfolio_loss(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``portfolio_loss`` per model and portfolio; a newer score replaces the old one."""
    lookup_loans = build_static_lookup(
        spark, input_dir, "loans", "customer_id", output_dir
    )
    [loan_bytes] = (
        list_table_files(spark, input_dir, "loans").select(total("length")).first()
    )
    scores_table = KeyedTable(
        spark, f"{output_dir}/current_scores", ["customer_id", "model_id"]
    )
    loss_table = KeyedTable(
        spark, f"{output_dir}/portfolio_loss", ["model_id", "portfolio_id"]
    )

    def apply_batch(scores: DataFrame, batch_id: int) -> None:
        # Write the scores last, so a batch replayed after a failure detects the same changes.
        changes = materialize(get_newer_records(scores_table, scores, SCORE_ORDER))
        loans = lookup_loans(changes.select("customer_id"))
        # Keep the batch on the left: a join runs in its left side's session, and the batch's
        # session has the tuned shuffle partition count.
        scored = expected_loss(
            broadcast_if_small(to_signed_deltas(changes)).join(loans, "customer_id")
        )
        deltas = scored.filter(col("expected_loss").isNotNull()).select(
            *loss_table.key,
            col("sign").alias("scored_loans"),
            (col("sign") * col("flagged")).alias("flagged_loans"),
            *split_signed_amount(col("expected_loss")),
        )
        add_to_totals(
            loss_table, batch_id, deltas, {"expected_loss": combine_amount_totals()}
        )
        scores_table.upsert(batch_id, changes.drop("previous"))

    stream_df = stream_table(spark, input_dir, "pd_scores", pace.files_per_batch)
    classified_scores = get_valid_scores(stream_df).withColumn("flagged", classify())
    totals = run_stream(
        classified_scores,
        apply_batch,
        loss_table,
        pace,
        joined_bytes=lambda: loan_bytes + scores_table.size(),
    )
    return totals.select(
        *loss_table.key, "scored_loans", "flagged_loans", "expected_loss"
    )


def monitor_daily_scores(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``daily_scores`` per model and day, updating past days when scores arrive late."""
    daily_table = KeyedTable(
        spark, f"{output_dir}/daily_scores", ["model_id", "score_date"]
    )
    mean_pd = try_divide("pd_sum", col("score_count") - col("invalid_count"))

    def apply_batch(new_scores: DataFrame, batch_id: int) -> None:
        add_to_totals(
            daily_table,
            batch_id,
            aggregate_daily_scores(new_scores),
            {"mean_pd": mean_pd},
        )

    stream_df = stream_table(spark, input_dir, "pd_scores", pace.files_per_batch)
    return run_stream(
        stream_df, apply_batch, daily_table, pace, once_per="score_id"
    ).drop("pd_sum")
