"""Streaming jobs over loan updates: exposure by rating and per-update scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from carryrisk.functions.credit import assign_rating, classify
from carryrisk.functions.numbers import finite_or_null
from carryrisk.jobs.merging import open_loan_book
from carryrisk.jobs.rescoring import load_or_fit_model
from carryrisk.models.scoring import add_model_inputs, score_pd
from carryrisk.operators.feeds import UPDATE_ORDER, build_initial_states
from carryrisk.operators.loss import expected_loss
from carryrisk.schemas import FEATURES
from carryrisk.sources.keyed_table import (
    INITIAL_BATCH_ID,
    KeyedTable,
    get_newer_records,
)
from carryrisk.sources.tables import read_table, stream_table
from carryrisk.streaming.runner import Pace, run_stream
from carryrisk.streaming.totals import (
    add_to_totals,
    split_signed_amount,
    to_signed_deltas,
    combine_amount_totals,
)
from carryrisk.workspace import materialize


def track_rating_exposure(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``exposure`` per portfolio and rating as loans open, change and close.

    An updated loan is subtracted from its previous group and added to its new one.
    """
    loans = read_table(spark, input_dir, "loans")
    loan_book = open_loan_book(loans, output_dir)
    exposure_table = KeyedTable(
        spark, f"{output_dir}/exposure", ["portfolio_id", "rating"]
    )

    def update_exposure(signed_states: DataFrame, batch_id: int) -> None:
        deltas = signed_states.filter(~col("is_closed")).select(
            "portfolio_id",
            assign_rating().alias("rating"),
            col("sign").alias("open_loans"),
            when(col("is_default") == 1, col("sign")).otherwise(0).alias("defaults"),
            *split_signed_amount(finite_or_null("loan_amt_outstanding")),
        )
        is_empty = col("open_loans") == 0
        add_to_totals(
            exposure_table,
            batch_id,
            deltas,
            {"exposure": combine_amount_totals()},
            is_empty,
        )

    def apply_batch(updates: DataFrame, batch_id: int) -> None:
        # Write the loan book last, so a batch replayed after a failure detects the same changes.
        changes = materialize(get_newer_records(loan_book, updates, UPDATE_ORDER))
        update_exposure(to_signed_deltas(changes), batch_id)
        loan_book.upsert(batch_id, changes.drop("previous"))

    update_exposure(
        build_initial_states(loans).withColumn("sign", lit(1)), INITIAL_BATCH_ID
    )
    stream_df = stream_table(
        spark, input_dir, "loan_updates", pace.files_per_batch
    ).drop("received_at")
    totals = run_stream(
        stream_df, apply_batch, exposure_table, pace, joined_bytes=loan_book.size
    )
    return totals.select(*exposure_table.key, "open_loans", "defaults", "exposure")


def score_loan_updates(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Score each new or changed loan into ``update_scores`` using the initial loan book's model."""
    model = load_or_fit_model(read_table(spark, input_dir, "loans"), output_dir)
    scores_table = KeyedTable(spark, f"{output_dir}/update_scores", ["update_id"])

    def apply_batch(new_updates: DataFrame, batch_id: int) -> None:
        scored = expected_loss(score_pd(model, add_model_inputs(new_updates)), "raw_pd")
        predicted = classify("raw_pd").alias("predicted")
        scores_table.upsert(
            batch_id,
            scored.select(
                "update_id", "customer_id", "raw_pd", predicted, "expected_loss"
            ),
        )

    stream_df = stream_table(spark, input_dir, "loan_updates", pace.files_per_batch)
    open_loan_updates = stream_df.filter(~col("is_closed")).select(
        "update_id", "customer_id", *FEATURES
    )
    return run_stream(
        open_loan_updates, apply_batch, scores_table, pace, once_per="update_id"
    )
