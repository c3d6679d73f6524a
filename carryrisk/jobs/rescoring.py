"""Incrementally update stored default probabilities without refitting the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from carryrisk.models.logistic import LogisticModel
from carryrisk.models.recipes import LOGISTIC
from carryrisk.models.scoring import MODEL_TABLE, add_model_inputs, score_pd
from carryrisk.operators.feeds import (
    UPDATE_ORDER,
    get_latest_records,
    build_initial_states,
)
from carryrisk.operators.joins import broadcast_if_small
from carryrisk.sources.keyed_table import KeyedTable
from carryrisk.sources.outputs import Outputs
from carryrisk.sources.tables import read_table
from carryrisk.workspace import materialize


def load_or_fit_model(loans: DataFrame, output_dir: str) -> LogisticModel | None:
    """Load the logistic ``model`` from the output directory, fitting and saving it if missing."""
    store = Outputs(loans.sparkSession, output_dir)
    if not store.has(MODEL_TABLE):
        model = LOGISTIC.fit(LOGISTIC.prepare(loans))
        if model is None:
            return None
        model.save(store)
    return LogisticModel.load(store)


def _filter_pending_changes(changes: DataFrame, stored_scores: DataFrame) -> DataFrame:
    """Keep closed loans that still have a score and open loans whose ``update_id`` has changed."""
    stored_version = col("held")
    is_pending = when(col("is_closed"), stored_version.isNotNull()).otherwise(
        ~stored_version["update_id"].eqNullSafe(col("update_id"))
    )
    versions_df = stored_scores.select("customer_id", struct("update_id").alias("held"))
    return (
        changes.join(versions_df, "customer_id", "left").filter(is_pending).drop("held")
    )


def rescore_changed_loans(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Rescore the updated loans with the saved model; upsert ``scores`` and write ``rescored``.

    Only scores whose latest update has changed are written, and closed loans are deleted from
    ``scores``. ``rescored`` holds each updated borrower's initial and current default probability.
    """
    loans = read_table(spark, input_dir, "loans")
    model = load_or_fit_model(loans, output_dir)

    def score(states: DataFrame) -> DataFrame:
        open_pd = when(~col("is_closed"), col("raw_pd")).alias("pd")
        scored = score_pd(model, add_model_inputs(states))
        return scored.select("customer_id", "update_id", "is_closed", open_pd)

    scores = KeyedTable(spark, f"{output_dir}/scores", ["customer_id"])
    scores.start_from(score(build_initial_states(loans)))
    updates = read_table(spark, input_dir, "loan_updates").drop("received_at")
    changes = materialize(
        score(get_latest_records(updates, ["customer_id"], UPDATE_ORDER))
    )
    changed_keys = broadcast_if_small(changes.select("customer_id"))
    pending_changes = _filter_pending_changes(
        changes, scores.read(matching=changed_keys)
    )
    scores.upsert(scores.next_batch(), pending_changes, remove=col("is_closed"))

    initial_scores = score(
        build_initial_states(loans.join(changed_keys, "customer_id", "left_semi"))
    )
    rescored = changes.join(
        initial_scores.select("customer_id", col("pd").alias("old_pd")),
        "customer_id",
        "left",
    ).select(
        "customer_id", "update_id", "is_closed", "old_pd", col("pd").alias("new_pd")
    )
    return Outputs(spark, output_dir).write("rescored", rescored)
