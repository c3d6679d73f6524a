"""Jobs that fit a PD model on a training split, evaluate it on the holdout and score all loans.

Each job saves its ``model`` and writes the same holdout evaluation tables, by ``model_name``:
``test_predictions``, ``test_pd_distribution``, ``test_confusion_matrix`` and ``test_class_report``
(60% threshold), ``test_accuracy`` (50% threshold), ``test_roc_curve`` and ``test_roc_area``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, stack

from carryrisk.functions.credit import RECOVERY_RATE, classify, is_labelled, round_pd
from carryrisk.models.boosting import NUM_TREES, BoostedModel
from carryrisk.models.logistic import LogisticModel
from carryrisk.models.rating_only import rating_prior_pd
from carryrisk.models.recipes import (
    LOGISTIC,
    RATING_LOGISTIC,
    RATING_ONLY,
    Recipe,
    boosted_recipe,
)
from carryrisk.models.scoring import MODEL_TABLE, Model, add_model_inputs, score_pd
from carryrisk.operators import metrics, roc
from carryrisk.operators.features import RATIOS
from carryrisk.operators.loss import expected_loss, rank_by_expected_loss
from carryrisk.operators.monitoring import pd_distribution
from carryrisk.schemas import FEATURES
from carryrisk.sources.outputs import Outputs
from carryrisk.sources.tables import read_table
from carryrisk.workspace import materialize


def _fit(
    loans: DataFrame, recipe: Recipe, store: Outputs
) -> tuple[Model | None, DataFrame]:
    """Fit and save the model; return it and the prepared loan book scored with ``raw_pd``."""
    book = recipe.prepare(loans)
    model = recipe.fit(book)
    if model:
        model.save(store)
    return model, score_pd(model, book)


def _evaluate(scored: DataFrame, recipe: Recipe, store: Outputs) -> None:
    """Write the evaluation tables, deriving all metrics from one holdout count by PD and label."""
    by = ["model_name"]
    predictions = scored.filter(
        col("is_test") & is_labelled() & col("raw_pd").isNotNull()
    ).select(
        lit(recipe.name).alias(*by),
        "customer_id",
        "is_default",
        col("raw_pd").alias("pd"),
    )
    roc_steps = roc.build_roc_steps(predictions, by)
    label_counts = stack(lit(2), lit(0), "non_defaults", lit(1), "defaults")
    counts = roc_steps.rows().select(
        *by, "pd", label_counts.alias("is_default", "loans")
    )
    metric_fns = {
        "test_confusion_matrix": metrics.confusion_matrix,
        "test_class_report": metrics.classification_report,
        "test_accuracy": metrics.accuracy,
        "test_pd_distribution": pd_distribution,
    }
    table_builders = {
        "test_roc_curve": lambda _: roc.roc_curve_from_steps(roc_steps),
        "test_roc_area": lambda _: roc.roc_auc_from_steps(roc_steps),
        "test_predictions": lambda _: predictions.withColumn("predicted", classify()),
    }
    for name, metric_fn in metric_fns.items():
        table_builders[name] = functools.partial(metric_fn, by=by, weight="loans")
    store.write_all(counts, table_builders)


def _rank_losses(
    loans: DataFrame, recipe: Recipe, store: Outputs, recovery: float
) -> DataFrame:
    _, scored = _fit(loans, recipe, store)
    columns = ["customer_id", "is_test", "raw_pd", "pd", "lgd", "expected_loss"]
    book = materialize(
        expected_loss(scored, "raw_pd", recovery).select(*columns, "is_default")
    )
    _evaluate(book, recipe, store)
    prediction_counts = book.select(
        count_if(classify() == 1).alias("above_threshold"),
        count_if(classify() == 0).alias("not_above_threshold"),
    )
    store.write("book_calls", prediction_counts)
    return store.write("scored_book", rank_by_expected_loss(book.select(*columns)))


def _write_rated_book(scored: DataFrame, recipe: Recipe, store: Outputs) -> DataFrame:
    columns = ["customer_id", "rating", "is_default", "is_test", "raw_pd"]
    book = store.write(
        "scored_book", scored.select(*columns, round_pd("raw_pd").alias("pd"))
    )
    _evaluate(book, recipe, store)
    return book


def logistic_losses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    recovery: float = RECOVERY_RATE,
) -> DataFrame:
    """Fit the logistic model on features and ratios; write ``scored_book`` ranked by loss."""
    loans = read_table(spark, input_dir, "loans")
    return _rank_losses(loans, LOGISTIC, Outputs(spark, output_dir), recovery)


def boosted_losses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trees: int = NUM_TREES,
    recovery: float = RECOVERY_RATE,
    ratios: bool = False,
) -> DataFrame:
    """Fit boosted trees on the six features; write ``scored_book`` ranked by loss.

    If ``ratios`` is set, the two income ratios are also used as features.
    """
    loans = read_table(spark, input_dir, "loans")
    recipe = boosted_recipe(FEATURES + RATIOS if ratios else FEATURES, trees)
    return _rank_losses(loans, recipe, Outputs(spark, output_dir), recovery)


def rating_model(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Fit the logistic model with the rating instead of the FICO score; write ``scored_book``."""
    store = Outputs(spark, output_dir)
    _, scored = _fit(read_table(spark, input_dir, "loans"), RATING_LOGISTIC, store)
    return _write_rated_book(scored, RATING_LOGISTIC, store)


def rating_priors(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Fit the rating-only PD model; write ``scored_book`` and per-rating ``priors``."""
    store = Outputs(spark, output_dir)
    model, scored = _fit(read_table(spark, input_dir, "loans"), RATING_ONLY, store)
    _write_rated_book(scored, RATING_ONLY, store)
    return store.write("priors", rating_prior_pd(scored, model))


def load_model(store: Outputs) -> Model:
    """Load the boosted or logistic model saved in a job's output directory."""
    is_boosted = "ensemble" in store.read(MODEL_TABLE).columns
    return BoostedModel.load(store) if is_boosted else LogisticModel.load(store)


def score_book(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model: str,
    files: str | None = None,
    recovery: float = RECOVERY_RATE,
) -> DataFrame:
    """Score loans with the model saved at path ``model``; write ``scored_book`` ranked by loss.

    Uses the valid records in ``files`` if given, otherwise the ``loans`` table. No model is fitted.
    """
    fitted_model = load_model(Outputs(spark, model))
    if files:
        loans = load_loans(spark, input_dir, output_dir, files)
    else:
        loans = read_table(spark, input_dir, "loans")
    scored = expected_loss(
        score_pd(fitted_model, add_model_inputs(loans)), "raw_pd", recovery
    )
    losses = scored.select(
        "customer_id", "rating", "raw_pd", "pd", "lgd", "expected_loss"
    )
    ranked = rank_by_expected_loss(materialize(losses))
    return Outputs(spark, output_dir).write("scored_book", ranked)
