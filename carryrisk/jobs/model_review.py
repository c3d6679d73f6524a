"""Jobs that compare PD models on new loan files, holdout data and different feature sets."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, rint, stack

from carryrisk.functions.credit import (
    classify,
    is_labelled,
    loss_given_default,
    round_pd,
)
from carryrisk.functions.numbers import is_complete
from carryrisk.jobs.loading import load_loans
from carryrisk.jobs.modelling import load_model
from carryrisk.models.boosting import NUM_TREES, max_concurrent_fits
from carryrisk.models.recipes import STANDARD_RECIPES, Recipe, boosted_recipe
from carryrisk.models.scoring import (
    MODEL_TABLE,
    Model,
    add_model_inputs,
    score_pd,
    filter_trainable_rows,
)
from carryrisk.operators import metrics, roc
from carryrisk.operators.features import RATIOS
from carryrisk.operators.loss import expected_loss, rank_by_expected_loss
from carryrisk.schemas import FEATURES
from carryrisk.sources.outputs import Outputs
from carryrisk.sources.tables import read_table
from carryrisk.workspace import materialize, run_concurrently


def _load_or_fit_models(
    loans: DataFrame, output_dir: str, recipes: Sequence[Recipe]
) -> list[Model | None]:
    """Load each recipe's model from ``models/<name>``, fitting and saving it first if missing.

    A model is None if its training data does not contain both classes.
    """

    def load_or_fit(recipe: Recipe) -> Model | None:
        store = Outputs(loans.sparkSession, f"{output_dir}/models/{recipe.name}")
        if not store.has(MODEL_TABLE) and (model := recipe.fit(recipe.prepare(loans))):
            model.save(store)
        return load_model(store) if store.has(MODEL_TABLE) else None

    return run_concurrently(loans.sparkSession, load_or_fit, recipes)


def _union_by_recipe(
    recipes: Sequence[Recipe], tables: Sequence[DataFrame]
) -> DataFrame:
    tagged_dfs = (
        df.withColumn("model_name", lit(r.name)) for r, df in zip(recipes, tables)
    )
    return functools.reduce(DataFrame.unionByName, tagged_dfs)


def score_loan_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files: str | None = None,
    recipes: Sequence[Recipe] = STANDARD_RECIPES,
) -> DataFrame:
    """Score other lenders' loan files with all four models; write ``scored_book``.

    The first run fits the models on ``loans`` and saves them; later runs only load them. The
    files are not used for training, so they are loaded concurrently. Invalid records are written
    to ``loan_quarantine``.
    """
    tasks = [
        lambda: _load_or_fit_models(
            read_table(spark, input_dir, "loans"), output_dir, recipes
        ),
        lambda: add_model_inputs(load_loans(spark, input_dir, output_dir, files)),
    ]
    models, book = run_concurrently(spark, lambda task: task(), tasks)
    scored = _union_by_recipe(recipes, [score_pd(model, book) for model in models])
    losses = expected_loss(scored, "raw_pd").select(
        "model_name", "customer_id", "raw_pd", "pd", "lgd", "expected_loss"
    )
    return Outputs(spark, output_dir).write("scored_book", losses)


def review_holdout(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    recipes: Sequence[Recipe] = STANDARD_RECIPES,
) -> DataFrame:
    """Fit all four models and return each model's holdout loans with predicted probabilities.

    Writes ``test_predictions``, ``test_pd_frequencies`` (loan counts per integer PD percentage)
    and ``test_counts`` (actual and predicted class counts).
    """
    loans = read_table(spark, input_dir, "loans")

    def score_holdout(recipe: Recipe) -> DataFrame:
        book = recipe.prepare(loans)
        return score_pd(
            recipe.fit(book),
            filter_trainable_rows(book.filter("is_test"), recipe.inputs),
        )

    scored = _union_by_recipe(
        recipes, run_concurrently(spark, score_holdout, recipes)
    ).dropna(subset="raw_pd")
    store = Outputs(spark, output_dir)
    predictions = store.write(
        "test_predictions",
        scored.select("model_name", "customer_id", "is_default", "raw_pd").withColumns(
            {
                "predicted": classify("raw_pd"),
                "pd_percent": rint(100 * scored.raw_pd).cast("int"),
            }
        ),
    )
    count_exprs = [
        count_if(col(column) == value).alias(f"{prefix}_{outcome}")
        for prefix, column in (("actual", "is_default"), ("predicted", "predicted"))
        for value, outcome in enumerate(("non_defaults", "defaults"))
    ]
    store.write("test_counts", predictions.groupBy("model_name").agg(*count_exprs))
    key_columns = ["model_name", "pd_percent"]
    frequencies = predictions.groupBy(key_columns).agg(count("*").alias("pd_frequency"))
    # Safe to broadcast: at most 101 rows per model, one per integer percentage.
    frequencies = broadcast(store.write("test_pd_frequencies", frequencies))
    return predictions.join(frequencies, key_columns).select(
        *predictions.columns, "pd_frequency"
    )


def _compute_model_metrics(book: DataFrame) -> DataFrame:
    """Compute test accuracy, test ROC AUC and total expected loss for ``base`` and ``ratio``."""
    by = ["model_name"]
    stack_args = [
        arg for m in ("base", "ratio") for arg in (lit(m), f"{m}_pd", f"{m}_loss")
    ]
    stacked = book.select(
        "is_test", "is_default", stack(lit(2), *stack_args).alias(*by, "pd", "loss")
    )
    predictions = stacked.filter(col("is_test") & is_labelled())
    return (
        stacked.groupBy(by)
        .agg(F.sum("loss").alias("expected_loss"))
        .join(metrics.accuracy(predictions, by=by).select(*by, "accuracy"), by, "left")
        .join(roc.roc_auc(predictions, by).select(*by, "auc"), by, "left")
    )


def compare_income_ratios(
    spark: SparkSession, input_dir: str, output_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Fit boosted trees with and without the income ratios and compare the results per loan.

    Both models are trained on the same loans: those with all eight features. Writes
    ``model_figures`` and ``scored_book``, ranked by the ratio model's expected loss. The fits run
    sequentially if executor memory cannot hold both.
    """
    recipes = [
        boosted_recipe(features, trees) for features in (FEATURES, FEATURES + RATIOS)
    ]
    book = recipes[0].prepare(read_table(spark, input_dir, "loans"))
    book = book.filter(is_complete(FEATURES + RATIOS))
    max_workers = max_concurrent_fits(book.filter(~col("is_test")), FEATURES + RATIOS)
    base_model, ratio_model = run_concurrently(
        spark, lambda recipe: recipe.fit(book), recipes, max_workers
    )
    scored = score_pd(ratio_model, score_pd(base_model, book, "base_pd"), "ratio_pd")
    comparison = materialize(
        scored.filter(lit(base_model is not None)).select(
            "customer_id",
            "is_test",
            "base_pd",
            "ratio_pd",
            (classify("base_pd") != classify("ratio_pd")).alias("call_changed"),
            (round_pd("base_pd") * loss_given_default()).alias("base_loss"),
            (round_pd("ratio_pd") * loss_given_default()).alias("ratio_loss"),
            "is_default",
        )
    )
    store = Outputs(spark, output_dir)
    store.write("model_figures", _compute_model_metrics(comparison))
    return store.write("scored_book", rank_by_expected_loss(comparison, "ratio_loss"))
