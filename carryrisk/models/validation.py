"""Validation reports for the default-risk models: coefficients, stability and comparisons."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    lead,
    lit,
    log,
    pmod,
    row_number,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from carryrisk.functions.credit import assign_fold, is_held_out
from carryrisk.functions.literals import create_literal_df
from carryrisk.models.logistic import TrainingSet
from carryrisk.models.recipes import BOOSTED, LOGISTIC, STANDARD_RECIPES, Recipe
from carryrisk.models.scoring import add_model_inputs, score_pd, filter_trainable_rows
from carryrisk.operators.metrics import accuracy
from carryrisk.operators.roc import roc_auc
from carryrisk.workspace import materialize


def coefficient_table(loans: DataFrame, recipe: Recipe = LOGISTIC) -> DataFrame:
    """Return logistic coefficients with each input's training standard deviation for comparison."""
    prepared_df, records = recipe.prepare(loans), []
    if model := recipe.fit(prepared_df):
        train_df = filter_trainable_rows(
            prepared_df.filter(~col("is_test")), recipe.inputs
        )
        cols = [col(name).cast("double") for name in recipe.inputs]
        count, *scales = train_df.select(
            F.count("*"), *[F.max(F.abs(x)) + 1 for x in cols]
        ).first()
        # Scale by the largest absolute value so that squaring cannot overflow.
        stddev_aggs = [stddev_samp(x / scale) * scale for x, scale in zip(cols, scales)]
        stddevs = dict(zip(recipe.inputs, train_df.select(stddev_aggs).first()))
        records = [
            {
                "term": term,
                "weight": weight,
                "input_std": stddevs.get(term),
                "train_loans": count,
            }
            for term, weight in model.terms().items()
        ]
    schema = "term string, weight double, input_std double, train_loans bigint"
    return create_literal_df(loans.sparkSession, records, schema)


def cross_validate(
    loans: DataFrame,
    inputs: Sequence[str] = LOGISTIC.inputs,
    penalties: Sequence[int] = (1, 100, 10_000),
    num_folds: int = 5,
) -> DataFrame:
    """Return the logistic model's test log loss per penalty and fold, with the mean per penalty."""
    grid = list(itertools.product(penalties, range(num_folds)))
    train_folds = {
        fold: [i for i in range(num_folds) if i != fold] for fold in range(num_folds)
    }
    with TrainingSet(
        add_model_inputs(loans), inputs, assign_fold(num_folds)
    ) as training_set:
        models = training_set.fit(
            [(penalty, train_folds[fold]) for penalty, fold in grid]
        )
        losses = training_set.log_losses(
            [(model, fold) for model, (_, fold) in zip(models, grid)]
        )
    records = [
        {
            "penalty": penalty,
            "fold": fold,
            "train_loans": training_set.count(train_folds[fold]),
            "test_loans": training_set.count([fold]),
            "log_loss": loss,
        }
        for (penalty, fold), loss in zip(grid, losses)
    ]
    schema = (
        "penalty int, fold int, train_loans bigint, test_loans bigint, log_loss double"
    )
    return create_literal_df(loans.sparkSession, records, schema).withColumn(
        "mean_log_loss", avg("log_loss").over(Window.partitionBy("penalty"))
    )


def _get_split_sizes(df: DataFrame) -> dict[str, int] | None:
    """Return the train and test row counts, or None unless both splits contain both classes."""
    counts = df.groupBy("is_test", "is_default").count().collect()
    if len(counts) < 4:
        return None
    test_size = sum(count for is_test, _, count in counts if is_test)
    return {
        "train_loans": sum(row["count"] for row in counts) - test_size,
        "test_loans": test_size,
    }


def compare_models(
    loans: DataFrame,
    recipes: Sequence[Recipe] = STANDARD_RECIPES,
    test_share: float = 0.3,
) -> DataFrame:
    """Compare accuracy and ROC AUC on a shared train/test split of loans valid for every model."""
    inputs = sorted({name for recipe in recipes for name in recipe.inputs})
    prepared_df = materialize(
        filter_trainable_rows(add_model_inputs(loans), inputs).select(
            "customer_id",
            *inputs,
            "is_default",
            is_held_out(test_share).alias("is_test"),
        )
    )
    split_sizes = _get_split_sizes(prepared_df)
    if split_sizes is None:
        metrics_schema = (
            "train_loans bigint, test_loans bigint, accuracy double, auc double"
        )
        return create_literal_df(
            loans.sparkSession, [], f"model_name string, {metrics_schema}"
        )
    scored_df = prepared_df.filter("is_test")
    model_names = [recipe.name for recipe in recipes]
    for recipe in recipes:
        scored_df = score_pd(recipe.fit(prepared_df), scored_df, recipe.name)
    predictions_df = materialize(scored_df.select("is_default", *model_names)).unpivot(
        "is_default", model_names, "model_name", "pd"
    )
    count_cols = [
        lit(size).cast("bigint").alias(name) for name, size in split_sizes.items()
    ]
    return (
        accuracy(predictions_df, by=["model_name"])
        .join(roc_auc(predictions_df, by=["model_name"]), "model_name")
        .select("model_name", *count_cols, "accuracy", "auc")
    )


def boosting_curve(
    loans: DataFrame, recipe: Recipe = BOOSTED, every: int = 10
) -> DataFrame:
    """Return train and test log loss by number of trees; overfitting starts after ``is_best``."""
    prepared_df = filter_trainable_rows(recipe.prepare(loans), recipe.inputs)
    records = []
    if split_sizes := _get_split_sizes(prepared_df):
        model = recipe.fit(prepared_df)
        train_losses = model.log_loss_by_trees(prepared_df.filter(~col("is_test")))
        test_losses = model.log_loss_by_trees(prepared_df.filter("is_test"))
        eval_rounds = range(every, len(train_losses) + 1, every)
        best_round = min(
            eval_rounds, key=lambda trees: test_losses[trees - 1], default=None
        )
        records = [
            {
                "rounds": trees,
                **split_sizes,
                "train_log_loss": train_losses[trees - 1],
                "test_log_loss": test_losses[trees - 1],
                "is_best": trees == best_round,
            }
            for trees in eval_rounds
        ]
    return create_literal_df(
        loans.sparkSession,
        records,
        "rounds int, train_loans bigint, test_loans bigint, "
        "train_log_loss double, test_log_loss double, is_best boolean",
    )


def feature_importance(loans: DataFrame, recipe: Recipe = BOOSTED) -> DataFrame:
    """Compute gain-based and permutation feature importance for the boosted model.

    ``gain_share`` is the feature's share of the total split gain in training, which is biased
    towards high-cardinality features. ``log_loss_increase`` is the increase in test log loss when
    the feature is permuted across loans, and determines ``importance_rank``.
    """
    prepared_df = filter_trainable_rows(recipe.prepare(loans), recipe.inputs)
    model = recipe.fit(prepared_df)
    gain_shares = model.gain_shares() if model else {}
    gains_df = create_literal_df(
        loans.sparkSession,
        [{"feature": name, "gain_share": share} for name, share in gain_shares.items()],
        "feature string, gain_share double",
    )
    scored_df = score_pd(
        model, _permute_features(prepared_df.filter("is_test"), recipe.inputs)
    )
    likelihood = F.abs(col("raw_pd") + col("is_default") - 1)
    losses_df = scored_df.groupBy("feature").agg(
        avg(-log(greatest(likelihood, lit(1e-15)))).alias("loss")
    )
    baseline = F.max(when(col("feature").isNull(), col("loss"))).over(
        Window.partitionBy()
    )
    deltas_df = losses_df.select(
        "feature", (col("loss") - baseline).alias("log_loss_increase")
    )
    rank_window = Window.orderBy(
        desc("log_loss_increase"), desc("gain_share"), "feature"
    )
    return gains_df.join(deltas_df, "feature", "left").withColumn(
        "importance_rank", row_number().over(rank_window)
    )


def _permute_features(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Emit each row unchanged (null ``feature``), plus one copy per permuted feature.

    Rows are hashed into buckets of about a thousand, and each takes its value from the next row in
    its bucket, wrapping around at the end. This permutes a column without a single-partition sort.
    """
    num_buckets = max(df.count() // 1_000, 1)
    window = Window.partitionBy(pmod(xxhash64("customer_id"), num_buckets)).orderBy(
        F.hash("customer_id"), "customer_id"
    )
    values = struct(*inputs)
    permuted_cols = {
        name: when(col("feature") == name, col("donor")[name]).otherwise(col(name))
        for name in inputs
    }
    return (
        df.select("customer_id", "is_default", *inputs)
        .withColumn(
            "donor", coalesce(lead(values).over(window), first(values).over(window))
        )
        .withColumn("feature", explode(lit([None, *inputs])))
        .withColumns(permuted_cols)
    )
