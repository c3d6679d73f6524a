"""Evaluation metrics for default prediction models.

The metrics take *pairs*: rows with a probability ``pd`` and a binary label ``is_default``. The
``by`` columns identify models or segments, which are all evaluated in one scan. The optional
``weight`` column gives the number of pairs each row represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from carryrisk.functions.credit import (
    ACCURACY_THRESHOLD,
    CALL_THRESHOLD,
    classify,
    is_labelled,
)
from carryrisk.functions.numbers import total
from carryrisk.operators.features import filter_cohorts
from carryrisk.operators.ordering import with_tile
from carryrisk.operators.ratings import outcome_count_aggs

CLASS_NAMES = ("Non-Default", "Default")
_CONFUSION_CELLS = [(actual, predicted) for actual in (0, 1) for predicted in (0, 1)]


def join_scores_to_labels(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """Join current scores to their loans, dropping unknown and unlabelled borrowers."""
    return scores.join(loans.filter(is_labelled()), "customer_id")


def expand_to_book_and_portfolio_grains(df: DataFrame) -> DataFrame:
    """Emit each row at ``grain`` 'book' with a null portfolio, and at 'portfolio' if it has one."""
    portfolio = col("portfolio_id")
    return (
        filter_cohorts(df, {"book": lit(True), "portfolio": portfolio.isNotNull()})
        .withColumnRenamed("cohort", "grain")
        .withColumn("portfolio_id", when(col("grain") == "portfolio", portfolio))
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _confusion_cell(actual: int, predicted: int) -> Column:
    return col(f"cell_{actual}{predicted}")


def _count_confusion_cells(
    pairs: DataFrame, threshold: float, by: Sequence[str], weight: str | None
) -> DataFrame:
    label = col("is_default")
    prediction = classify(threshold=threshold)
    row_weight = col(weight) if weight else lit(1)
    cells = {
        (a, p): total(when((label == a) & (prediction == p), row_weight))
        for a, p in _CONFUSION_CELLS
    }
    return pairs.groupBy(*by).agg(
        *[cells[a, p].alias(f"cell_{a}{p}") for a, p in _CONFUSION_CELLS]
    )


def confusion_matrix(
    pairs: DataFrame,
    threshold: float = CALL_THRESHOLD,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count all four combinations of actual and predicted class, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            _confusion_cell(actual, predicted).alias("loan_count"),
        )
        for actual, predicted in _CONFUSION_CELLS
    ]
    return _count_confusion_cells(pairs, threshold, by, weight).select(
        *by, inline(array(*cells))
    )


def classification_report(
    pairs: DataFrame,
    threshold: float = CALL_THRESHOLD,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""

    def build_row(name: str, scores: Sequence[Column], support: Column) -> Column:
        score_names = ("precision_score", "recall_score", "f1_score")
        score_cols = [
            score.cast("double").alias(alias)
            for score, alias in zip(scores, score_names)
        ]
        return struct(
            lit(name).alias("report_line"), *score_cols, support.alias("support")
        )

    supports = [
        _confusion_cell(label, 0) + _confusion_cell(label, 1) for label in (0, 1)
    ]
    total_count = supports[0] + supports[1]
    scores = []
    for label, support in enumerate(supports):
        correct = _confusion_cell(label, label)
        predicted = _confusion_cell(0, label) + _confusion_cell(1, label)
        scores.append(
            [
                _safe_divide(correct, predicted),
                _safe_divide(correct, support),
                _safe_divide(2 * correct, predicted + support),
            ]
        )
    weighted = [
        _safe_divide(a * supports[0] + b * supports[1], total_count)
        for a, b in zip(*scores)
    ]
    report_rows = [
        *map(build_row, CLASS_NAMES, scores, supports),
        build_row(
            "accuracy",
            [
                lit(None),
                lit(None),
                _safe_divide(
                    _confusion_cell(0, 0) + _confusion_cell(1, 1), total_count
                ),
            ],
            total_count,
        ),
        build_row("macro avg", [(a + b) / 2 for a, b in zip(*scores)], total_count),
        build_row("weighted avg", weighted, total_count),
    ]
    return _count_confusion_cells(pairs, threshold, by, weight).select(
        *by, inline(array(*report_rows))
    )


def accuracy(
    pairs: DataFrame,
    threshold: float = ACCURACY_THRESHOLD,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute accuracy alongside the majority-class baseline."""
    non_defaults, defaults = (
        _confusion_cell(label, 0) + _confusion_cell(label, 1) for label in (0, 1)
    )
    total_count = non_defaults + defaults
    correct = _confusion_cell(0, 0) + _confusion_cell(1, 1)
    return _count_confusion_cells(pairs, threshold, by, weight).select(
        *by,
        total_count.alias("loan_count"),
        correct.alias("correct"),
        try_divide(correct, total_count).alias("accuracy"),
        try_divide(greatest(non_defaults, defaults), total_count).alias(
            "majority_share"
        ),
    )


def threshold_sweep(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and F1 at each whole-percent threshold, flagging the best F1.

    Each pair is counted once, at the lowest threshold that classifies it as non-default. Running
    sums over a group's 101 rows then give the counts for every threshold.
    """
    rounded_percent = rint(col("pd") * 100)
    min_negative_threshold = rounded_percent.cast("int") + (
        col("pd") > rounded_percent / 100
    ).cast("int")
    counts = struct(
        count_if(col("is_default") == 1).alias("defaults"),
        count_if(col("is_default") == 0).alias("others"),
    )
    running_window = Window.partitionBy(*by).orderBy("threshold_percent")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket = try_element_at("cleared", "threshold_percent")
    defaults = coalesce(bucket.defaults, lit(0))
    non_defaults = coalesce(bucket.others, lit(0))
    f1_numerator = 2 * col("true_positives")
    misclassified = col("false_positives") + col("false_negatives")
    rank_window = Window.partitionBy(*by).orderBy(desc("f1_score"), "threshold_percent")
    return (
        pairs.groupBy(*by, min_negative_threshold.alias("percent"))
        .agg(counts.alias("counts"))
        .groupBy(*by)
        .agg(
            map_from_entries(collect_list(struct("percent", "counts"))).alias("cleared")
        )
        .withColumn("threshold_percent", explode(sequence(lit(0), lit(100))))
        .select(
            *by,
            "threshold_percent",
            (
                F.sum(defaults).over(full_window) - F.sum(defaults).over(running_window)
            ).alias("true_positives"),
            (
                F.sum(non_defaults).over(full_window)
                - F.sum(non_defaults).over(running_window)
            ).alias("false_positives"),
            F.sum(defaults).over(running_window).alias("false_negatives"),
            F.sum(non_defaults).over(running_window).alias("true_negatives"),
        )
        .withColumn(
            "f1_score", _safe_divide(f1_numerator, f1_numerator + misclassified)
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def decile_calibration(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare predicted and observed default rates by PD decile; decile 1 is the riskiest."""
    predictions = pairs.select(*by, "customer_id", "pd", "is_default")
    running_window = Window.partitionBy(*by).orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capture_rate = try_divide(
        F.sum("defaults").over(running_window), F.sum("defaults").over(full_window)
    )
    return (
        with_tile(predictions, [desc("pd"), "customer_id"], 10, "decile", by)
        .groupBy(*by, "decile")
        .agg(
            *outcome_count_aggs(),
            F.min("pd").alias("min_pd"),
            F.max("pd").alias("max_pd"),
            avg("pd").alias("mean_pd"),
            avg("is_default").alias("observed_rate"),
        )
        .withColumn("captured_share", capture_rate)
    )
