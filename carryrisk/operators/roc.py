"""ROC curve and AUC, which measure how well a model ranks defaulters above non-defaulters.

These functions take the same score-label pairs and ``by`` columns as
:mod:`carryrisk.operators.metrics`. Pairs are pre-aggregated per distinct probability, so ties add
no work. Running sums are distributed across tasks to avoid sorting all of a model's scores in a
single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from carryrisk.operators.ordering import SortedGroups, sort_groups
from carryrisk.operators.quantiles import SKETCH_ACCURACY

_SKETCH_POINTS = 500


def _class_count_aggs() -> list[Column]:
    return [
        count_if(col("is_default") == 1).alias("defaults"),
        count_if(col("is_default") == 0).alias("non_defaults"),
    ]


def build_roc_steps(pairs: DataFrame, by: Sequence[str] = ()) -> SortedGroups:
    """Materialize the ``defaults`` and ``non_defaults`` counts per ``pd``, highest ``pd`` first."""
    return sort_groups(
        pairs.groupBy(*by, "pd").agg(*_class_count_aggs()), [-col("pd")], by
    )


def _auc_agg() -> Column:
    """Return the AUC aggregate; requires ``running_defaults`` summed in descending ``pd`` order."""
    defaults_ranked_above = col("running_defaults") - col("defaults") / 2
    comparison_count = F.sum("defaults").cast("double") * F.sum("non_defaults")
    return try_divide(
        F.sum(col("non_defaults") * defaults_ranked_above), comparison_count
    )


def roc_auc(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, giving ties half weight; null if either class is absent."""
    return roc_auc_from_steps(build_roc_steps(pairs, by))


def roc_auc_from_steps(steps: SortedGroups) -> DataFrame:
    """Compute :func:`roc_auc` from the output of :func:`build_roc_steps`."""
    return (
        steps.with_running_sums({"defaults": "defaults"})
        .rows()
        .groupBy(*steps.by)
        .agg(
            F.sum("defaults").alias("defaults"),
            F.sum("non_defaults").alias("non_defaults"),
            _auc_agg().alias("auc"),
        )
    )


def roc_curve(
    pairs: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Compute false and true positives at each distinct probability, with the origin as point 0.

    ``drop_intermediate`` drops interior points whose incoming and outgoing steps are equal.
    """
    return roc_curve_from_steps(build_roc_steps(pairs, by), drop_intermediate)


def roc_curve_from_steps(
    steps: SortedGroups, drop_intermediate: bool = True
) -> DataFrame:
    """Compute :func:`roc_curve` from the output of :func:`build_roc_steps`."""
    keep_point = lit(True)
    if drop_intermediate:
        step = struct("defaults", "non_defaults")
        steps = steps.with_neighbours("step", step)
        keep_point = col("previous_step").isNull() | ~col("next_step").eqNullSafe(step)
    cumulative_counts = steps.with_running_sums(
        {"points": keep_point.cast("int"), "false": "non_defaults", "true": "defaults"}
    ).rows()

    # Duplicate each group's first point with weight 0 to produce the origin.
    weights = when(col("running_points") == 1, lit([0, 1])).otherwise(lit([1]))
    weight = col("weight")
    false_positives = weight * col("running_false")
    true_positives = weight * col("running_true")
    return (
        cumulative_counts.filter(keep_point)
        .withColumn("weight", explode(weights))
        .select(
            *steps.by,
            (weight * col("running_points")).alias("point_no"),
            when(weight == 1, col("pd")).alias("threshold"),
            false_positives.alias("false_positives"),
            true_positives.alias("true_positives"),
            try_divide(false_positives, "total_false").alias("fpr"),
            try_divide(true_positives, "total_true").alias("tpr"),
        )
    )


def approx_roc_auc(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the ROC AUC to within 0.003 in a single pass, for any score distribution.

    Each class is summarized by 500 evenly spaced quantiles. This shifts its CDF by at most 0.001
    plus the sketch error of 0.0005, and the AUC error is bounded by the sum over both classes.
    """
    quantile_levels = ", ".join(
        str((i + 0.5) / _SKETCH_POINTS) for i in range(_SKETCH_POINTS)
    )
    sketches = pairs.groupBy(*by, "is_default").agg(
        count("*").alias("size"),
        percentile_approx(
            "pd", expr(f"array({quantile_levels})"), SKETCH_ACCURACY
        ).alias("points"),
    )
    class_size_aggs = {
        name: F.max(when(col("is_default") == label, col("size")).otherwise(0))
        for name, label in (("all_defaults", 1), ("all_non_defaults", 0))
    }
    pd_desc_window = Window.partitionBy(*by).orderBy(desc("pd"))
    return (
        sketches.withColumn("pd", explode("points"))
        .groupBy(*by, "pd")
        .agg(
            *_class_count_aggs(),
            *[size.alias(name) for name, size in class_size_aggs.items()],
        )
        .withColumn("running_defaults", F.sum("defaults").over(pd_desc_window))
        .groupBy(*by)
        .agg(
            F.max("all_defaults").alias("defaults"),
            F.max("all_non_defaults").alias("non_defaults"),
            _auc_agg().alias("auc_estimate"),
        )
    )
