"""Exact and approximate quantiles for columns too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    get,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    raise_error,
    signum,
    struct,
    when,
)

from carryrisk.functions.numbers import finite_or_null
from carryrisk.operators.ordering import with_running_sums

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000
_BRACKET = 3 / SKETCH_ACCURACY


def select_finite_doubles(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then ``columns`` cast to double with non-finite values set to null."""
    return rows.select(
        *keep,
        *[finite_or_null(col(name).cast("double")).alias(name) for name in columns],
    )


def unpivot_finite_values(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns' finite values into ``column_name`` and ``value``."""
    return (
        select_finite_doubles(rows, columns, keep)
        .unpivot(list(keep), list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
    )


def sketch_columns(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Estimate each column's quantiles from tree-merged sketches; empty if no value is finite."""
    values = select_finite_doubles(rows, columns)
    estimates = values.approxQuantile(
        list(columns), list(probabilities), 1 / SKETCH_ACCURACY
    )
    return dict(zip(columns, estimates))


def approx_quantiles_by_group(
    rows: DataFrame, value: str, percents: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Return an ``estimate`` and exact ``non_null`` count per group and ``quantile_percent``."""
    estimates = percentile_approx(
        value, [percent / 100 for percent in percents], SKETCH_ACCURACY
    )
    return (
        rows.groupBy(*by)
        .agg(F.count(value).alias("non_null"), estimates.alias("estimates"))
        .select("*", posexplode(lit(list(percents))).alias("place", "quantile_percent"))
        .select(
            *by,
            "quantile_percent",
            "non_null",
            get("estimates", "place").alias("estimate"),
        )
    )


def _estimate_quantile_bounds(
    values: DataFrame, finite_counts: Mapping[str, int], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Estimate bounds enclosing the two ranks adjacent to each quantile, per non-empty column."""

    def get_bound_probs(count: int) -> list[float]:
        margin = _BRACKET + 2 / count
        return [
            min(max(p + sign * margin, 0), 1)
            for p in sorted(probabilities)
            for sign in (-1, 1)
        ]

    bound_probs = {
        name: get_bound_probs(count) for name, count in finite_counts.items() if count
    }
    all_probs = sorted(set().union(*bound_probs.values()))
    estimates = (
        sketch_columns(values, list(bound_probs), all_probs) if bound_probs else {}
    )
    return {
        name: [estimates[name][all_probs.index(p)] for p in bound_probs[name]]
        for name in bound_probs
    }


def _clamp_to_bounds(bounds_by_column: Mapping[str, Sequence[float]]) -> Column:
    """Clamp any ``value`` outside all intervals to an interval bound, preserving sort order."""
    value, clamped = col("value"), col("value")
    for name, bounds in bounds_by_column.items():
        column_expr = when(value > bounds[-1], bounds[-1])
        for low, high in zip(bounds[::2], bounds[1::2]):
            column_expr = column_expr.when(value <= high, greatest(value, lit(low)))
        clamped = when(col("column_name") == name, column_expr).otherwise(clamped)
    return clamped


def exact_quantiles(
    rows: DataFrame, finite_counts: Mapping[str, int], probabilities: Sequence[float]
) -> DataFrame:
    """Compute an array of exact, linearly interpolated ``quantiles`` per ``column_name``.

    ``finite_counts`` maps each column to its number of finite values. A sketch first bounds each
    quantile, and values outside the bounds are clamped, so only about 1% of values are shuffled.
    The distinct values are then counted and ranked across tasks. Raises an error if a target rank
    falls on a clamped value, which would mean the sketch exceeded its error bound.
    """
    bounds = _estimate_quantile_bounds(
        select_finite_doubles(rows, list(finite_counts)), finite_counts, probabilities
    )
    counts = (
        unpivot_finite_values(rows, list(finite_counts))
        .withColumn("coarse", _clamp_to_bounds(bounds))
        .groupBy(
            "column_name", "coarse", signum(col("value") - col("coarse")).alias("side")
        )
        .count()
    )

    def get_value_at_rank(rank: Column) -> Column:
        candidate = F.min(when(col("running_count") > rank, struct("coarse", "side")))
        bounds_error = raise_error("a quantile lies outside the bracket of its sketch")
        return when(candidate["side"] == 0, candidate["coarse"]).otherwise(bounds_error)

    def interpolate_quantile(probability: float) -> Column:
        rank = probability * (col("total_count") - 1)
        lower = get_value_at_rank(floor(rank))
        upper = get_value_at_rank(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    return (
        with_running_sums(
            counts, ["coarse", "side"], {"count": "count"}, ["column_name"]
        )
        .groupBy("column_name", "total_count")
        .agg(
            array(*[interpolate_quantile(p) for p in probabilities]).alias("quantiles")
        )
        .drop("total_count")
    )
