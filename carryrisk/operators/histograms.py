"""Equal-width histograms that include empty bins.

Bins cover the minimum to the maximum finite value, and the last bin includes its upper edge. A
constant column uses its value plus or minus 0.5. One scan computes the bounds and a second counts
the rows, regardless of how many histograms are requested.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from carryrisk.functions.numbers import finite_or_null
from carryrisk.operators.features import filter_cohorts
from carryrisk.operators.quantiles import unpivot_finite_values
from carryrisk.workspace import materialize

NUM_BINS = 30


def _span(value_col: str) -> Column:
    """Return an aggregate expression for the histogram bounds, a struct of ``low`` and ``high``."""
    padding = when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    return struct(
        (F.min(value_col) - padding).alias("low"),
        (F.max(value_col) + padding).alias("high"),
    )


def _assign_bin(value_col: str, bounds: Column, bins: int) -> Column:
    position = try_divide(
        bins * (col(value_col) - bounds.low), bounds.high - bounds.low
    )
    return least(floor(position) + 1, lit(bins)).cast("int")


def _bin_edge(edge_index: Column, bounds: Column, bins: int) -> Column:
    return bounds.low + edge_index * (bounds.high - bounds.low) / bins


def _explode_bins(first_bin: int, bins: int) -> Column:
    return explode(sequence(lit(first_bin), lit(bins)))


def _compute_histograms(values: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Compute one histogram of ``value`` per group.

    The number of groups is bounded by the caller's lists of columns and cohorts.
    """
    by, bounds = list(by), col("span")
    bounds_df = materialize(values.groupBy(*by).agg(_span("value").alias("span")))
    counts = (
        values.join(broadcast(bounds_df), by)
        .groupBy(*by, _assign_bin("value", bounds, bins).alias("bin_no"))
        .count()
    )
    return (
        bounds_df.withColumn("bin_no", _explode_bins(1, bins))
        .join(broadcast(counts), [*by, "bin_no"], "left")
        .select(
            *by,
            "bin_no",
            _bin_edge(col("bin_no") - 1, bounds, bins).alias("lower_edge"),
            _bin_edge(col("bin_no"), bounds, bins).alias("upper_edge"),
            coalesce("count", lit(0)).alias("loan_count"),
        )
    )


def histogram(df: DataFrame, column: str, bins: int = NUM_BINS) -> DataFrame:
    """Return the bin edges and counts for one column, or no rows if it has no finite values."""
    return _compute_histograms(
        unpivot_finite_values(df, [column]), ["column_name"], bins
    ).drop("column_name")


def cohort_histogram(
    df: DataFrame,
    columns: Sequence[str],
    cohorts: Mapping[str, Column],
    bins: int = NUM_BINS,
) -> DataFrame:
    """Compute a histogram per ``cohort`` and ``column_name``, each with its own bounds."""
    values = unpivot_finite_values(
        filter_cohorts(df, cohorts), columns, keep=["cohort"]
    )
    return _compute_histograms(values, ["cohort", "column_name"], bins)


def joint_histogram(
    df: DataFrame, axes: Mapping[str, str], bins: int = NUM_BINS
) -> DataFrame:
    """Compute a 2D histogram for ``{axis: column}`` over rows where both values are finite.

    Each axis gets ``<axis>_bin`` and ``<axis>_lower`` columns. Bin 0 is the total over an axis,
    so those rows give the other column's marginal distribution.
    """
    x, y = axes
    points = df.select(
        *[
            finite_or_null(col(column).cast("double")).alias(axis)
            for axis, column in axes.items()
        ]
    ).dropna()
    bounds_df = materialize(
        points.agg(*[_span(axis).alias(f"{axis}_span") for axis in axes]).filter(
            col(f"{x}_span.low").isNotNull()
        )
    )
    bin_cols = [f"{x}_bin", f"{y}_bin"]
    counts = (
        points.withColumns(
            {name: bounds_df.select(name).scalar() for name in bounds_df.columns}
        )
        .groupBy(
            *[_assign_bin(a, col(f"{a}_span"), bins).alias(f"{a}_bin") for a in axes]
        )
        .count()
        .groupingSets([bin_cols, bin_cols[:1], bin_cols[1:]], *bin_cols)
        .agg(F.sum("count").alias("loan_count"))
        .fillna(0, bin_cols)
    )

    def get_lower_edge(axis: str) -> Column:
        bin_number = col(f"{axis}_bin")
        edge = _bin_edge(bin_number - 1, col(f"{axis}_span"), bins)
        return when(bin_number > 0, edge).alias(f"{axis}_lower")

    return (
        bounds_df.withColumn(bin_cols[0], _explode_bins(0, bins))
        .withColumn(bin_cols[1], _explode_bins(0, bins))
        .filter(greatest(*bin_cols) > 0)
        .join(broadcast(counts), bin_cols, "left")
        .select(*bin_cols, get_lower_edge(x), get_lower_edge(y), "loan_count")
        .fillna(0, ["loan_count"])
    )
