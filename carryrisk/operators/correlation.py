"""Pairwise Pearson correlation, using the rows where both columns have a value."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    get,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from carryrisk.functions.literals import explode_records, create_literal_df
from carryrisk.operators.quantiles import select_finite_doubles

_PAIR_SCHEMA = "column_a string, column_b string, a int, b int"


def _moments_by_null_pattern(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count (``size``) and ``moments``, in column order, for each null pattern.

    The columns are unpivoted to keep the aggregation narrow enough for code generation.
    """
    null_mask = sum(
        col(name).isNull().cast("bigint") * 2**i for i, name in enumerate(columns)
    )
    moments = struct(
        "_place",
        avg("_value").alias("mean"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
        array(*[covar_pop("_value", name) for name in columns]).alias("covariances"),
    )
    return (
        select_finite_doubles(df, columns)
        .withColumn("_pattern", null_mask)
        .select("*", posexplode(array(*columns)).alias("_place", "_value"))
        .groupBy("_pattern", "_place")
        .agg(count("*").alias("size"), moments.alias("moments"))
        .groupBy("_pattern", "size")
        .agg(sort_array(collect_list("moments")).alias("moments"))
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``pair_count`` and ``correlation`` for each ordered pair of columns.

    The correlation is null if either column is constant over the pair's rows. Moments are computed
    per null pattern in a single scan, then pooled over the patterns where both columns are present.
    """
    pairs = [
        {"column_a": x, "column_b": y, "a": a, "b": b}
        for (a, x), (b, y) in itertools.product(enumerate(columns), repeat=2)
    ]
    pair_keys = ["column_a", "column_b"]
    size, x, y, dx, dy = map(col, ("size", "x", "y", "dx", "dy"))
    pair_window = Window.partitionBy(*pair_keys)

    def center_mean(moments: Column) -> Column:
        return moments.mean - F.sum(size * moments.mean).over(pair_window) / F.sum(
            size
        ).over(pair_window)

    def pool_comoments(moments: Column, index_col: str, between_term: Column) -> Column:
        return F.sum(size * (get(moments.covariances, index_col) + between_term))

    both_vary = (F.min(x.low) < F.max(x.high)) & (F.min(y.low) < F.max(y.high))
    correlation = try_divide(
        pool_comoments(x, "b", dx * dy),
        sqrt(pool_comoments(x, "a", dx * dx)) * sqrt(pool_comoments(y, "b", dy * dy)),
    )
    correlations = (
        _moments_by_null_pattern(df, columns)
        .select("*", explode_records(pairs, _PAIR_SCHEMA))
        .withColumns({"x": get("moments", "a"), "y": get("moments", "b")})
        .filter(x.mean.isNotNull() & y.mean.isNotNull())
        .withColumns({"dx": center_mean(x), "dy": center_mean(y)})
        .groupBy(*pair_keys)
        .agg(
            F.sum(size).alias("pair_count"),
            when(both_vary, correlation).alias("correlation"),
        )
    )
    all_pairs = create_literal_df(df.sparkSession, pairs, _PAIR_SCHEMA).select(
        *pair_keys
    )
    return all_pairs.join(correlations, pair_keys, "left").fillna(0, ["pair_count"])
