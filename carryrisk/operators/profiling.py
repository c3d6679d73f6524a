"""Summaries, counts and previews for exploring a table before modelling it."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    get,
    inline,
    isnan,
    lit,
    row_number,
    stddev_samp,
    struct,
)

from carryrisk.functions.literals import create_literal_df
from carryrisk.operators.ordering import Order, with_row_number
from carryrisk.operators.quantiles import (
    exact_quantiles,
    select_finite_doubles,
    sketch_columns,
)
from carryrisk.workspace import materialize

QUARTILES = {25: 0.25, 50: 0.5, 75: 0.75}


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's name, type, row count and count of non-null, non-NaN values."""

    def build_profile(name: str, data_type: str) -> Column:
        is_not_nan = ~isnan(name) if data_type in ("float", "double") else lit(True)
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            count_if(col(name).isNotNull() & is_not_nan).alias("non_null"),
        )

    profiles = array(
        *[build_profile(name, data_type) for name, data_type in rows.dtypes]
    )
    return rows.agg(profiles.alias("columns")).select(inline("columns"))


def describe_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of finite values."""

    def build_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(rows.schema[name].dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("non_null"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("std_dev"),
            F.min(name).alias("minimum"),
            F.max(name).alias("maximum"),
        )

    aggregated = select_finite_doubles(rows, columns).agg(
        array(*map(build_stats, columns)).alias("all")
    )
    stats = materialize(aggregated.select(inline("all")))
    counts = dict(stats.select("column_name", "non_null").collect())
    quartiles = exact_quantiles(rows, counts, list(QUARTILES.values()))
    return stats.join(quartiles, "column_name", "left").select(
        *stats.drop("maximum").columns,
        *[
            get("quantiles", i).alias(f"q{percent}")
            for i, percent in enumerate(QUARTILES)
        ],
        "maximum",
    )


def approx_quartiles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate quartiles, one row per column and quartile, without shuffling the values."""
    counts = select_finite_doubles(rows, columns).select(*map(F.count, columns)).first()
    estimates = sketch_columns(rows, columns, list(QUARTILES.values()))
    records = [
        {
            "column_name": name,
            "quantile_percent": percent,
            "non_null": count,
            "estimate": estimate,
        }
        for name, count in zip(columns, counts)
        for percent, estimate in itertools.zip_longest(QUARTILES, estimates[name])
    ]
    schema = (
        "column_name string, quantile_percent int, non_null bigint, estimate double"
    )
    return create_literal_df(rows.sparkSession, records, schema)


def sort_summary(summary: DataFrame, order: Order, bounded: bool = False) -> DataFrame:
    """Add a 1-based ``sort_position``, since stored tables do not preserve row order.

    Set ``bounded`` for low-cardinality keys, such as outcomes or ratings, to number the rows in a
    single task.
    """
    if bounded:
        return summary.withColumn(
            "sort_position", row_number().over(Window.orderBy(*order))
        )
    numbered = with_row_number(summary, order, "sort_position")
    return numbered.withColumn("sort_position", col("sort_position").cast("int"))


def _count_combinations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    non_null_rows = rows.dropna(subset=list(columns))
    return non_null_rows.groupBy(*columns).agg(F.count("*").alias("loan_count"))


def value_counts(rows: DataFrame, column: str, bounded: bool = False) -> DataFrame:
    """Return the count and share of each non-null value, ranked by descending frequency."""
    counts = _count_combinations(rows, [column])
    counts = sort_summary(counts, [desc("loan_count"), column], bounded)
    sum_expr = F.sum("loan_count")
    total = (
        sum_expr.over(Window.partitionBy())
        if bounded
        else counts.select(sum_expr).scalar()
    )
    share = col("loan_count") / total
    return counts.select(column, "loan_count", share.alias("share"), "sort_position")


def group_value_counts(
    rows: DataFrame, key: str, column: str, bounded: bool = False
) -> DataFrame:
    """Count each observed combination of key and value, ranked by ascending frequency."""
    counts = _count_combinations(rows, [key, column])
    return sort_summary(counts, ["loan_count", key, column], bounded)


def group_mean(rows: DataFrame, key: str, means: Mapping[str, str]) -> DataFrame:
    """Compute the row count and named column means per non-null key, numbered in key order."""
    mean_aggs = [avg(column).alias(name) for name, column in means.items()]
    groups = rows.dropna(subset=[key]).groupBy(key)
    return sort_summary(groups.agg(F.count("*").alias("loan_count"), *mean_aggs), [key])


def label_crosstab(loans: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count loans, labelled loans, non-defaults and defaults for every value of each attribute."""
    label = col("is_default")
    return (
        loans.unpivot("is_default", list(attributes), "attribute", "attribute_value")
        .filter(col("attribute_value").isNotNull())
        .groupBy("attribute", "attribute_value")
        .agg(
            F.count("*").alias("loan_count"),
            F.count(label).alias("labelled"),
            count_if(label == 0).alias("non_defaults"),
            count_if(label == 1).alias("defaults"),
        )
    )


def _with_sort_position(small_df: DataFrame, key: str) -> DataFrame:
    return small_df.select(
        row_number().over(Window.orderBy(key)).alias("sort_position"), "*"
    )


def first_rows(rows: DataFrame, key: str, count: int = 5) -> DataFrame:
    """Return the rows with the smallest keys, numbered by key. Tasks keep only ``count`` rows."""
    return _with_sort_position(rows.orderBy(key).limit(count), key)


def last_rows(rows: DataFrame, key: str, count: int = 5) -> DataFrame:
    """Return the rows with the largest keys, numbered by ascending key."""
    return _with_sort_position(rows.orderBy(desc(key)).limit(count), key)
