"""Validate ranks, running sums and quantiles across partitions against pandas and NumPy."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, lit

from carryrisk.operators import ordering, quantiles
from carryrisk.operators.correlation import correlation_matrix
from carryrisk.operators.histograms import histogram
from carryrisk.operators.profiling import describe_columns, profile_columns
from tests.support import make_df, to_dicts, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

GROUPED_VALUES = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3, None]), st.integers(-3, 3)),
    min_size=1,
    max_size=60,
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(values=GROUPED_VALUES)
def test_partitioned_results_match_global_sort(spark, values):
    df = make_df(
        spark, "id int, team int, x int", [(n, *row) for n, row in enumerate(values)]
    )
    order_by, group_by = [-col("x"), "id"], ["team"]
    groups = ordering.sort_groups(df, order_by, group_by).with_neighbours("id", "id")
    actual = ordering.with_tile(
        groups.with_running_sums({"x": "x"}).rows(), order_by, 4, "tile", group_by
    )
    actual = ordering.with_rank(actual, "x", "rank", group_by)
    actual = ordering.with_row_number(actual, order_by, "place")

    sorted_rows = sorted(to_dicts(df), key=lambda row: (-row["x"], row["id"]))
    expected = []
    for row_number, row in enumerate(sorted_rows, start=1):
        group_rows = [other for other in sorted_rows if other["team"] == row["team"]]
        index, ids = group_rows.index(row), [
            None,
            *[other["id"] for other in group_rows],
            None,
        ]
        window_values = {
            "previous_id": ids[index],
            "next_id": ids[index + 2],
            "running_x": sum(other["x"] for other in group_rows[: index + 1]),
            "total_x": sum(other["x"] for other in group_rows),
            "tile": 1 + 4 * index // len(group_rows),
            "rank": 1 + sum(other["x"] > row["x"] for other in group_rows),
            "place": row_number,
        }
        expected.append(row | window_values)
    assert to_dicts(actual.orderBy("place")) == expected


def test_skewed_group_is_spread_across_partitions(spark):
    df = spark.range(80_000).withColumn("team", (col("id") % 10 == 0).cast("int"))
    partitioned = ordering.sort_groups(df, ["id"], ["team"]).sliced
    assert (
        max(size for _, size in to_sorted_tuples(partitioned.groupBy("_slice").count()))
        < 80_000 / 5
    )


def test_sorted_partitions_are_not_recomputed_after_executor_loss(spark):
    # The input is nondeterministic, so any recomputation would change the result.
    random_col = expr("reflect('java.lang.Math', 'random')").alias("noise")
    df = spark.range(5_000).select("id", random_col)
    running_sums = ordering.with_running_sums(df, ["noise", "id"], {"rows": lit(1)})
    before = sorted(running_sums.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(running_sums.collect()) == before
    assert sorted(row.running_rows for row in before) == list(range(1, 5_001))


def test_quartiles_are_exact_when_bounded_by_sketch(spark):
    rng = np.random.default_rng(3)
    size = 50_002
    pandas_df = pd.DataFrame(
        {
            "smooth": rng.lognormal(size=size),
            "rising": np.arange(size, dtype=float),
            "one_hot_value": np.where(
                rng.random(size) < 0.4, 0.1, rng.normal(size=size)
            ),
            "two_halves": np.arange(size) % 2 * 1e6,
            "gappy": np.where(rng.random(size) < 0.9, np.nan, rng.normal(size=size)),
        }
    )
    summary = describe_columns(
        spark.createDataFrame(pandas_df).repartition(13), list(pandas_df)
    )
    for name, _, row_count, *stats in to_sorted_tuples(summary):
        assert [row_count, *stats] == pytest.approx(
            [size, *pandas_df[name].describe()], rel=1e-12
        )


def test_quantile_outside_sketch_bounds_raises(spark):
    with mock.patch.object(
        quantiles, "sketch_columns", return_value={"id": [60.0, 70.0]}
    ):
        with pytest.raises(SparkRuntimeException, match="outside the bracket"):
            quantiles.exact_quantiles(spark.range(100), {"id": 100}, [0.5]).collect()


@pytest.mark.parametrize("values", [list(range(31)), [5, 5], [-2.5, 0.1, 0.2, 7, 1e6]])
def test_histogram_matches_numpy(spark, values):
    df = make_df(
        spark, "x double", [(value,) for value in [*values, None, np.nan, np.inf]]
    )
    counts, edges = np.histogram(values, 30)
    expected = np.column_stack([np.arange(1, 31), edges[:-1], edges[1:], counts])
    assert np.array(to_sorted_tuples(histogram(df, "x"))) == pytest.approx(expected)


def test_correlation_uses_pairwise_complete_rows(spark):
    complete_rows = [(1e9 + n, 0.1, float(n * n)) for n in range(50)]
    df = make_df(
        spark,
        "far double, flat double, square double",
        [*complete_rows, (None, 9.0, 1e30)],
    )
    matrix = correlation_matrix(df.repartition(7), df.columns)
    actual = {(a, b): (count, value) for a, b, count, value in to_sorted_tuples(matrix)}
    expected = np.corrcoef(np.arange(50), np.arange(50) ** 2)[0, 1]
    assert actual["far", "flat"] == actual["flat", "far"] == (50, None)
    assert actual["far", "square"] == (50, pytest.approx(expected, abs=1e-8))
    assert actual["flat", "flat"] == (51, pytest.approx(1))


def test_column_profile_counts_nan_as_missing(spark):
    df = make_df(
        spark, "name string, x double", [("a", np.nan), (None, 1.0), ("b", None)]
    )
    assert to_sorted_tuples(profile_columns(df)) == [
        ("name", "string", 3, 2),
        ("x", "double", 3, 1),
    ]
