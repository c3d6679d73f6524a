"""Test that task sizes stay bounded as tables grow."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from carryrisk.plans import losses_sql
from carryrisk.sizing import TASK_BYTES_KEY
from carryrisk.sources.keyed_table import BUCKET_BYTES_KEY, KeyedTable
from carryrisk.sources.versions import list_live_versions
from carryrisk.streaming.loans import track_rating_exposure
from carryrisk.streaming.prices import track_price_trends
from carryrisk.streaming.scores import track_portfolio_loss
from carryrisk.streaming.totals import add_to_totals
from tests.support import add_file, assert_matches_sql, to_sorted_tuples, write_tables


def count_rows_per_file(spark, table_dir):
    """Return the row count per file, and therefore per write task, of a bucketed table."""
    [version] = list_live_versions(spark, str(table_dir))
    assert version.buckets > 1
    return [
        pq.read_metadata(path).num_rows
        for path in Path(version.path).rglob("*.parquet")
    ]


def test_bucket_write_is_split_across_tasks_with_skewed_leading_key(
    spark, configure, tmp_path
):
    configure({BUCKET_BYTES_KEY: "400000", TASK_BYTES_KEY: "20000"})
    skewed_df = spark.range(45_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS series_id", "id AS day", "xxhash64(id) AS price"
    )
    table = KeyedTable(spark, str(tmp_path), ["series_id", "day"])
    table.start_from(skewed_df)
    assert max(count_rows_per_file(spark, tmp_path)) < 45_000 / 15
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(skewed_df)
    assert table.read(matching=spark.range(2).toDF("series_id")).count() == 15_001


def test_large_score_feed_write_is_split_across_tasks(spark, configure, tmp_path):
    configure({BUCKET_BYTES_KEY: "100000", TASK_BYTES_KEY: "10000"})
    loans = [(n, n % 3, 1, 100.0 + n, 1.0, 1.0, 1, 700, 0) for n in range(500)]
    scores = [(n, n % 2, n // 2, n / 12_007, "2025-01-01") for n in range(12_000)]
    data_dir = write_tables(tmp_path / "in", loans=loans, pd_scores=scores)
    losses_df = track_portfolio_loss(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(losses_df, data_dir, losses_sql.STREAM_PORTFOLIO_LOSS)
    rows_per_file = count_rows_per_file(spark, tmp_path / "out" / "current_scores")
    assert sum(rows_per_file) == 12_000 and max(rows_per_file) < 12_000 / 8


@pytest.fixture
def too_few_partitions(configure):
    """Configure the session so two shuffle partitions are far too few for thousands of rows."""
    configure(
        {
            TASK_BYTES_KEY: "5000",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


DAY = "2025-01-31"
LOAN = (1, 1, 100.0, 1.0, 1.0, 1, 700, 0)


@pytest.mark.usefixtures("too_few_partitions")
@pytest.mark.parametrize(
    ("job", "feed", "table", "row"),
    [
        (
            track_portfolio_loss,
            "pd_scores",
            "current_scores",
            lambda n: (n, 1, n, 0.5, DAY),
        ),
        (
            track_price_trends,
            "price_quotes",
            "curve",
            lambda n: (n, n, DAY, 9, DAY, DAY),
        ),
        (
            track_rating_exposure,
            "loan_updates",
            "book",
            lambda n: (n, n, *LOAN, False, DAY, DAY),
        ),
    ],
)
def test_large_micro_batch_merge_is_split_across_tasks(
    spark, tmp_path, job, feed, table, row
):
    data_dir = write_tables(tmp_path / "in", **{feed: [row(n) for n in range(12_000)]})
    job(spark, data_dir, str(tmp_path))
    latest_version = list_live_versions(spark, str(tmp_path / table))[-1]
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in Path(latest_version.path).glob("*.parquet")
    ]
    assert sum(rows_per_file) == 12_000 and max(rows_per_file) < 12_000 / 8
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


@pytest.mark.usefixtures("too_few_partitions")
def test_small_micro_batch_join_to_large_loan_book_is_split_across_tasks(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", loans=[(n, *LOAN) for n in range(20_000)])
    add_file(data_dir, "pd_scores", [(n, 1, n, 0.5, DAY) for n in range(200)])
    with mock.patch(
        "carryrisk.streaming.scores.add_to_totals", wraps=add_to_totals
    ) as add_to_totals_spy:
        losses_df = track_portfolio_loss(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(losses_df, data_dir, losses_sql.STREAM_PORTFOLIO_LOSS)
    deltas_df = add_to_totals_spy.call_args.args[2]
    assert deltas_df.select(spark_partition_id()).distinct().count() > 4
