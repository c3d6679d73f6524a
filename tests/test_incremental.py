"""Tests that merges and streams match batch results regardless of batch boundaries or crashes."""

import contextlib
import itertools
import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from carryrisk.jobs import merging
from carryrisk.jobs.rescoring import rescore_changed_loans
from carryrisk.models.recipes import Recipe
from carryrisk.operators.feeds import CURVE_KEY, QUOTE_ORDER, priced_quotes
from carryrisk.plans import (
    evaluation_sql,
    loans_sql,
    losses_sql,
    prices_sql,
    ratings_sql,
    storage_sql,
)
from carryrisk.sources.keyed_table import BUCKET_BYTES_KEY, KeyedTable, upsert_latest
from carryrisk.sources.tables import read_table
from carryrisk.sources.versions import list_live_versions, stored_bytes
from carryrisk.streaming import loans, prices, scores, storage
from carryrisk.streaming.runner import Pace
from carryrisk.streaming.standing import build_static_lookup
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    to_dicts,
    to_sorted_tuples,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
STREAMS = [
    (prices.track_price_trends, "price_quotes", prices_sql.STREAM_PRICE_TREND),
    (
        storage.track_contract_values,
        "contract_legs",
        storage_sql.STREAM_CONTRACT_VALUES,
    ),
    (
        storage.track_inventory_breaches,
        "contract_legs",
        storage_sql.STREAM_INVENTORY_BREACHES,
    ),
    (loans.track_rating_exposure, "loan_updates", ratings_sql.STREAM_RATING_EXPOSURE),
    (scores.track_portfolio_loss, "pd_scores", losses_sql.STREAM_PORTFOLIO_LOSS),
    (
        scores.monitor_daily_scores,
        "pd_scores",
        evaluation_sql.STREAM_DAILY_SCORE_MONITOR,
    ),
]


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextlib.contextmanager
def stopping_after(upserts):
    """Simulate a crash after ``upserts`` committed upserts and assert that the block raises."""
    original_upsert = KeyedTable.upsert
    call_counter = itertools.count(1)

    def upsert_then_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        if next(call_counter) == upserts:
            raise Stopped("killed")

    with mock.patch.object(KeyedTable, "upsert", upsert_then_crash):
        with pytest.raises((Stopped, StreamingQueryException), match="killed"):
            yield


def write_first_third_of_feed(data_dir, feed):
    """Write the edge case tables with only the first third of ``feed``.

    Return the data directory and the two remaining chunks of the feed.
    """
    tables = generate_edge_case_tables()
    rows = tables[feed]
    offsets = [len(rows) * i // 3 for i in range(4)]
    first_chunk, *remaining_chunks = [
        rows[start:stop] for start, stop in itertools.pairwise(offsets)
    ]
    return write_tables(data_dir, **{**tables, feed: first_chunk}), remaining_chunks


@pytest.mark.parametrize(
    ("job", "feed", "sql"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_stream_handles_late_files_and_recovers_from_crashes(
    spark, tmp_path, job, feed, sql
):
    data_dir, remaining_chunks = write_first_third_of_feed(tmp_path / "in", feed)
    output = str(tmp_path / "out")
    assert_matches_sql(job(spark, data_dir, output), data_dir, sql)
    redelivered = remaining_chunks[0]
    for rows in [*remaining_chunks, redelivered]:
        add_file(data_dir, feed, rows)
    for upserts in (1, 2):
        with stopping_after(upserts):
            job(spark, data_dir, output, ONE_FILE_PER_BATCH)
    assert_matches_sql(job(spark, data_dir, output, ONE_FILE_PER_BATCH), data_dir, sql)


def test_updates_are_scored_exactly_once_without_refitting_model(spark, tmp_path):
    data_dir, remaining_chunks = write_first_third_of_feed(
        tmp_path / "in", "loan_updates"
    )
    output = str(tmp_path / "out")
    loans.score_loan_updates(spark, data_dir, output)
    for rows in remaining_chunks:
        add_file(data_dir, "loan_updates", rows)
    with mock.patch.object(Recipe, "fit", side_effect=AssertionError):
        with stopping_after(1):
            loans.score_loan_updates(spark, data_dir, output, ONE_FILE_PER_BATCH)
        resumed = to_dicts(
            loans.score_loan_updates(spark, data_dir, output, ONE_FILE_PER_BATCH)
        )
    expected = to_dicts(
        loans.score_loan_updates(spark, data_dir, str(tmp_path / "fresh"))
    )
    assert_same_rows(resumed, expected)
    assert spark.read.parquet(f"{output}/update_scores/*-*").count() == len(expected)


def test_late_injection_clears_inventory_breach(spark, tmp_path):
    contracts = [(1, 1, 0, 0, 0, 100, 100, 100, 0, None)]
    withdrawal = (1, 1, "withdraw", "2021-12-31")
    injection = (2, 1, "inject", "2021-06-30")
    data_dir = write_tables(
        tmp_path / "in",
        storage_contracts=contracts,
        contract_legs=[(*withdrawal, "2021-01-01")],
    )
    assert (
        storage.track_inventory_breaches(spark, data_dir, str(tmp_path / "out")).count()
        == 1
    )
    add_file(data_dir, "contract_legs", [(*injection, "2021-01-02")])
    assert (
        storage.track_inventory_breaches(spark, data_dir, str(tmp_path / "out")).count()
        == 0
    )


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    data_dir = tmp_path / "in [new]"
    output = str(tmp_path / "out")
    (data_dir / "pd_scores.parquet").mkdir(parents=True)
    assert scores.monitor_daily_scores(spark, str(data_dir), output).count() == 0
    add_file(data_dir, "pd_scores", [(1, 1, 1, 0.7, "2025-01-01 23:59:59")] * 2)
    [daily_metrics] = to_sorted_tuples(
        scores.monitor_daily_scores(spark, str(data_dir), output)
    )
    assert daily_metrics[2:] == (1, 0, 1, 0.7)


def test_stream_ingests_old_files_and_keys_dedup_state_by_id_only(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", pd_scores=[(1, 1, 1, 0.7, "2025-01-01")])
    output = str(tmp_path / "out")
    scores.monitor_daily_scores(spark, data_dir, output)
    add_file(data_dir, "pd_scores", [(n, 1, 1, 0.7, "2025-01-01") for n in (1, 2, 2)])
    os.utime(f"{data_dir}/pd_scores.parquet/part-1.parquet", (1e9, 1e9))
    assert scores.monitor_daily_scores(spark, data_dir, output).first().score_count == 2
    state = spark.read.format("statestore").load(f"{output}/daily_scores/progress")
    assert state.schema["key"].dataType.names == ["score_id"]


@pytest.mark.parametrize(
    ("job", "feed", "sql"),
    [
        (merging.merge_price_curve, "price_quotes", prices_sql.PRICE_CURVE_MERGE),
        (merging.merge_loan_book, "loan_updates", loans_sql.LOAN_BOOK_MERGE),
    ],
    ids=["curve", "book"],
)
def test_merge_handles_new_files_and_recovers_from_crashes(
    spark, tmp_path, job, feed, sql
):
    data_dir, remaining_chunks = write_first_third_of_feed(tmp_path / "in", feed)
    output = str(tmp_path / "out")
    assert_matches_sql(job(spark, data_dir, output), data_dir, sql)
    for rows in remaining_chunks:
        add_file(data_dir, feed, rows)
    with stopping_after(2):
        job(spark, data_dir, output, batches=5)
    for _ in range(2):
        assert_matches_sql(job(spark, data_dir, output, batches=3), data_dir, sql)


def test_new_files_are_merged_regardless_of_received_timestamp(spark, tmp_path):
    earlier_ts, base_ts, later_ts = (
        f"2025-06-01 12:00:0{second}" for second in range(3)
    )
    loan = (1, 1, 1.0, 1.0, 1.0, 1, 700, 0)
    data_dir = write_tables(
        tmp_path / "in",
        price_quotes=[(n, n, "2025-01-31", 5, earlier_ts, base_ts) for n in range(3)],
        loan_updates=[(n, n, *loan, False, earlier_ts, base_ts) for n in range(4)],
    )
    output = str(tmp_path / "out")
    merging.merge_price_curve(spark, data_dir, output)
    merging.merge_loan_book(spark, data_dir, output)
    for n, received_ts in enumerate([earlier_ts, base_ts, later_ts]):
        add_file(
            data_dir,
            "price_quotes",
            [(10 + n, n, "2025-01-31", 9, earlier_ts, received_ts)],
        )
        add_file(
            data_dir,
            "loan_updates",
            [(10 + n, n, *loan, True, earlier_ts, received_ts)],
        )
    for job in (merging.merge_price_curve, merging.merge_loan_book):
        with stopping_after(1):
            job(spark, data_dir, output)
    assert (
        to_sorted_tuples(
            merging.merge_price_curve(spark, data_dir, output).select("price")
        )
        == [(9,)] * 3
    )
    assert to_sorted_tuples(
        merging.merge_loan_book(spark, data_dir, output).select("customer_id")
    ) == [(3,)]
    with mock.patch.object(KeyedTable, "upsert", side_effect=AssertionError):
        merging.merge_loan_book(spark, data_dir, output)


def test_upsert_latest_is_idempotent(spark, awkward_dir, tmp_path):
    quotes = priced_quotes(read_table(spark, awkward_dir, "price_quotes"))
    curve = KeyedTable(spark, str(tmp_path), CURVE_KEY)
    for batch_id, batch_df in enumerate(
        [quotes, quotes.filter("quote_id < 300"), quotes]
    ):
        upsert_latest(curve, batch_id, batch_df, QUOTE_ORDER)
    assert_matches_sql(
        curve.read().drop("published_at"), awkward_dir, prices_sql.PRICE_CURVE_MERGE
    )
    assert spark.read.parquet(f"{tmp_path}/changes-*").count() == 0


def test_rescoring_keeps_stored_scores_in_sync_with_open_loans(spark, tmp_path):
    data_dir, remaining_chunks = write_first_third_of_feed(
        tmp_path / "in", "loan_updates"
    )
    output = str(tmp_path / "out")
    rescore_changed_loans(spark, data_dir, output)
    add_file(data_dir, "loan_updates", remaining_chunks[0] + remaining_chunks[1])
    with mock.patch.object(Recipe, "fit", side_effect=AssertionError):
        rescore_changed_loans(spark, data_dir, output)
    stored_scores = KeyedTable(spark, f"{output}/scores", ["customer_id"]).read()
    sql = f"SELECT customer_id, last_update_id AS update_id FROM ({loans_sql.LOAN_BOOK_MERGE})"
    assert_matches_sql(stored_scores.select("customer_id", "update_id"), data_dir, sql)
    rescore_changed_loans(spark, data_dir, output)
    assert (
        spark.read.parquet(
            list_live_versions(spark, f"{output}/scores")[-1].path
        ).count()
        == 0
    )


def test_keyed_table_matches_dict_across_upserts_deletes_and_compaction(
    spark, tmp_path
):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], fold_after=3), {}
    batches = [
        {1: 1, 2: 1, None: 1, 9: 0},
        {2: 0, 3: 2},
        {None: 3},
        {2: 4, 1: 0},
        {},
        {None: 0},
    ]
    for batch_id, batch in enumerate(batches):
        batch_df = make_df(spark, "key int, value int", list(batch.items()))
        table.upsert(batch_id, batch_df, remove=col("value") == 0)
        table.upsert(batch_id, batch_df.withColumn("value", lit(-1)))
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(list(tmp_path.glob("full-*"))) == 2
    assert to_sorted_tuples(
        table.read(matching=make_df(spark, "key int", [(3,), (1,)]))
    ) == [(3, 2)]
    with pytest.raises(ValueError, match="older"):
        table.upsert(2, batch_df)


def measure_bytes_read(df):
    """Execute the DataFrame and return the total size in bytes of the files it scanned."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    size_metrics = (
        scans.apply(n).metrics().get("filesSize") for n in range(scans.size())
    )
    return sum(metric.get().value() for metric in size_metrics if metric.isDefined())


@pytest.fixture
def small_buckets(configure):
    configure({BUCKET_BYTES_KEY: "20000", "spark.sql.adaptive.enabled": "false"})


@pytest.mark.usefixtures("small_buckets")
def test_small_batches_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    def make_batch(key_range, value):
        return spark.range(*key_range).selectExpr("id AS key", f"{value} AS value")

    table = KeyedTable(spark, str(tmp_path), ["key"], fold_after=3)
    table.start_from(make_batch((0, 200_000), 1))
    for key_range, value in [((0, 12_000), 2), ((5, 8), 0), ((7, 9), 3), ((8, 9), 4)]:
        table.upsert(
            table.next_batch(), make_batch(key_range, value), remove=col("value") == 0
        )
    snapshot, large_delta, compacted = list_live_versions(spark, str(tmp_path))
    assert (snapshot.number, large_delta.number, compacted.first, compacted.number) == (
        0,
        1,
        2,
        4,
    )
    assert snapshot.buckets >= 32 > large_delta.buckets > compacted.buckets == 1
    assert to_sorted_tuples(table.read().groupBy("value").count()) == [
        (1, 188_000),
        (2, 11_996),
        (3, 1),
        (4, 1),
    ]
    lookup_keys = make_df(
        spark, "key int", [(key,) for key in (4, 6, 7, 8, 150_000, -1)]
    )
    assert to_sorted_tuples(table.read(matching=lookup_keys)) == [
        (4, 2),
        (7, 3),
        (8, 4),
        (150_000, 1),
    ]
    point_lookup = table.read(matching=lookup_keys.filter("key = 7"))
    assert 0 < measure_bytes_read(point_lookup) < stored_bytes(spark, snapshot) / 10


@pytest.mark.usefixtures("small_buckets")
def test_large_static_table_is_rebucketed_only_when_source_files_change(
    spark, tmp_path
):
    loan_rows = [(n, 1, 1, float(n), 1.0, 1.0, 1, 700, 0) for n in range(20_000)]
    data_dir = write_tables(tmp_path / "in", loans=loan_rows[1:])
    output = str(tmp_path / "out")
    lookup_keys = make_df(spark, "customer_id bigint", [(0,)])

    def look_up():
        return build_static_lookup(spark, data_dir, "loans", "customer_id", output)(
            lookup_keys
        )

    assert look_up().count() == 0
    with mock.patch.object(KeyedTable, "upsert", side_effect=AssertionError):
        assert (
            0
            < measure_bytes_read(look_up())
            < measure_bytes_read(read_table(spark, data_dir, "loans")) / 10
        )
    add_file(data_dir, "loans", loan_rows[:1])
    assert to_sorted_tuples(look_up()) == loan_rows[:1]
