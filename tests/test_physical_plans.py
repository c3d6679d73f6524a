"""Check physical plan properties that matter at scale but go unnoticed on small datasets."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from carryrisk.operators import ordering
from carryrisk.operators.cash_flows import leg_cash_flows
from carryrisk.operators.feeds import get_current_curve, get_valid_legs
from carryrisk.operators.joins import broadcast_if_small
from carryrisk.operators.ratings import rate_on_portfolio_scales
from carryrisk.plans import evaluation, losses, prices, ratings, storage
from carryrisk.sources.loan_files import parse_loan_lines


def get_executed_plan(df):
    """Execute the DataFrame and return the final plan from adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ratings.default_rate_by_rating, 1),
        (prices.price_trend, 2),
        (prices.price_forecast, 2),
        (prices.price_forecast_backtest, 2),
        (losses.loan_expected_loss, 2),
        (storage.storage_rent_calendar, 2),
        (evaluation.confusion_matrix, 4),
        (evaluation.model_agreement, 4),
    ],
)
def test_plan_has_expected_shuffles_and_no_udfs_or_cross_joins(
    spark, sample_dir, query, shuffles
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert len(re.findall(r"- Exchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("query", "before", "small_after"),
    [
        (evaluation.roc_auc, 4, 3),
        (evaluation.roc_curve, 4, 3),
        (storage.inventory_profile, 3, 2),
    ],
)
def test_running_sums_shuffle_input_once(spark, sample_dir, query, before, small_after):
    with mock.patch.object(
        ordering, "materialize", wraps=ordering.materialize
    ) as materialize_spy:
        result = query(spark, sample_dir)
    [(materialize_args, _)] = materialize_spy.call_args_list
    assert get_executed_plan(*materialize_args).count("- Exchange ") == before
    shuffle_origins = re.findall(
        r"- Exchange .*, ([A-Z_]+), ", get_executed_plan(result)
    )
    assert sorted(shuffle_origins) == ["ENSURE_REQUIREMENTS"] * small_after + [
        "REPARTITION_BY_NUM"
    ]


@pytest.mark.parametrize(
    "query", [storage.contract_values_on_forecast, storage.storage_monthly_cash_flow]
)
def test_feeds_are_scanned_once_with_pushdown_and_pruning(
    spark, sample_dir, configure, query
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(query(spark, sample_dir))
    assert (
        plan.count("price_quotes.parquet") == plan.count("contract_legs.parquet") == 1
    )
    assert "IsNotNull(price)" in plan and "In(side" in plan
    assert not re.search("remarks|received_at|booked_at", plan)


@pytest.fixture
def small_skew_limits(as_on_a_cluster, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


@pytest.mark.usefixtures("small_skew_limits")
def test_parsing_large_loan_file_uses_skew_join(spark):
    lines = spark.range(90_000).selectExpr(
        "if(id >= 1000 AND id % 3 = 0, 0, id % 1000) AS file_id",
        "int(if(id < 1000, 1, id)) AS line_no",
        "if(id < 1000, 'customer_id', string(id)) AS raw_line",
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(parse_loan_lines(lines))


@pytest.mark.usefixtures("small_skew_limits")
def test_rating_large_portfolio_uses_skew_joins(spark):
    loans = spark.range(90_000).selectExpr(
        "id AS customer_id",
        "if(id % 3 = 0, 0, id % 500) AS portfolio_id",
        "id % 900 AS fico_score",
    )
    portfolios = spark.range(500).selectExpr("id AS portfolio_id", "id AS scale_id")
    bands = spark.range(500).selectExpr(
        "id AS scale_id", "300 AS lo", "851 AS hi", "1 AS rating"
    )
    plan = get_executed_plan(rate_on_portfolio_scales(loans, portfolios, bands))
    assert plan.count("SortMergeJoin(skew=true)") == 2


@pytest.mark.usefixtures("small_skew_limits")
def test_cash_flows_use_skew_joins_for_hot_contract_and_price_keys(spark):
    legs = spark.range(90_000).selectExpr(
        "id AS leg_id",
        "if(id % 3 = 0, 0, id % 5000) AS contract_id",
        "if(id % 2 = 0, 'inject', 'withdraw') AS side",
        "date_from_unix_date(int(id % 3)) AS leg_date",
    )
    contracts = spark.range(5_000).selectExpr(
        "id AS contract_id",
        "id AS series_id",
        "1L AS injection_rate",
        "1L AS withdrawal_rate",
    )
    quotes = spark.range(15_000).selectExpr(
        "id AS quote_id",
        "id % 5000 AS series_id",
        "date_from_unix_date(int(id % 3)) AS price_date",
        "decimal(id) AS price",
        "id AS published_at",
    )
    cash_flows = leg_cash_flows(
        get_valid_legs(legs), contracts, get_current_curve(quotes)
    )
    assert get_executed_plan(cash_flows).count("SortMergeJoin(skew=true)") == 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_top_losses_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(losses.loss_concentration(spark, sample_dir))
    assert re.search(r"WindowGroupLimit \[portfolio_id.*Partial", plan)


@pytest.mark.parametrize(
    ("limits", "is_hinted"),
    [((100, 9_000), True), ((99, 9_000), False), ((100, 5_000), False)],
)
def test_broadcast_hint_is_applied_only_within_size_limits(spark, limits, is_hinted):
    lookup = broadcast_if_small(
        spark.range(100).withColumn("x", lit("x" * 50)), *limits
    )
    assert (
        "broadcast" in lookup._jdf.queryExecution().analyzed().toString()
    ) == is_hinted
