"""Test against hand-computed values for a gas curve, a storage contract and eight scored loans."""

import datetime

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from carryrisk.operators import (
    curves,
    forecast,
    inventory,
    loss,
    metrics,
    roc,
    valuation,
)
from carryrisk.operators.legs import aggregate_daily_movements
from carryrisk.operators.strategies import SeasonalContract, backtest_seasonal_contract
from carryrisk.sources.price_files import read_prices
from tests.support import make_df, to_sorted_tuples

# Month-end gas prices from October 2020 to September 2024, one calendar year per line.
GAS_PRICES = """
    10.1 10.3 11.0
    10.9 10.9 10.9 10.4 9.84 10.0 10.1 10.3 10.2 10.1 11.2 11.4
    11.5 11.8 11.5 10.7 10.7 10.4 10.5 10.4 10.8 11.0 11.6 11.6
    12.1 11.7 12.0 11.5 11.2 10.9 11.4 11.1 11.5 11.8 12.2 12.8
    12.6 12.4 12.7 12.1 11.4 11.5 11.6 11.5 11.8
""".split()
SUMMER_DATES = ["2021-06-30", "2021-07-31", "2021-08-31"]
WINTER_DATES = ["2021-12-31", "2022-01-31", "2022-02-28"]


@pytest.fixture(scope="module")
def gas(spark, tmp_path_factory):
    month_ends = pd.date_range("2020-10-31", periods=len(GAS_PRICES), freq="ME")
    lines = [
        f"{d.month}/{d.day}/{d:%y},{float(price):.2E}"
        for d, price in zip(month_ends, GAS_PRICES)
    ]
    csv_path = tmp_path_factory.mktemp("prices") / "gas.csv"
    csv_path.write_text("\r\n".join(["Dates,Prices", *lines]))
    return read_prices(spark, str(csv_path), series_id=1).curve


@pytest.fixture
def contract(spark):
    terms = (1, 1, 10_000, 10_000, 50_000, 1_500_000, 500_000, 500_000, 100_000, None)
    return make_df(spark, "storage_contracts", [terms])


def legs(spark, injection_dates, withdrawal_dates):
    movements = [("inject", day) for day in injection_dates] + [
        ("withdraw", day) for day in withdrawal_dates
    ]
    return make_df(
        spark,
        "contract_legs",
        [(leg_id, 1, *movement, None) for leg_id, movement in enumerate(movements)],
    )


@pytest.fixture
def pairs(spark):
    probabilities = [0.9, 0.7, 0.7, 0.6, 0.55, 0.5, 0.2, 0.1]
    labels = [1, 1, 0, 1, 1, 0, 1, 0]
    return make_df(spark, "is_default int, pd double", list(zip(labels, probabilities)))


def test_gas_summary_statistics(gas):
    row = curves.series_summary(gas).first()
    stats = [row.points, row["mean"], row.std_dev, row.q25, row.q50, row.q75]
    assert stats == pytest.approx(
        [48, 11.207083, 0.757897, 10.65, 11.3, 11.625], abs=1e-6
    )


def test_gas_price_linear_trend(gas):
    trend = forecast.price_trend(gas).select("slope", "intercept", "r_squared").first()
    assert list(trend) == pytest.approx([0.039013, 10.290272, 0.519349], abs=1e-6)


def test_gas_seasonality_and_forecast(gas):
    models_df = forecast.fit_price_models(gas)
    seasonal_by_month = dict(
        to_sorted_tuples(
            forecast.price_seasonality(models_df).select("month_of_year", "seasonal")
        )
    )
    actual = [seasonal_by_month[month] for month in (1, 6, 12)]
    assert actual == pytest.approx([0.6654, -0.6046, 0.6295], abs=1e-4)
    forecast_rows = to_sorted_tuples(
        forecast.price_forecast(models_df).select("price_date", "price")
    )
    assert len(forecast_rows) == 12
    assert forecast_rows[0] == (
        datetime.date(2024, 10, 31),
        pytest.approx(11.9204, abs=1e-4),
    )
    assert forecast_rows[-1] == (
        datetime.date(2025, 9, 30),
        pytest.approx(12.2454, abs=1e-4),
    )


def test_summer_to_winter_contract_valuation(spark, gas, contract):
    valuations_df = valuation.value_contracts(
        legs(spark, SUMMER_DATES, WINTER_DATES), contract, gas, strict=True
    )
    assert to_sorted_tuples(valuations_df) == [
        (1, 3, 3, 0, 15_200_000, 17_350_000, 2_150_000, 9, 900_000, 360_000, 890_000)
    ]
    assert (
        backtest_seasonal_contract(gas).where("start_year = 2021").first().net_margin
        == 890_000
    )


def test_backtest_with_custom_seasonal_contract(gas):
    spring_to_autumn = SeasonalContract((5,), (11,), monthly_rent=0, transport_fee=0)
    row = (
        backtest_seasonal_contract(gas, spring_to_autumn)
        .where("start_year = 2021")
        .first()
    )
    assert row.net_margin == (1120 - 984) * 5_000 - 20_000


def test_mid_month_leg_reports_missing_price_or_raises_in_strict_mode(
    spark, gas, contract
):
    legs_df = legs(spark, ["2021-06-30", "2021-07-15", "2021-08-31"], WINTER_DATES)
    row = valuation.value_contracts(legs_df, contract, gas).first()
    assert (row.missing_prices, row.net_margin, row.storage_cost) == (1, None, 900_000)
    with pytest.raises(
        SparkRuntimeException, match="contract 1 has no price on 2021-07-15"
    ):
        valuation.value_contracts(legs_df, contract, gas, strict=True).collect()


def test_fourth_injection_exceeds_capacity(spark, contract):
    profile_df = inventory.build_inventory_profile(
        legs(spark, [*SUMMER_DATES, "2021-09-30"], WINTER_DATES), contract
    )
    assert to_sorted_tuples(profile_df.where("over_capacity").select("stock")) == [
        (2_000_000,)
    ]


def test_audit_reports_only_invalid_terms(spark, contract):
    invalid_rows = [
        (2, None, 0, 0, 0, None, 5, 0, 0, None),
        (3, 1, 0, 0, -1, 4, 5, 5, 0, None),
    ]
    contracts_df = contract.union(make_df(spark, "storage_contracts", invalid_rows))
    assert to_sorted_tuples(inventory.audit_terms(contracts_df)) == [
        (2, "no_series"),
        (2, "rate_not_positive"),
        (3, "capacity_below_rate"),
        (3, "negative_charge"),
    ]


def test_schedule_audit_handles_volumes_exceeding_int64(spark):
    contract_df = make_df(
        spark, "storage_contracts", [(1, 1, 0, 0, 0, None, 2**62, 2**62 + 1, 0, None)]
    )
    issues_df = inventory.audit_schedules(
        legs(spark, SUMMER_DATES, WINTER_DATES), contract_df
    )
    assert to_sorted_tuples(issues_df) == [(1, "unbalanced", 1)]


@pytest.mark.parametrize("rate", [1, 100])
def test_negative_inventory_is_a_breach_with_max_int64_capacity(spark, rate):
    contract_df = make_df(
        spark, "storage_contracts", [(1, 1, 0, 0, 0, 2**63 - 1, rate, rate, 0, None)]
    )
    movements_df = aggregate_daily_movements(legs(spark, WINTER_DATES, SUMMER_DATES))
    assert to_sorted_tuples(inventory.stock_summary(movements_df, contract_df)) == [
        (1, 5, datetime.date.fromisoformat(SUMMER_DATES[0]), 0, -3 * rate, 0)
    ]


def test_large_price_offset_changes_only_intercept(gas):
    def compute_model_stats(curve_df):
        model = forecast.fit_price_models(curve_df).first()
        errors = forecast.backtest_forecast(curve_df).first()
        return [
            model.slope,
            model.r_squared,
            *(season.seasonal for season in model.seasons),
            *errors,
        ]

    shifted_df = gas.withColumn("price", (gas["price"] + 10**13).cast("decimal(18,4)"))
    assert compute_model_stats(shifted_df) == pytest.approx(
        compute_model_stats(gas), rel=0, abs=1e-9
    )
    base_intercept, shifted_intercept = (
        forecast.price_trend(curve_df).first().intercept
        for curve_df in (gas, shifted_df)
    )
    assert shifted_intercept - base_intercept == pytest.approx(1e13, rel=0, abs=0.01)


def test_classification_metrics(pairs):
    assert to_sorted_tuples(metrics.confusion_matrix(pairs)) == [
        (0, 0, 2),
        (0, 1, 1),
        (1, 0, 3),
        (1, 1, 2),
    ]
    report = {
        name: class_metrics
        for name, *class_metrics in to_sorted_tuples(
            metrics.classification_report(pairs)
        )
    }
    assert report["Default"] == pytest.approx([2 / 3, 0.4, 0.5, 5])
    assert report["Non-Default"] == pytest.approx([0.4, 2 / 3, 0.5, 3])
    assert metrics.accuracy(pairs).first().accuracy == 0.75
    assert metrics.accuracy(pairs, threshold=0.6).first().accuracy == 0.5


def test_roc_curve_and_auc(pairs):
    def get_roc_points(**options):
        return to_sorted_tuples(
            roc.roc_curve(pairs, **options).select("false_positives", "true_positives")
        )

    all_points = [(0, 0), (0, 1), (1, 2), (1, 3), (1, 4), (2, 4), (2, 5), (3, 5)]
    assert get_roc_points(drop_intermediate=False) == all_points
    assert get_roc_points() == [point for point in all_points if point != (1, 3)]
    assert roc.roc_auc(pairs).first().auc == pytest.approx(0.7)


def test_expected_loss_uses_rounded_probability(spark):
    loans_df = make_df(
        spark, "loan_amt_outstanding double, pd double", [(1000, 0.125), (1000, 0.004)]
    )
    losses_df = loss.expected_loss(loans_df)
    assert to_sorted_tuples(losses_df.select("lgd", "expected_loss")) == [
        (900, 0),
        (900, 108),
    ]


def test_loss_driver_counts_are_exact_for_equal_losses(spark):
    losses_df = make_df(spark, "expected_loss double", [(0.1 * 3,)] * 20)
    borrower_counts = to_sorted_tuples(
        loss.count_loss_drivers(losses_df).select("loss_percent", "borrowers")
    )
    assert borrower_counts == [(10, 2), (25, 5), (50, 10), (80, 16), (95, 19)]
