"""Queries on the book of storage contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.jobs.commodities import value_storage
from carryrisk.jobs.release import write_release
from carryrisk.operators import cash_flows, inventory, valuation
from carryrisk.operators.curves import price_corrections
from carryrisk.operators.feeds import deduplicate_legs, get_valid_legs
from carryrisk.operators.legs import (
    validate_and_price_legs,
    estimate_leg_prices,
    problem_legs,
)
from carryrisk.operators.schedules import optimize_schedules
from carryrisk.plans.inputs import load_quoted_curve
from carryrisk.sources.tables import read_table
from carryrisk.streaming.storage import track_contract_values, track_inventory_breaches
from carryrisk.workspace import new_scratch_path


def _load_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "storage_contracts")


def _load_legs_and_contracts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the valid legs and the storage contracts."""
    return get_valid_legs(
        read_table(spark, data_dir, "contract_legs")
    ), _load_contracts(spark, data_dir)


def storage_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's net margin and its components from the price history files."""
    return value_storage(spark, data_dir, new_scratch_path(spark, "storage-valuation"))


def storage_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release status of each series' book, with its margin or blocking leg."""
    return write_release(spark, data_dir, new_scratch_path(spark, "storage-release"))


def contract_value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contract's expected margin as of its first booking with its realised margin."""
    legs, quotes = (
        read_table(spark, data_dir, name) for name in ("contract_legs", "price_quotes")
    )
    return valuation.backtest_values(legs, _load_contracts(spark, data_dir), quotes)


def value_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's net margin and its components on the current quoted curve."""
    return valuation.value_contracts(
        *_load_legs_and_contracts(spark, data_dir), load_quoted_curve(spark, data_dir)
    )


def leg_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booked legs that cannot be valued on the quoted curve, each with a reason."""
    legs = deduplicate_legs(read_table(spark, data_dir, "contract_legs"))
    contracts = _load_contracts(spark, data_dir)
    curve = load_quoted_curve(spark, data_dir)
    return problem_legs(validate_and_price_legs(legs, contracts, curve))


def leg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's exact-date price and cash flow, retaining unpriced legs."""
    return cash_flows.leg_cash_flows(
        *_load_legs_and_contracts(spark, data_dir), load_quoted_curve(spark, data_dir)
    )


def leg_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate prices for legs dated between curve points."""
    return estimate_leg_prices(
        *_load_legs_and_contracts(spark, data_dir), load_quoted_curve(spark, data_dir)
    )


def storage_rent_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end dates on which each contract owes rent."""
    legs = read_table(spark, data_dir, "contract_legs")
    return cash_flows.rent_calendar(legs, _load_contracts(spark, data_dir))


def inventory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's inventory by leg, flagging over-capacity and negative balances."""
    return inventory.build_inventory_profile(*_load_legs_and_contracts(spark, data_dir))


def contract_schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation issues in each contract's schedule."""
    legs = deduplicate_legs(read_table(spark, data_dir, "contract_legs"))
    return inventory.audit_schedules(legs, _load_contracts(spark, data_dir))


def contract_values_on_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value contracts that extend past the end of their curve using forecast prices."""
    return valuation.value_on_forecast(
        *_load_legs_and_contracts(spark, data_dir), load_quoted_curve(spark, data_dir)
    )


def contract_values_on_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value contracts with unquoted leg dates using interpolated or forecast prices."""
    return valuation.value_on_estimates(
        *_load_legs_and_contracts(spark, data_dir), load_quoted_curve(spark, data_dir)
    )


def contract_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in value of each contract affected by price corrections."""
    corrections = price_corrections(read_table(spark, data_dir, "price_quotes"))
    return valuation.revalue_contracts(
        *_load_legs_and_contracts(spark, data_dir), corrections
    )


def storage_monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the book's cash flow and inventory by series and month."""
    return cash_flows.monthly_cash_flow(
        *_load_legs_and_contracts(spark, data_dir), load_quoted_curve(spark, data_dir)
    )


def storage_book_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book's value and highest-margin contract for each price series."""
    return valuation.summarize_book_by_series(
        *_load_legs_and_contracts(spark, data_dir), load_quoted_curve(spark, data_dir)
    )


def best_storage_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contract's most profitable schedule in hindsight over the last twelve months."""
    return optimize_schedules(
        _load_contracts(spark, data_dir), load_quoted_curve(spark, data_dir)
    )


def stream_contract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking feed and return each contract's final value."""
    return track_contract_values(
        spark, data_dir, new_scratch_path(spark, "value-stream")
    )


def stream_inventory_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking feed and return contracts with over-capacity or negative inventory."""
    return track_inventory_breaches(
        spark, data_dir, new_scratch_path(spark, "breach-stream")
    )
