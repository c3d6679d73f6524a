"""Backtest the standard seasonal storage strategy on every price series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, year

from carryrisk.functions.dates import is_month_end
from carryrisk.operators.ordering import with_rank
from carryrisk.operators.valuation import movement_total_aggs, with_margins


@dataclass(frozen=True)
class SeasonalContract:
    """Terms of the standard seasonal trade: inject in summer and withdraw in winter.

    Months are numbered from January of the start year, so 13 is the following January.
    """

    injection_months: tuple[int, ...] = (6, 7, 8)
    withdrawal_months: tuple[int, ...] = (12, 13, 14)
    injection_fee: int = 10_000
    withdrawal_fee: int = 10_000
    transport_fee: int = 50_000
    injection_rate: int = 500_000
    withdrawal_rate: int = 500_000
    monthly_rent: int = 100_000


def backtest_seasonal_contract(
    curve: DataFrame, contract: SeasonalContract = SeasonalContract()
) -> DataFrame:
    """Value the contract for each series and year with all legs priced, and rank within the year."""
    leg_months = {*contract.injection_months, *contract.withdrawal_months}
    if max(leg_months) - min(leg_months) >= 12:
        raise ValueError("a seasonal contract must lie within twelve months")
    shifted_date = add_months("price_date", 1 - min(leg_months))
    month = F.month(shifted_date) + min(leg_months) - 1
    terms = {
        name: lit(term)
        for name, term in vars(contract).items()
        if "_months" not in name
    }
    totals = (
        curve.filter(is_month_end("price_date") & month.isin(*leg_months))
        .select(
            "series_id",
            year(shifted_date).alias("start_year"),
            col("price_date").alias("leg_date"),
            "price",
            month.isin(*contract.injection_months).cast("int").alias("injections"),
            month.isin(*contract.withdrawal_months).cast("int").alias("withdrawals"),
        )
        .groupBy("series_id", "start_year")
        .agg(count("*").alias("dates"), *movement_total_aggs())
        .filter(col("dates") == len(leg_months))
    )
    valuations = with_margins(totals.withColumns(terms)).select(
        "series_id", "start_year", "purchase_cost", "sale_revenue", "net_margin"
    )
    return with_rank(valuations, "net_margin", "year_rank", ["start_year"])
