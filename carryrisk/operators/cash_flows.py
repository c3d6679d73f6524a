"""Storage contract cash flows by leg, rent date and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    stack,
    when,
)

from carryrisk.functions.dates import (
    count_month_ends,
    month_end,
    month_end_calendar,
    month_number,
)
from carryrisk.functions.numbers import MONEY_TYPE, is_complete, total
from carryrisk.operators.feeds import CURVE_KEY, INJECT
from carryrisk.operators.legs import (
    legs_to_movements,
    aggregate_daily_movements,
    leg_count,
    lookup_prices,
    net_volume,
    storage_period_aggs,
    with_contract_terms,
)
from carryrisk.operators.valuation import handling_fees
from carryrisk.sizing import estimate_tasks_for_tables


def leg_cash_flows(
    legs: DataFrame, contracts: DataFrame, curve: DataFrame
) -> DataFrame:
    """Return each leg's volume, price and cash flow. Unpriced legs are kept with nulls."""
    is_injection = col("side") == INJECT
    volume = when(is_injection, col("injection_rate")).otherwise(col("withdrawal_rate"))
    notional = (col("price") * volume).cast(MONEY_TYPE)
    return lookup_prices(legs, contracts, curve).select(
        "leg_id",
        "contract_id",
        "series_id",
        "side",
        "leg_date",
        volume.alias("volume"),
        "price",
        when(is_injection, -notional).otherwise(notional).alias("cash_flow"),
    )


def _with_storage_periods(movements: DataFrame, contracts: DataFrame) -> DataFrame:
    return contracts.join(
        movements.groupBy("contract_id").agg(*storage_period_aggs()), "contract_id"
    )


def _explode_rent_dates(movements: DataFrame, contracts: DataFrame) -> DataFrame:
    """Explode contracts to one row per ``month_end`` with rent due, adding ``months_before``."""
    rent_dates = month_end_calendar("first_injection", "last_withdrawal")
    return _with_storage_periods(movements, contracts).select(
        "*", posexplode(rent_dates).alias("months_before", "month_end")
    )


def rent_calendar(legs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return one row per contract and month-end on which rent is due, with cumulative rent.

    Only the earliest and latest dates matter, so ``legs`` may be the raw feed with duplicates.
    """
    month_no = col("months_before") + 1
    return _explode_rent_dates(legs_to_movements(legs), contracts).select(
        "contract_id",
        "month_end",
        month_no.alias("month_no"),
        col("monthly_rent").alias("rent"),
        (month_no * col("monthly_rent")).cast("decimal(38,2)").alias("rent_to_date"),
    )


def _rent_changes(movements: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the net change in paying ``tenants`` and ``rent`` per series and ``month``."""
    start_month = month_number("first_injection")
    num_months = count_month_ends("first_injection", "last_withdrawal")
    events = stack(
        lit(2), start_month, lit(1), start_month + num_months, lit(-1)
    ).alias("month", "sign")
    return (
        _with_storage_periods(movements, contracts)
        .select("series_id", "monthly_rent", num_months.alias("months"), events)
        .filter(col("months") > 0)
        .groupBy("series_id", "month")
        .agg(
            F.sum("sign").alias("tenants"),
            F.sum(col("sign") * col("monthly_rent")).alias("rent"),
        )
    )


def _daily_trades(movements: DataFrame, contracts: DataFrame) -> DataFrame:
    """Sum ``legs``, ``volume`` and ``fees`` across contracts per series and day."""
    amounts = {"legs": leg_count(), "volume": net_volume(), "fees": handling_fees()}
    return (
        with_contract_terms(movements, contracts)
        .groupBy("series_id", col("leg_date").alias("price_date"))
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumn("month", month_number("price_date"))
    )


def _monthly_totals(entries_df: DataFrame) -> DataFrame:
    """Sum daily trades and rent changes by month. Curve rows only supply the daily price."""
    amounts = {
        name: col(name) for name in ("legs", "volume", "fees", "tenants", "rent")
    }
    amounts["unpriced_legs"] = when(col("price").isNull(), col("legs"))
    amounts["trading_cash"] = -col("volume") * col("price")
    return (
        entries_df.withColumn(
            "price", F.max("price").over(Window.partitionBy(*CURVE_KEY))
        )
        .filter(col("month").isNotNull())
        .groupBy("series_id", "month")
        .agg(*(total(amount).alias(name) for name, amount in amounts.items()))
    )


def monthly_cash_flow(
    legs: DataFrame, contracts: DataFrame, curve: DataFrame
) -> DataFrame:
    """Return trading cash, fees, rent and closing stock per series and month with a leg or rent.

    Trades are pre-aggregated per series and day, and rent is recorded as start and end deltas. This
    bounds each series' row count by its date range, so it can be processed in a single task.
    """
    contracts = contracts.filter(col("series_id").isNotNull())
    movements = aggregate_daily_movements(
        legs.filter(is_complete(["contract_id", "leg_date"]))
    )
    entries_df = (
        _daily_trades(movements, contracts)
        .unionByName(_rent_changes(movements, contracts), allowMissingColumns=True)
        .unionByName(curve.select(*CURVE_KEY, "price"), allowMissingColumns=True)
        .repartition(estimate_tasks_for_tables(legs, curve), "series_id")
    )
    series_window = Window.partitionBy("series_id").orderBy("month")
    month = col("month")
    # Fill gaps between entries, since rent still accrues in months with no other activity.
    has_tenants = F.sum("tenants").over(series_window) > 0
    gap_months = when(has_tenants, lead(month).over(series_window) - month - 1)
    balances_df = _monthly_totals(entries_df).withColumns(
        {
            "rent": F.sum("rent").over(series_window).cast(MONEY_TYPE),
            "stock": F.sum("volume").over(series_window),
            "quiet_months": coalesce(gap_months, when(col("legs") > 0, 0)),
        }
    )

    def zero_fill_gaps(name: str) -> Column:
        return when(col("later") == 0, col(name)).otherwise(0)

    return (
        balances_df.withColumn("later", explode(sequence(lit(0), "quiet_months")))
        .withColumns(
            {
                name: zero_fill_gaps(name).cast(MONEY_TYPE)
                for name in ("trading_cash", "fees")
            }
        )
        .select(
            "series_id",
            month_end(month + col("later")).alias("month_end"),
            zero_fill_gaps("unpriced_legs").alias("unpriced_legs"),
            "trading_cash",
            "fees",
            "rent",
            (col("trading_cash") - col("fees") - col("rent")).alias("net_cash"),
            "stock",
        )
    )
