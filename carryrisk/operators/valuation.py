"""Storage contract valuation.

A contract buys its injection rate on every injection and sells its withdrawal rate on every
withdrawal, at its series' price for that exact date. It pays flat fees per leg, and rent on every
month-end from the first injection to the last withdrawal. Cash flows are not discounted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when
from pyspark.sql.types import DecimalType

from carryrisk.functions.dates import count_month_ends
from carryrisk.functions.numbers import MONEY_TYPE, is_complete, total
from carryrisk.operators.curves import interpolate_prices
from carryrisk.operators.forecast import HORIZON_MONTHS, extend_curve
from carryrisk.operators.hindsight import price_as_booked
from carryrisk.operators.legs import (
    PRICE_KEY,
    legs_to_movements,
    aggregate_daily_movements,
    leg_count,
    lookup_prices,
    storage_period_aggs,
    with_contract_terms,
)
from carryrisk.workspace import materialize

VALUATION_COLUMNS = (
    "contract_id",
    "injections",
    "withdrawals",
    "missing_prices",
    "purchase_cost",
    "sale_revenue",
    "gross_margin",
    "storage_months",
    "storage_cost",
    "handling_fees",
    "net_margin",
)


def purchase_cost() -> Column:
    """Return the sum of injection prices multiplied by the injection rate."""
    return col("injection_prices") * col("injection_rate")


def sale_revenue() -> Column:
    """Return the sum of withdrawal prices multiplied by the withdrawal rate."""
    return col("withdrawal_prices") * col("withdrawal_rate")


def gross_margin() -> Column:
    """Return sale revenue minus purchase cost."""
    return sale_revenue() - purchase_cost()


def storage_months() -> Column:
    """Count the month-ends from the first injection to the last withdrawal, inclusive."""
    return count_month_ends("first_injection", "last_withdrawal")


def storage_cost() -> Column:
    """Return the total rent over all storage months."""
    return storage_months() * col("monthly_rent")


def handling_fees() -> Column:
    """Sum the transport fee plus the injection or withdrawal fee over all legs."""
    inbound_fees = col("injections") * (col("transport_fee") + col("injection_fee"))
    return inbound_fees + col("withdrawals") * (
        col("transport_fee") + col("withdrawal_fee")
    )


def _sums(price_col: str = "price") -> dict[str, Column]:
    return {
        "injections": col("injections"),
        "withdrawals": col("withdrawals"),
        "missing_prices": when(col(price_col).isNull(), leg_count()),
        "injection_prices": col(price_col) * col("injections"),
        "withdrawal_prices": col(price_col) * col("withdrawals"),
    }


def movement_total_aggs() -> list[Column]:
    """Return the aggregates that reduce a contract's priced movements to its valuation inputs."""
    return [
        total(value).alias(name) for name, value in _sums().items()
    ] + storage_period_aggs()


def with_margins(totals: DataFrame) -> DataFrame:
    """Add the valuation columns to rows with :func:`movement_total_aggs` and contract terms.

    If any price is missing, price-dependent amounts are null rather than understated. Decimal
    prices produce exact decimal amounts.
    """
    is_decimal = isinstance(totals.schema["injection_prices"].dataType, DecimalType)
    amount_type = MONEY_TYPE if is_decimal else "double"

    def null_if_unpriced(amount: Column) -> Column:
        return when(col("missing_prices") == 0, amount.cast(amount_type))

    return totals.withColumns(
        {
            "purchase_cost": null_if_unpriced(purchase_cost()),
            "sale_revenue": null_if_unpriced(sale_revenue()),
            "gross_margin": null_if_unpriced(gross_margin()),
            "storage_months": storage_months(),
            "storage_cost": storage_cost().cast(amount_type),
            "handling_fees": handling_fees().cast(amount_type),
            "net_margin": null_if_unpriced(
                gross_margin() - storage_cost() - handling_fees()
            ),
        }
    )


def aggregate_contract_values(
    priced_movements: DataFrame, contracts: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per contract with its terms, its valuation and any ``extra_aggs``."""
    totals = priced_movements.groupBy("contract_id").agg(
        *movement_total_aggs(), *extra_aggs
    )
    zero_filled_columns = {name: coalesce(name, lit(0)) for name in _sums()}
    return with_margins(
        contracts.join(totals, "contract_id", "left").withColumns(zero_filled_columns)
    )


def value_contracts(
    legs: DataFrame, contracts: DataFrame, curve: DataFrame, strict: bool = False
) -> DataFrame:
    """Compute each contract's net margin and its components."""
    priced_movements = lookup_prices(
        aggregate_daily_movements(legs), contracts, curve, strict
    )
    return aggregate_contract_values(priced_movements, contracts).select(
        *VALUATION_COLUMNS
    )


def value_validated_legs(validated_legs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute :func:`value_contracts` from the output of :func:`validate_and_price_legs`."""
    return aggregate_contract_values(
        legs_to_movements(validated_legs.filter("counts")), contracts
    ).select(*VALUATION_COLUMNS)


def value_on_forecast(
    legs: DataFrame,
    contracts: DataFrame,
    curve: DataFrame,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Value contracts with legs past the end of their curve, using forecast prices for those legs."""
    priced_movements = lookup_prices(
        aggregate_daily_movements(legs), contracts, extend_curve(curve, horizon)
    )
    forecast_legs = total(when(col("is_forecast"), leg_count())).alias("forecast_legs")
    return (
        aggregate_contract_values(priced_movements, contracts, forecast_legs)
        .filter(col("forecast_legs") > 0)
        .select("contract_id", "forecast_legs", "missing_prices", "net_margin")
    )


def value_on_estimates(
    legs: DataFrame,
    contracts: DataFrame,
    curve: DataFrame,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Value the contracts that use at least one forecast or interpolated price.

    The curve is extended with its forecast, and dates between two points are interpolated. Legs
    outside that range, or without a date, still count as ``missing_prices``.
    """
    movements = materialize(aggregate_daily_movements(legs))
    extended_curve = materialize(extend_curve(curve, horizon))
    dated_movements = with_contract_terms(movements, contracts).filter(
        is_complete(PRICE_KEY)
    )
    target_dates = dated_movements.withColumnRenamed("leg_date", "price_date")
    interpolated_prices = interpolate_prices(extended_curve, target_dates).select(
        "series_id", "price_date", "estimated_price", lit(True)
    )
    prices = extended_curve.withColumnRenamed("is_forecast", "is_estimate").union(
        interpolated_prices.dropna()
    )
    estimated_legs = total(when(col("is_estimate"), leg_count())).alias(
        "estimated_legs"
    )
    return (
        aggregate_contract_values(
            lookup_prices(movements, contracts, prices), contracts, estimated_legs
        )
        .filter(col("estimated_legs") > 0)
        .select("contract_id", "estimated_legs", "missing_prices", "net_margin")
    )


def backtest_values(
    legs: DataFrame, contracts: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compare each booked contract's expected margin at first booking with its realised margin.

    ``legs`` and ``quotes`` are the raw feeds, including their booking and publication timestamps.
    """
    expected_exprs = _sums("expected_price")
    realised = aggregate_contract_values(
        price_as_booked(legs, contracts, quotes),
        contracts,
        F.max("known_points").alias("known_points"),
        struct(
            *(total(value).alias(name) for name, value in expected_exprs.items())
        ).alias("expected"),
    ).withColumnRenamed("net_margin", "realised_margin")
    as_booked = realised.withColumns(
        {name: col("expected")[name] for name in expected_exprs}
    )
    return (
        with_margins(as_booked.filter(col("known_points").isNotNull()))
        .withColumnRenamed("net_margin", "expected_margin")
        .select("contract_id", "known_points", "expected_margin", "realised_margin")
    )


def revalue_contracts(
    legs: DataFrame, contracts: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Compute the change in value of each contract affected by a curve of price deltas.

    Value is linear in prices, so the change is the gross margin of the legs priced on that curve.
    """
    repriced_movements = lookup_prices(
        aggregate_daily_movements(legs), contracts, corrections
    )
    return (
        aggregate_contract_values(
            repriced_movements.filter(col("price").isNotNull()), contracts
        )
        .filter(leg_count() > 0)
        .select(
            "contract_id",
            "series_id",
            leg_count().alias("repriced_legs"),
            col("purchase_cost").alias("purchase_change"),
            col("sale_revenue").alias("revenue_change"),
            col("gross_margin").alias("margin_change"),
        )
    )


def summarize_book_by_series(
    legs: DataFrame, contracts: DataFrame, curve: DataFrame
) -> DataFrame:
    """Return contract counts, total margin of valued contracts and the best contract per series."""
    contracts = contracts.filter(col("series_id").isNotNull())
    valuations = aggregate_contract_values(
        lookup_prices(aggregate_daily_movements(legs), contracts, curve), contracts
    )
    margin = col("margin")
    best_contract = F.min(
        when(margin.isNotNull(), struct((-margin).alias("deficit"), "contract_id"))
    )
    return (
        valuations.withColumn("margin", when(leg_count() > 0, col("net_margin")))
        .groupBy("series_id")
        .agg(
            count("*").alias("contracts"),
            count(margin).alias("valued"),
            count_if(margin > 0).alias("profitable"),
            total(margin).cast(MONEY_TYPE).alias("total_net_margin"),
            best_contract["contract_id"].alias("best_contract_id"),
            F.max(margin).alias("best_net_margin"),
        )
    )
