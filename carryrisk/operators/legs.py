"""Join storage contract legs to their contract terms and prices.

Unless leg-level output is required, legs are first aggregated by contract and day into
*movements*, so even a pooled contract holding a third of all legs enters the joins with at most one
row per day. Remaining hot keys, such as a benchmark series, are split by :func:`lookup_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when

from carryrisk.operators.curves import interpolate_prices
from carryrisk.operators.feeds import INJECT, LEG_COLUMNS, WITHDRAW, has_valid_side
from carryrisk.operators.joins import null_safe_join, lookup_join

PRICE_KEY = ("series_id", "leg_date")


def legs_to_movements(legs: DataFrame) -> DataFrame:
    """Convert each leg to a movement with 0/1 ``injections`` and ``withdrawals`` counts."""
    side = col("side")
    return legs.withColumns(
        {
            "injections": (side == INJECT).cast("int"),
            "withdrawals": (side == WITHDRAW).cast("int"),
        }
    )


def aggregate_daily_movements(legs: DataFrame) -> DataFrame:
    """Count ``injections`` and ``withdrawals`` per contract and day from distinct, valid legs."""
    count_aggs = [F.sum(name).alias(name) for name in ("injections", "withdrawals")]
    return legs_to_movements(legs).groupBy("contract_id", "leg_date").agg(*count_aggs)


def leg_count() -> Column:
    """Return the number of legs in a movement row or a row of movement totals."""
    return col("injections") + col("withdrawals")


def net_volume() -> Column:
    """Return a movement row's injected volume minus its withdrawn volume."""
    injected = col("injections") * col("injection_rate")
    return injected - col("withdrawals") * col("withdrawal_rate")


def storage_period_aggs() -> list[Column]:
    """Return aggregates for a contract's ``first_injection`` and ``last_withdrawal`` dates."""
    leg_date = col("leg_date")
    return [
        F.min(when(col("injections") > 0, leg_date)).alias("first_injection"),
        F.max(when(col("withdrawals") > 0, leg_date)).alias("last_withdrawal"),
    ]


def with_contract_terms(legs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join contract terms to legs or movements, dropping rows with no matching contract."""
    return lookup_join(legs, contracts, ["contract_id"], "inner")


def _with_price(legs: DataFrame, curve: DataFrame) -> DataFrame:
    return lookup_join(
        legs, curve.withColumnRenamed("price_date", "leg_date"), PRICE_KEY
    )


def lookup_prices(
    legs: DataFrame, contracts: DataFrame, curve: DataFrame, strict: bool = False
) -> DataFrame:
    """Join contract terms and the ``price`` on ``leg_date`` to legs or movements.

    There is no fallback to a nearby date: a missing price is null, or raises if ``strict``.
    """
    priced = _with_price(with_contract_terms(legs, contracts), curve)
    if not strict:
        return priced
    error_message = format_string(
        "contract %s has no price on %s", "contract_id", col("leg_date").cast("string")
    )
    return priced.withColumn("price", coalesce("price", raise_error(error_message)))


def validate_and_price_legs(
    legs: DataFrame, contracts: DataFrame, curve: DataFrame
) -> DataFrame:
    """Return each distinct leg with its ``price``, or its first failed check as ``problem``.

    ``counts`` is false for legs that are excluded from valuation entirely.
    """
    has_contract = col("injection_rate").isNotNull()
    problem = (
        when(~has_contract, "unknown_contract")
        .when(~has_valid_side(), "bad_side")
        .when(col("leg_date").isNull(), "no_date")
        .when(col("series_id").isNull(), "no_series")
        .when(col("price").isNull(), "no_price")
    )
    return _with_price(lookup_join(legs, contracts, ["contract_id"]), curve).select(
        *LEG_COLUMNS,
        "series_id",
        "price",
        (has_contract & has_valid_side()).alias("counts"),
        problem.alias("problem"),
    )


def problem_legs(assessed: DataFrame) -> DataFrame:
    """Return the legs that failed a check in :func:`validate_and_price_legs`."""
    return assessed.filter(col("problem").isNotNull()).drop("price", "counts")


def estimate_leg_prices(
    legs: DataFrame, contracts: DataFrame, curve: DataFrame
) -> DataFrame:
    """Linearly interpolate a price for each dated leg that has none on the curve."""
    dated_legs = with_contract_terms(
        legs.filter(col("leg_date").isNotNull()), contracts
    )
    estimates = interpolate_prices(
        curve, dated_legs.withColumnRenamed("leg_date", "price_date")
    )
    return null_safe_join(
        dated_legs,
        estimates.withColumnRenamed("price_date", "leg_date"),
        PRICE_KEY,
        "inner",
    ).select(
        "leg_id",
        "contract_id",
        "leg_date",
        "date_before",
        "date_after",
        "estimated_price",
    )
