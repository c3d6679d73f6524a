"""Validate booked schedules and check that stock stays between zero and capacity.

Injections are applied before withdrawals on the same day. Stock starts at 0 and is never clipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from carryrisk.functions.dates import is_month_end, month_number
from carryrisk.functions.numbers import integer_divide
from carryrisk.operators.feeds import INJECT, LEG_COLUMNS, WITHDRAW, has_valid_side
from carryrisk.operators.legs import leg_count, net_volume, with_contract_terms
from carryrisk.operators.ordering import with_running_sums


def build_inventory_profile(legs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute the running stock after each dated leg, flagged when above capacity or below zero.

    Running sums for skewed contracts are distributed across tasks, even if all legs share a day.
    """
    is_injection = col("side") == INJECT
    volume = when(is_injection, col("injection_rate")).otherwise(
        -col("withdrawal_rate")
    )
    signed_legs = with_contract_terms(
        legs.filter(col("leg_date").isNotNull()), contracts
    ).select(*LEG_COLUMNS, volume.alias("signed_volume"), "capacity")
    order_cols = ["leg_date", ~is_injection, "leg_id"]
    stock = col("running_volume")
    return with_running_sums(
        signed_legs, order_cols, {"volume": "signed_volume"}, ["contract_id"]
    ).select(
        *LEG_COLUMNS,
        "signed_volume",
        stock.alias("stock"),
        coalesce(stock > col("capacity"), lit(False)).alias("over_capacity"),
        (stock < 0).alias("below_zero"),
    )


def _count_legs_at_or_below(
    threshold: Column, start: Column, step: Column, num_legs: Column
) -> Column:
    """Count how many of ``num_legs`` equal steps from ``start`` end at or below ``threshold``."""
    # The difference between a very large capacity and a negative stock can overflow 64 bits.
    threshold = threshold.cast("decimal(20,0)")
    step_size = F.abs(step.cast("decimal(20,0)"))

    def count_steps_within(distance: Column) -> Column:
        return integer_divide(
            least(num_legs * step_size, greatest(lit(0), distance)), step_size
        )

    return (
        when(threshold.isNull(), num_legs)
        .when(step > 0, count_steps_within(threshold - start))
        .when(step < 0, num_legs - count_steps_within(start - threshold - 1))
        .when(start <= threshold, num_legs)
        .otherwise(0)
    )


def _count_legs_in_bounds(start: Column, step: Column, num_legs: Column) -> Column:
    within_capacity = _count_legs_at_or_below(col("capacity"), start, step, num_legs)
    return greatest(
        lit(0),
        within_capacity - _count_legs_at_or_below(lit(-1), start, step, num_legs),
    )


def stock_summary(movements: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each contract's breach count, first breach date, and peak, lowest and closing stock.

    A breach is a leg that leaves stock above capacity or below zero. Legs with the same day and
    side have equal volumes, so stock levels can be derived from daily counts, using one row per
    contract and day regardless of the number of legs.
    """
    injections = col("injections")
    withdrawals = col("withdrawals")
    injection_step = col("injection_rate")
    withdrawal_step = -col("withdrawal_rate")
    opening = col("opening")
    after_injections = col("filled")
    closing = col("closing")
    legs_in_bounds = _count_legs_in_bounds(
        opening, injection_step, injections
    ) + _count_legs_in_bounds(after_injections, withdrawal_step, withdrawals)
    candidate_extrema = [
        when(injections > 0, opening + injection_step),
        when(injections > 0, after_injections),
        when(withdrawals > 0, after_injections + withdrawal_step),
        closing,
    ]
    running_window = Window.partitionBy("contract_id").orderBy("leg_date")
    return (
        movements.filter(col("leg_date").isNotNull())
        .join(contracts, "contract_id")
        .withColumn("closing", F.sum(net_volume()).over(running_window))
        .withColumn("opening", closing - net_volume())
        .withColumn("filled", opening + injections * injection_step)
        .withColumn("breaches", leg_count() - legs_in_bounds)
        .groupBy("contract_id")
        .agg(
            F.sum("breaches").alias("breach_legs"),
            F.min(when(col("breaches") > 0, col("leg_date"))).alias(
                "first_breach_date"
            ),
            F.max(greatest(*candidate_extrema)).alias("peak_stock"),
            F.min(least(*candidate_extrema)).alias("lowest_stock"),
            F.sum(net_volume()).alias("closing_stock"),
        )
    )


def audit_terms(contracts: DataFrame) -> DataFrame:
    """Return a row per contract and ``problem`` in its terms. These contracts are still valued."""
    charge_cols = ("injection_fee", "withdrawal_fee", "transport_fee", "monthly_rent")
    problems = array(
        when(col("series_id").isNull(), "no_series"),
        when(least("injection_rate", "withdrawal_rate") <= 0, "rate_not_positive"),
        when(least(*charge_cols) < 0, "negative_charge"),
        when(col("capacity") < col("injection_rate"), "capacity_below_rate"),
    )
    return contracts.select("contract_id", explode(problems).alias("problem")).dropna()


def audit_schedules(legs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return a row per contract and schedule ``issue``, with the number of ``occurrences``.

    ``legs`` must be deduplicated but may have any side. A valid leg has a date and a valid side.
    """
    side = col("side")
    has_date = col("leg_date").isNotNull()
    counts = {
        "legs": F.count("*"),
        "bad_side": count_if(~has_valid_side()),
        "no_date": count_if(~has_date),
        "not_month_end": count_if(~is_month_end("leg_date")),
        "injections": count_if(has_date & (side == INJECT)),
        "withdrawals": count_if(has_date & (side == WITHDRAW)),
    }
    rate_violations = count_if(col("injections") > 1) + count_if(col("withdrawals") > 1)
    schedules = (
        legs.groupBy("contract_id", month_number("leg_date"))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .groupBy("contract_id")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            rate_violations.alias("over_monthly_rate"),
        )
    )
    # Cast rates to decimal so the audit does not overflow on extreme contract terms.
    rate_cols = ("injection_rate", "withdrawal_rate")
    decimal_rates = {name: col(name).cast("decimal(38,0)") for name in rate_cols}
    contract_exists = col("injection_rate").isNotNull()
    issues = {
        "unknown_contract": when(~contract_exists, col("legs")),
        "no_legs": col("legs").isNull().cast("bigint"),
        "unbalanced": (net_volume() != 0).cast("bigint"),
        **{
            name: when(contract_exists, col(name))
            for name in ("bad_side", "no_date", "not_month_end", "over_monthly_rate")
        },
    }
    return (
        contracts.withColumns(decimal_rates)
        .join(schedules, "contract_id", "full")
        .select("contract_id", *[issue.alias(name) for name, issue in issues.items()])
        .unpivot("contract_id", list(issues), "issue", "occurrences")
        .filter(col("occurrences") > 0)
    )
