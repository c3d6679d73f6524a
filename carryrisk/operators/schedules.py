"""Find the exact trading schedule that would have maximized each contract's net margin.

Spark joins each contract to its series' latest month-end prices. Each Arrow batch of contracts is
then solved by vectorized dynamic programming. The state is the number of purchases and sales so
far, which determines the inventory. Money is held in integer ticks of 0.0001 to avoid rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    reverse,
    size,
    sort_array,
    struct,
)

from carryrisk.functions.dates import is_month_end, month_number
from carryrisk.functions.numbers import MONEY_TYPE
from carryrisk.operators.joins import lookup_join

# A schedule is encoded as a base-3 integer with one digit per date; 39 digits fit in an int64.
_ACTION_CODES = "-IW"
_BUY, _SELL = 1, 2
_MAX_DATES = 39
_TERM_COLUMNS = (
    "injection_rate",
    "withdrawal_rate",
    "capacity",
    "buy_fee",
    "sell_fee",
    "rent",
)
_RESULT_SCHEMA = (
    f"contract_id bigint, date_count int, best_net_margin {MONEY_TYPE}, schedule string"
)


def _money_to_ticks(amount: Column) -> Column:
    return (amount * 10_000).cast("decimal(38,0)")


def _select_best_candidates(current: tuple | None, candidate: tuple) -> tuple:
    """Pick the better option per contract from two tuples of (reachable, margin, schedule) arrays."""
    if current is None:
        return candidate
    is_better = candidate[0] & (~current[0] | (candidate[1] > current[1]))
    return tuple(np.where(is_better, new, old) for old, new in zip(current, candidate))


def _find_optimal_schedules(
    terms: dict[str, np.ndarray], prices: np.ndarray, months: np.ndarray
) -> tuple:
    """Return the optimal margins and schedules for contracts that all have ``len(prices)`` dates.

    Cumulative rent is credited up to the month of the first purchase and charged through the month
    of the last sale, so it only needs to be applied on those two actions.
    """
    injection_rate = terms["injection_rate"]
    withdrawal_rate = terms["withdrawal_rate"]
    rent = terms["rent"]
    no_trades = (
        np.ones(len(rent), bool),
        np.zeros_like(rent),
        np.zeros(len(rent), np.int64),
    )
    best, states = no_trades, {(0, 0): no_trades}
    for date_index, (price, month) in enumerate(zip(prices, months)):
        cash_flows = {
            _BUY: -price * injection_rate - terms["buy_fee"],
            _SELL: price * withdrawal_rate - terms["sell_fee"],
        }
        # Prune states whose inventory exceeds capacity or cannot be sold on the remaining dates.
        max_inventory = np.minimum(
            terms["capacity"], (len(prices) - 1 - date_index) * withdrawal_rate
        )
        for (buys, sells), (reachable, margin, schedule) in list(states.items()):
            if buys == 0:
                margin = rent * month
            for action, next_state in (
                (_BUY, (buys + 1, sells)),
                (_SELL, (buys, sells + 1)),
            ):
                inventory = (
                    next_state[0] * injection_rate - next_state[1] * withdrawal_rate
                )
                feasible = reachable & (inventory >= 0) & (inventory <= max_inventory)
                if not feasible.any():
                    continue
                next_margin = margin + cash_flows[action]
                next_schedule = schedule + action * 3**date_index
                states[next_state] = _select_best_candidates(
                    states.get(next_state), (feasible, next_margin, next_schedule)
                )
                if action == _SELL:
                    terminal_candidate = (
                        feasible & (inventory == 0),
                        next_margin - rent * (month + 1),
                        next_schedule,
                    )
                    best = _select_best_candidates(best, terminal_candidate)
    return best[1], best[2]


def _to_integer_array(values: pa.Array, may_overflow: bool) -> np.ndarray:
    """Convert to an int64 array, or to an object array of Python ints if sums may overflow."""
    if may_overflow:
        return np.array([int(value) for value in values.to_pylist()], dtype=object)
    return values.cast(pa.int64()).to_numpy()


def _ticks_to_money(ticks: np.ndarray) -> pa.Array:
    """Convert integer ticks to decimal amounts by reinterpreting them with a scale of 4."""
    unscaled_type = pa.decimal128(38, 0)
    unscaled = (
        pa.array(ticks, unscaled_type)
        if ticks.dtype == object
        else pa.array(ticks).cast(unscaled_type)
    )
    return unscaled.view(pa.decimal128(38, 4))


def _solve_contract_group(
    contracts: pa.RecordBatch, dates: int, may_overflow: bool
) -> pa.RecordBatch:
    prices, months = (
        _to_integer_array(contracts[name].flatten(), may_overflow).reshape(-1, dates).T
        for name in ("prices", "months")
    )
    terms = {
        name: _to_integer_array(contracts[name], may_overflow) for name in _TERM_COLUMNS
    }
    margins, schedules = _find_optimal_schedules(terms, prices, months)
    action_codes = np.array(list(_ACTION_CODES))[
        schedules[:, None] // 3 ** np.arange(dates) % 3
    ]
    return pa.record_batch(
        {
            "contract_id": contracts["contract_id"],
            "date_count": contracts["date_count"],
            "best_net_margin": _ticks_to_money(margins),
            "schedule": action_codes.view(f"U{dates}").ravel(),
        }
    )


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        date_counts = batch["date_count"].to_numpy()
        overflow_flags = batch["outsized"].to_numpy(zero_copy_only=False)
        for dates, may_overflow in set(
            zip(date_counts.tolist(), overflow_flags.tolist())
        ):
            yield _solve_contract_group(
                batch.filter((date_counts == dates) & (overflow_flags == may_overflow)),
                dates,
                may_overflow,
            )


def optimize_schedules(
    contracts: DataFrame, curve: DataFrame, dates: int = 12
) -> DataFrame:
    """Maximize each contract's net margin over its series' last ``dates`` priced month-ends.

    ``schedule`` has one character per date: ``I`` buys the injection rate, ``W`` sells the
    withdrawal rate and ``-`` holds. Inventory starts and ends at 0 and stays within capacity. A
    schedule with no trades earns 0. Contracts without positive rates or without any priced
    month-end are omitted.
    """
    if not 1 <= dates <= _MAX_DATES:
        raise ValueError(f"a schedule spans 1 to {_MAX_DATES} dates")
    price = _money_to_ticks(col("price")).cast("bigint")
    point = struct(month_number("price_date").alias("month"), price.alias("price"))
    recent_points = reverse(
        F.slice(sort_array(collect_list(point), asc=False), 1, dates)
    )
    series_prices = (
        curve.filter(is_month_end("price_date"))
        .groupBy("series_id")
        .agg(
            recent_points["price"].alias("prices"),
            recent_points["month"].alias("months"),
        )
    )
    tradable_contracts = contracts.filter(
        (col("injection_rate") > 0) & (col("withdrawal_rate") > 0)
    )
    default_capacity = col("injection_rate").cast("decimal(38,0)") * dates
    solver_inputs = lookup_join(
        tradable_contracts, series_prices, ["series_id"], "inner"
    ).withColumns(
        {
            "capacity": coalesce("capacity", default_capacity),
            "buy_fee": _money_to_ticks(col("transport_fee") + col("injection_fee")),
            "sell_fee": _money_to_ticks(col("transport_fee") + col("withdrawal_fee")),
            "rent": _money_to_ticks(col("monthly_rent")),
        }
    )
    return solver_inputs.select(
        "contract_id",
        size("prices").alias("date_count"),
        (_action_magnitude_bound() * (dates + 2) > 2.0**62).alias("outsized"),
        "prices",
        "months",
        *_TERM_COLUMNS,
    ).mapInArrow(_solve_batches, _RESULT_SCHEMA)


def _action_magnitude_bound() -> Column:
    """Return an upper bound on how much one action can change the margin or the inventory."""

    def magnitude(*values: Column | str) -> Column:
        return greatest(lit(1.0), *[F.abs(value).cast("double") for value in values])

    trade_bound = magnitude(array_min("prices"), array_max("prices")) * magnitude(
        "injection_rate", "withdrawal_rate"
    )
    rent_bound = magnitude("rent") * (
        magnitude(array_min("months"), array_max("months")) + 1
    )
    return trade_bound + rent_bound + magnitude("buy_fee", "sell_fee")
