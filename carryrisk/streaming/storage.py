"""Maintain storage contract values and inventory breaches as legs are booked.

New legs are added to stored counts per contract and day. The affected contracts are then recomputed
from those counts with the same operators as the batch jobs, so late-arriving legs are applied on
the correct date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from carryrisk.operators.feeds import (
    CURVE_KEY,
    LEG_COLUMNS,
    get_current_curve,
    has_valid_side,
)
from carryrisk.operators.inventory import stock_summary
from carryrisk.operators.joins import distinct_keys
from carryrisk.operators.legs import aggregate_daily_movements, leg_count, lookup_prices
from carryrisk.operators.valuation import aggregate_contract_values
from carryrisk.sources.keyed_table import KeyedTable
from carryrisk.sources.tables import read_table, stream_table
from carryrisk.streaming.runner import Pace, run_stream
from carryrisk.streaming.standing import build_static_lookup
from carryrisk.streaming.totals import add_to_totals


def _track_contracts(
    input_dir: str,
    target_table: KeyedTable,
    trigger_config: Pace,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    delete_condition: Column | None = None,
) -> DataFrame:
    """Maintain ``target_table`` as ``transform(movements, contracts)`` over all booked legs."""
    spark = target_table.spark
    lookup_contracts = build_static_lookup(
        spark, input_dir, "storage_contracts", "contract_id", target_table.folder
    )
    movements_table = KeyedTable(
        spark, f"{target_table.folder}_movements", ["contract_id", "leg_date"]
    )

    def apply_batch(new_legs: DataFrame, batch_id: int) -> None:
        add_to_totals(movements_table, batch_id, aggregate_daily_movements(new_legs))
        affected_ids = distinct_keys(new_legs, "contract_id")
        contracts = lookup_contracts(affected_ids).join(
            affected_ids, "contract_id", "left_semi"
        )
        target_table.upsert(
            batch_id,
            transform(movements_table.read(matching=affected_ids), contracts),
            delete_condition,
        )

    stream_df = stream_table(
        spark, input_dir, "contract_legs", trigger_config.files_per_batch
    )
    legs = stream_df.filter(has_valid_side()).select(*LEG_COLUMNS)
    return run_stream(
        legs, apply_batch, target_table, trigger_config, once_per="leg_id"
    )


def track_contract_values(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``contract_values`` using a price curve snapshot from the stream's first start."""
    curve_table = KeyedTable(spark, f"{output_dir}/standing_curve", CURVE_KEY)
    curve_table.start_from(
        get_current_curve(read_table(spark, input_dir, "price_quotes"))
    )

    def compute_values(movements: DataFrame, contracts: DataFrame) -> DataFrame:
        prices = curve_table.read(matching=distinct_keys(contracts, "series_id"))
        return aggregate_contract_values(
            lookup_prices(movements, contracts, prices), contracts
        ).select(
            "contract_id",
            leg_count().alias("leg_count"),
            "missing_prices",
            "net_margin",
        )

    values_table = KeyedTable(spark, f"{output_dir}/contract_values", ["contract_id"])
    return _track_contracts(input_dir, values_table, pace, compute_values)


def track_inventory_breaches(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain overfilled or overdrawn contracts in ``breaches``, deleting them once resolved."""
    breaches_table = KeyedTable(spark, f"{output_dir}/breaches", ["contract_id"])
    return _track_contracts(
        input_dir, breaches_table, pace, stock_summary, col("breach_legs") == 0
    )
