"""Publish storage valuations on an all-or-nothing basis per price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, struct, when

from carryrisk.jobs.loading import load_prices
from carryrisk.operators.feeds import deduplicate_legs
from carryrisk.operators.joins import broadcast_if_small, null_safe_join
from carryrisk.operators.legs import legs_to_movements, validate_and_price_legs
from carryrisk.operators.valuation import VALUATION_COLUMNS, aggregate_contract_values
from carryrisk.sources.outputs import Outputs
from carryrisk.sources.tables import read_table
from carryrisk.workspace import materialize

RELEASED, FAILED = "released", "failed"


def _compute_book_status(valuations: DataFrame) -> DataFrame:
    is_fully_priced = F.sum("missing_prices") == 0
    blocking_leg = F.min("blocker")
    return valuations.groupBy("series_id").agg(
        count("*").alias("contracts"),
        F.sum("missing_prices").alias("missing_prices"),
        when(is_fully_priced, RELEASED).otherwise(FAILED).alias("status"),
        blocking_leg["leg_id"].alias("blocking_leg_id"),
        blocking_leg["leg_date"].alias("blocking_date"),
        when(is_fully_priced, F.sum("net_margin")).alias("released_margin"),
    )


def write_release(
    spark: SparkSession, input_dir: str, output_dir: str, files: str | None = None
) -> DataFrame:
    """Write ``released_values`` for fully priced books and return ``book_status`` for all books.

    A book is all contracts sharing a ``series_id``, including null. Each book is checked
    independently and fails if any leg is unpriced. The status reports the earliest unpriced leg,
    with null dates sorted last.
    """
    curve = load_prices(spark, input_dir, output_dir, files)
    contracts = read_table(spark, input_dir, "storage_contracts")
    legs = deduplicate_legs(read_table(spark, input_dir, "contract_legs"))
    movements = legs_to_movements(
        validate_and_price_legs(legs, contracts, curve).filter("counts")
    )
    leg_sort_key = struct(col("leg_date").isNull(), "leg_date", "leg_id")
    blocking_leg = F.min(when(col("price").isNull(), leg_sort_key)).alias("blocker")
    valuations = materialize(
        aggregate_contract_values(movements, contracts.drop("remarks"), blocking_leg)
    )

    store = Outputs(spark, output_dir)
    status = store.write("book_status", _compute_book_status(valuations))
    released_series = broadcast_if_small(
        status.filter(col("status") == RELEASED).select("series_id")
    )
    released_values = null_safe_join(
        valuations, released_series, ["series_id"], "left_semi"
    )
    store.write(
        "released_values", released_values.select("series_id", *VALUATION_COLUMNS)
    )
    return status


def release_storage(
    spark: SparkSession, input_dir: str, output_dir: str, files: str | None = None
) -> DataFrame:
    """Publish valuations for fully priced books, then raise if any book has unpriced legs."""
    status = write_release(spark, input_dir, output_dir, files)
    failed_books = status.filter(col("status") == FAILED)
    if book := failed_books.orderBy(asc_nulls_last("series_id")).first():
        raise ValueError(
            f"{failed_books.count()} books were not released: series {book.series_id} has no price "
            f"on {book.blocking_date} for leg {book.blocking_leg_id}"
        )
    return status
