"""Running totals updated incrementally per batch, without re-aggregating the source rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from carryrisk.operators.joins import broadcast_if_small
from carryrisk.sources.keyed_table import KeyedTable
from carryrisk.workspace import materialize


def add_to_totals(
    table: KeyedTable,
    batch: int,
    additions: DataFrame,
    derived: Mapping[str, Column] | None = None,
    remove: Column | None = None,
) -> None:
    """Add the non-key columns of ``additions`` to the stored totals. Idempotent per batch ID.

    ``derived`` columns are computed from the updated totals. Rows matching ``remove`` are deleted.
    """
    if table.holds(batch):
        return
    sum_exprs = [
        F.sum(name).alias(name) for name in additions.columns if name not in table.key
    ]
    totals = additions.groupBy(*table.key).agg(*sum_exprs)
    if table.last_batch() is not None:
        totals = materialize(totals)
        stored_totals = table.read(
            matching=broadcast_if_small(totals.select(*table.key))
        )
        totals = (
            totals.union(stored_totals.select(*totals.columns))
            .groupBy(*table.key)
            .agg(*sum_exprs)
        )
    table.upsert(batch, totals.withColumns(dict(derived or {})), remove)


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Return each changed row with ``sign`` 1, and the ``previous`` row it replaces with -1."""
    added = changes.drop("previous").withColumn("sign", lit(1))
    replaced = changes.filter(col("previous").isNotNull())
    return added.unionByName(replaced.select("previous.*", lit(-1).alias("sign")))


def split_signed_amount(amount: Column) -> list[Column]:
    """Split a finite ``amount`` times ``sign`` into a decimal column and a double overflow column.

    Adding and later subtracting doubles would accumulate floating-point error with every batch, so
    amounts are summed as decimals. Only values too large for the decimal type stay doubles. Use
    :func:`combine_amount_totals` to combine the two totals.
    """
    signed_amount = coalesce(amount * col("sign"), lit(0.0))
    decimal_amount = signed_amount.try_cast("decimal(28,10)").cast("decimal(38,10)")
    return [
        coalesce(decimal_amount, lit(0)).alias("exact_amount"),
        when(decimal_amount.isNull(), signed_amount)
        .otherwise(0.0)
        .alias("outsized_amount"),
    ]


def combine_amount_totals() -> Column:
    """Combine the totals of the two :func:`split_signed_amount` columns into one double."""
    return col("exact_amount").cast("double") + col("outsized_amount")
