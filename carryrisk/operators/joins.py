"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, zeroifnull

from carryrisk.functions.numbers import is_complete, total
from carryrisk.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def null_safe_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup`` using null-safe equality, so null keys match each other.

    Adaptive query execution splits a skewed key across tasks only if the join has its own shuffle
    on both sides and no downstream step relies on its partitioning. Null-safe equality ensures
    both, because it partitions differently from any aggregation on the same columns.
    """
    aliases = {name: f"_key_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`null_safe_join`, except that null keys never match."""
    return null_safe_join(df, lookup.filter(is_complete(on)), on, how)


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the row and byte limits.

    This avoids shuffling the other side when Spark cannot estimate the size of a derived table.
    Larger tables, and all tables in a session with broadcasts disabled, use a shuffle join.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    row_bytes = lit(8 * len(df.columns))
    for name, data_type in df.dtypes:
        if data_type.startswith(_VARIABLE_WIDTH_TYPES):
            row_bytes += zeroifnull(octet_length(col(name).cast("string")))
    row_count, size_bytes = df.select(count("*"), total(row_bytes)).first()
    return broadcast(df) if row_count <= max_rows and size_bytes <= max_bytes else df


def distinct_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the distinct keys in ``df`` for filtering a much larger table with a semi join."""
    return broadcast_if_small(materialize(df.select(*key_cols).distinct()))
