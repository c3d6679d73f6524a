"""Static lookup tables from which each micro-batch reads a small set of keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from carryrisk.operators.joins import broadcast_if_small
from carryrisk.sources.keyed_table import KeyedTable, get_bucket_bytes
from carryrisk.sources.tables import FILE_IDENTITY_COLUMNS, read_table, list_table_files


def build_static_lookup(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    key_column: str,
    output_dir: str,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that maps materialized keys to a superset of their rows in the table.

    A table larger than one bucket is bucketed by ``key_column`` under ``output_dir``, so a batch
    reads only the buckets it needs. The bucketed copy is reused until the source files change.
    """
    source_df = read_table(spark, input_dir, table_name)
    files = list_table_files(spark, input_dir, table_name)
    total_bytes, digest = files.agg(
        F.sum("length"), F.hex(bit_xor(xxhash64(*FILE_IDENTITY_COLUMNS)))
    ).first()
    if (total_bytes or 0) <= get_bucket_bytes(spark):
        return lambda keys: source_df
    lookup_table = KeyedTable(
        spark, f"{output_dir}/standing_{table_name}_{digest}", [key_column]
    )
    lookup_table.start_from(source_df)
    return lambda keys: lookup_table.read(matching=broadcast_if_small(keys))
