"""Helpers for DataFrames with long texts, possibly duplicate ids and arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json

from carryrisk.operators.joins import broadcast_if_small, null_safe_join
from carryrisk.workspace import materialize

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    With Spark's default, the JVM and Python sides of every task can hold several 64 MB buffers.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def split_skewed_keys(
    df: DataFrame, key_cols: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key (null included) occurs at most ``limit`` times and the rest.

    This lets non-skewed keys avoid the extra shuffle that skewed keys need.
    """
    counts = df.groupBy(*key_cols).count()
    skewed_keys = materialize(counts.filter(col("count") > limit).select(*key_cols))
    if skewed_keys.isEmpty():
        return df, df.limit(0)
    skewed_keys = broadcast_if_small(skewed_keys)
    return null_safe_join(df, skewed_keys, key_cols, "left_anti"), null_safe_join(
        df, skewed_keys, key_cols, "left_semi"
    )


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Deduplicate on ``id_col``, keeping the row with the greatest ``content_col`` value.

    All rows with a null id are kept. Only ids are shuffled unless there are duplicates.
    """
    counts = df.filter(col(id_col).isNotNull()).groupBy(id_col).count()
    duplicate_ids = materialize(counts.filter(col("count") > 1).select(id_col))
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = broadcast_if_small(duplicate_ids)
    row_structs = df.select(id_col, content_col, struct("*").alias("row"))
    deduplicated = (
        row_structs.join(duplicate_ids, id_col, "left_semi")
        .groupBy(id_col)
        .agg(max_by("row", struct(content_col, to_json("row"))).alias("row"))
    )
    return (
        row_structs.join(duplicate_ids, id_col, "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
