"""Reader that loads text files as DataFrames of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from carryrisk.operators.joins import broadcast_if_small, lookup_join
from carryrisk.workspace import materialize

_FILE_ID_PATTERN = r"\A[^.]*?([0-9]+)[^0-9.]*(?:\.|\z)"


def read_lines(
    spark: SparkSession, path: str, id_column: str, file_id: int | None = None
) -> DataFrame:
    """Read a file, directory or glob as rows of ``id_column``, ``line_no`` and ``raw_line``.

    A file's ID is ``file_id`` if given, otherwise the last number in its name (17 for
    ``prices_17.csv``), or 0 if there is none. Duplicate IDs raise an error. Large files are read
    in splits, so a line's number is its position in its split plus the lines in earlier splits.
    """
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("raw_line"),
        )
    )
    # The path is URL-encoded; replace escapes such as %20 so their digits are not read as the ID.
    file_name = regexp_replace(substring_index("file", "/", -1), "%..", "_")
    id_digits = regexp_extract(file_name, _FILE_ID_PATTERN, 1)
    id_expr = concat(lit("0"), id_digits) if file_id is None else lit(file_id)
    splits = (
        lines.groupBy("file", "split")
        .agg(F.min("serial").alias("first_serial"), count("*").alias("lines"))
        .withColumn(id_column, id_expr.try_cast("bigint"))
    )
    split_window = Window.partitionBy(id_column).orderBy("file", "split")
    has_unique_id = col(id_column).isNotNull() & (
        first("file").over(split_window) == col("file")
    )
    offset = F.sum("lines").over(split_window) - col("lines") - col("first_serial") + 1
    id_error = raise_error(concat(lit(f"no {id_column} of its own for "), "file"))
    split_offsets = splits.select(
        "file",
        "split",
        id_column,
        when(has_unique_id, offset).otherwise(id_error).alias("shift"),
    )
    return lookup_join(
        lines, broadcast_if_small(materialize(split_offsets)), ["file", "split"]
    ).select(
        id_column,
        (col("serial") + col("shift")).cast("int").alias("line_no"),
        "raw_line",
    )
