"""Reader for loan CSV files, which have a header row and a column order that varies by file."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    lower,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from carryrisk.functions.credit import is_labelled
from carryrisk.functions.text import (
    split_csv_line,
    field_value,
    parse_amount,
    parse_integer,
)
from carryrisk.operators.feeds import get_latest_records
from carryrisk.operators.joins import broadcast_if_small, lookup_join
from carryrisk.schemas import FEATURE_TYPES
from carryrisk.sources.text_files import read_lines
from carryrisk.workspace import materialize

# Supported loan file columns with their types, and the strings treated as null.
FILE_COLUMNS = {"customer_id": "bigint", **FEATURE_TYPES, "default": "int"}
NULL_MARKERS = ("", "NaN")


class LoanLoadResult(NamedTuple):
    """Valid loans, one row per borrower, and quarantined records with a rejection ``reason``."""

    loans: DataFrame
    quarantine: DataFrame


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's field count (``width``) and known column positions (``places``)."""
    header = regexp_replace("raw_line", r"\A *\uFEFF", "")
    column_names = transform(
        split_csv_line(header), lambda field: lower(field_value(field))
    )
    positions = [
        (array_position("names", name) - 1).cast("int").alias(name)
        for name in FILE_COLUMNS
    ]
    return (
        lines.filter(col("line_no") == 1)
        .select("file_id", column_names.alias("names"))
        .select(
            "file_id",
            array_size("names").alias("width"),
            struct(*positions).alias("places"),
        )
    )


def _parse_field(name: str) -> Column:
    text = col(f"{name}_text")
    data_type = FILE_COLUMNS[name]
    return (
        parse_amount(text) if data_type == "double" else parse_integer(text, data_type)
    )


def _rejection_reason() -> Column:
    """Return a record's first validation failure, or null if it is valid."""
    reason = (
        when(col("width").isNull(), "no_header")
        .when(col("fields").isNull(), "broken_quoting")
        .when(size("fields") != col("width"), "field_count")
    )
    for name in FILE_COLUMNS:
        is_malformed = col(name).isNull() & ~col(f"{name}_text").isin(*NULL_MARKERS)
        reason = reason.when(is_malformed, f"bad_{name}")
    return reason.when(~is_labelled("default"), "bad_default").when(
        col("customer_id").isNull(), "no_customer_id"
    )


def parse_loan_lines(lines: DataFrame) -> DataFrame:
    """Parse records using their file's header. Invalid ones keep their text and get a ``reason``."""
    records = lines.filter((col("line_no") != 1) & (trim("raw_line") != ""))
    text_columns = {
        f"{name}_text": field_value(get("fields", col("places")[name]))
        for name in FILE_COLUMNS
    }
    return (
        lookup_join(
            records, broadcast_if_small(materialize(_parse_headers(lines))), ["file_id"]
        )
        .withColumn("fields", split_csv_line(col("raw_line")))
        .withColumns(text_columns)
        .withColumns({name: _parse_field(name) for name in FILE_COLUMNS})
        .withColumn("reason", _rejection_reason())
        .withColumn("raw_line", when(col("reason").isNotNull(), col("raw_line")))
        .select(*FILE_COLUMNS, "file_id", "line_no", "reason", "raw_line")
        .withColumnRenamed("default", "is_default")
    )


def validate_loans(lines: DataFrame) -> LoanLoadResult:
    """Keep each borrower's latest valid record, by file then line, and quarantine invalid ones."""
    parsed_df = materialize(parse_loan_lines(lines))
    is_valid = col("reason").isNull()
    valid_df = parsed_df.filter(is_valid).drop("reason", "raw_line")
    return LoanLoadResult(
        loans=get_latest_records(valid_df, ["customer_id"], ["file_id", "line_no"]),
        quarantine=parsed_df.filter(~is_valid).select(
            "file_id", "line_no", "reason", "raw_line"
        ),
    )


def read_loans(
    spark: SparkSession, path: str, file_id: int | None = None
) -> LoanLoadResult:
    """Read and validate loan files named like ``loans_17.csv``; higher IDs are newer."""
    return validate_loans(read_lines(spark, path, "file_id", file_id))
