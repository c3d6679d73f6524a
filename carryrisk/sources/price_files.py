"""Price history files: a ``Dates,Prices`` header, then lines such as ``3/31/19,4.37E+00``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, size, split, trim, when

from carryrisk.functions.text import parse_date, parse_price
from carryrisk.operators.joins import broadcast_if_small, lookup_join
from carryrisk.sources.text_files import read_lines
from carryrisk.workspace import materialize, stage_as_parquet

HEADER = ("Dates", "Prices")
_KEY = ["series_id", "price_date"]


class PriceLoadResult(NamedTuple):
    """Valid prices, and quarantined lines with a rejection ``reason``."""

    curve: DataFrame
    quarantine: DataFrame


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Add ``price_date``, ``price`` and a ``reason`` for invalid lines; skip blanks and headers."""
    fields_df = lines.withColumn("fields", split("raw_line", ",", 3)).withColumns(
        {"date_text": trim(get("fields", 0)), "price_text": trim(get("fields", 1))}
    )
    reason = (
        when(size("fields") != 2, "field_count")
        .when(col("price_date").isNull(), "bad_date")
        .when(col("price").isNull(), "bad_price")
    )
    return (
        fields_df.filter(
            ~col("raw_line").rlike(rf"\A *+(?:{HEADER[0]} *+, *+{HEADER[1]} *+)?\z")
        )
        .withColumn("price_date", parse_date(col("date_text")))
        .withColumn("price", parse_price(col("price_text")))
        .select(
            "series_id",
            "line_no",
            "raw_line",
            "price_date",
            "price",
            reason.alias("reason"),
        )
    )


def validate_prices(lines: DataFrame) -> PriceLoadResult:
    """Validate numbered lines and build a curve with one price per series and date.

    Lines with the same price for a date are deduplicated and counted in ``line_count``. If prices
    conflict, all are quarantined, since the correct one is unknown. The text is parsed only once.
    """
    parsed_df = stage_as_parquet(parse_price_lines(lines), "price-lines")
    valid_df = parsed_df.filter(col("reason").isNull())
    prices_by_date = materialize(
        valid_df.groupBy(*_KEY).agg(
            F.min("price").alias("price"),
            count("*").alias("line_count"),
            (F.min("price") == F.max("price")).alias("agreed"),
        )
    )
    conflicting_keys = broadcast_if_small(
        prices_by_date.filter(~col("agreed")).select(*_KEY)
    )
    conflicts = lookup_join(valid_df, conflicting_keys, _KEY, "left_semi")
    return PriceLoadResult(
        curve=prices_by_date.filter("agreed").drop("agreed"),
        quarantine=parsed_df.filter(col("reason").isNotNull()).unionByName(
            conflicts.withColumn("reason", lit("conflicting_price"))
        ),
    )


def read_prices(
    spark: SparkSession, path: str, series_id: int | None = None
) -> PriceLoadResult:
    """Read and validate price files, one per series and named by series ID, e.g. ``gas_17.csv``."""
    return validate_prices(read_lines(spark, path, "series_id", series_id))
