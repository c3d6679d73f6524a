"""Strict parsers for text fields. Each returns null for malformed input.

Spark's built-in casts are too lenient for validation: they accept ``1d``, ``Infinity`` and
non-ASCII digits, and parse the year ``95`` as 2095.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    trim,
    when,
)

from carryrisk.functions.numbers import PRICE_TYPE, finite_or_null

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_SHORT_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
_CSV_FIELD_PATTERN = r'(?: *+"[^"]*+(?:""[^"]*+)*+" *+|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"

# Two-digit years at or above the pivot map to the 1900s.
_CENTURY_PIVOT = "69"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in M/d/yy format."""
    year = substring_index(text, "/", -1)
    century = when(year >= _CENTURY_PIVOT, "19").otherwise("20")
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    iso_date = concat(century, year, lit("-"), month_and_day)
    return when(text.rlike(_SHORT_DATE_PATTERN), iso_date.try_cast("date"))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed ASCII integer that fits ``data_type``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_amount(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation as a double."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_price(text: Column) -> Column:
    """Parse a number in decimal or scientific notation as ``PRICE_TYPE``.

    Rounds half away from zero and returns null on overflow.
    """
    # Check the magnitude first to keep exponents such as 1e-999999999 out of the decimal cast.
    magnitude = F.abs(text.try_cast("double"))
    price = when(magnitude < 1e-5, lit(0).cast(PRICE_TYPE)).when(
        magnitude < 1e15, text.try_cast(PRICE_TYPE)
    )
    return when(text.rlike(_NUMBER_PATTERN), price)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; null if the quoting is malformed."""
    quoted = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), quoted
    )


def field_value(field: Column) -> Column:
    """Unquote and trim a field returned by :func:`split_csv_line`."""
    trimmed = trim(field)
    unquoted = replace(trimmed.substr(lit(2), length(trimmed) - 2), lit('""'), lit('"'))
    return when(trimmed.startswith('"'), trim(unquoted)).otherwise(trimmed)
