"""Safe arithmetic that returns null on invalid input instead of an error or infinity."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

PRICE_TYPE = "decimal(18,4)"
MONEY_TYPE = "decimal(38,4)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_complete(columns: Sequence[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return functools.reduce(operator.and_, [col(name).isNotNull() for name in columns])


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < math.inf, as_column(value))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if either operand or the result is not finite."""
    return finite_or_null(
        try_divide(finite_or_null(numerator), finite_or_null(denominator))
    )


def integer_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", as_column(numerator), as_column(denominator))


def total(value: Column | str) -> Column:
    """Sum the column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
