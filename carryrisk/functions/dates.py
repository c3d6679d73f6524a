"""Calendar arithmetic on whole months."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    greatest,
    last_day,
    lit,
    month,
    sequence,
    transform,
    when,
    year,
)

from carryrisk.functions.numbers import as_column

_FIRST_MONTH = datetime.date(1970, 1, 1)


def month_number(date: Column | str) -> Column:
    """Return the number of calendar months from January 1970 to the date's month."""
    return (year(date) - _FIRST_MONTH.year) * 12 + month(date) - 1


def month_end(number: Column | str) -> Column:
    """Return the last day of the month with the given :func:`month_number`."""
    return last_day(add_months(lit(_FIRST_MONTH), as_column(number)))


def is_month_end(date: Column | str) -> Column:
    """Check whether the date is the last day of its month."""
    return last_day(date) == as_column(date)


def count_month_ends(start: Column | str, end: Column | str) -> Column:
    """Count the month-ends in ``[start, end]``; 0 if a bound is null or the range is reversed."""
    return greatest(month_number(date_add(end, 1)) - month_number(start), lit(0))


def month_end_calendar(start: Column | str, end: Column | str) -> Column:
    """Return an array of the month-ends in ``[start, end]``, or null if there are none."""
    first = month_number(start)
    count = count_month_ends(start, end)
    return when(count > 0, transform(sequence(first, first + count - 1), month_end))
