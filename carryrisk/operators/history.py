"""Loan book history, reconstructed from the initial snapshot and its updates.

A borrower's state at any time is the full record of the latest update as of that time, or the
initial row if there is none. Updates are ordered by event time, not arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from carryrisk.functions.credit import assign_rating
from carryrisk.functions.dates import month_end, month_number
from carryrisk.functions.numbers import finite_or_null, total
from carryrisk.operators.feeds import (
    UPDATE_ORDER,
    get_latest_records,
    build_loan_states,
)

NOT_IN_BOOK = -1


def _loan_states_with_rating(loans: DataFrame, updates: DataFrame) -> DataFrame:
    rating = when(col("is_closed"), NOT_IN_BOOK).otherwise(assign_rating())
    return build_loan_states(loans, updates).withColumn("rating", rating)


def rating_migration(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Count borrowers by initial and final rating, where -1 means not in the loan book."""
    initial_rating = F.max(
        when(col("update_id").isNull(), col("rating")).otherwise(NOT_IN_BOOK)
    )
    final_rating = F.max(struct(*UPDATE_ORDER, "rating"))["rating"]
    from_rating_window = Window.partitionBy("from_rating")
    return (
        _loan_states_with_rating(loans, updates)
        .groupBy("customer_id")
        .agg(initial_rating.alias("from_rating"), final_rating.alias("to_rating"))
        .groupBy("from_rating", "to_rating")
        .agg(count("*").alias("borrowers"))
        .withColumn(
            "share", col("borrowers") / F.sum("borrowers").over(from_rating_window)
        )
    )


def build_exposure_history(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Return open loans and exposure by rating at each month-end from the first to last update.

    Each state is valid for an interval of months. Intervals are aggregated by rating, start and
    end month before being exploded, which avoids replicating the loan book for every month.
    """
    first_month, last_month = updates.select(
        month_number(F.min("changed_at")), month_number(F.max("changed_at"))
    ).first()
    states = _loan_states_with_rating(loans, updates).select(
        "customer_id",
        month_number("changed_at").alias("month"),
        *UPDATE_ORDER,
        "rating",
        finite_or_null("loan_amt_outstanding").alias("amount"),
    )
    next_change = lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    return (
        get_latest_records(states, ["customer_id", "month"], UPDATE_ORDER)
        .withColumn("start", coalesce("month", lit(first_month)))
        .withColumn("stop", coalesce(next_change - 1, lit(last_month)))
        .filter((col("rating") != NOT_IN_BOOK) & (col("start") <= col("stop")))
        .groupBy("rating", "start", "stop")
        .agg(count("*").alias("loans"), F.sum("amount").alias("amount"))
        .withColumn("month", explode(sequence("start", "stop")))
        .groupBy(month_end("month").alias("month_end"), "rating")
        .agg(F.sum("loans").alias("open_loans"), total("amount").alias("exposure"))
    )
