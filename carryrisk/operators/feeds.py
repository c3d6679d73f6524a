"""Derive the current state from feeds with duplicate, corrected and late-arriving records.

Deduplication uses map-side partial aggregation, so even a hot key that makes up a third of a feed
shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from carryrisk.functions.credit import is_probability

INJECT, WITHDRAW = "inject", "withdraw"
LEG_COLUMNS = ("leg_id", "contract_id", "leg_date", "side")
CURVE_KEY = ("series_id", "price_date")

# Ordering columns that determine the latest record for a key in each feed.
QUOTE_ORDER = ("published_at", "quote_id")
UPDATE_ORDER = ("changed_at", "update_id")
SCORE_ORDER = ("scored_at", "score_id")


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by ``order_cols``, treating nulls as oldest."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_newest")
    )
    return latest.select(*key_cols, "_newest.*").select(*df.columns)


def priced_quotes(quotes: DataFrame) -> DataFrame:
    """Select the key, price and ordering columns of quotes with a non-null price."""
    return quotes.filter(col("price").isNotNull()).select(
        *CURVE_KEY, "price", *QUOTE_ORDER
    )


def get_current_curve(quotes: DataFrame) -> DataFrame:
    """Return the latest published price for each series and date."""
    return get_latest_records(priced_quotes(quotes), CURVE_KEY, QUOTE_ORDER).drop(
        *QUOTE_ORDER
    )


def has_valid_side() -> Column:
    """Check that the leg is an injection or withdrawal; other spellings and null are invalid."""
    return col("side").isNotNull() & col("side").isin(INJECT, WITHDRAW)


def deduplicate_legs(legs: DataFrame) -> DataFrame:
    """Deduplicate booked legs, including those with an invalid side."""
    return legs.select(*LEG_COLUMNS).distinct()


def get_valid_legs(legs: DataFrame) -> DataFrame:
    """Return the deduplicated injection and withdrawal legs."""
    return deduplicate_legs(legs.filter(has_valid_side()))


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep only valid probabilities, so an invalid score never supersedes an earlier valid one."""
    return scores.filter(is_probability())


def get_latest_model_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid probability of default for each model and borrower."""
    latest = get_latest_records(
        get_valid_scores(scores), ["model_id", "customer_id"], SCORE_ORDER
    )
    return latest.select("model_id", "customer_id", "pd")


def get_latest_borrower_scores(scores: DataFrame) -> DataFrame:
    """Return each borrower's latest valid probability of default across all models."""
    latest = get_latest_records(get_valid_scores(scores), ["customer_id"], SCORE_ORDER)
    return latest.select("customer_id", "model_id", "pd")


def build_initial_states(loans: DataFrame) -> DataFrame:
    """Convert the opening loan book to the update schema, ordered before any real update."""
    return loans.withColumns(
        {
            "update_id": lit(None).cast("bigint"),
            "is_closed": lit(False),
            "changed_at": lit(None).cast("timestamp_ntz"),
        }
    )


def build_loan_states(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Union each loan's initial state with its updates to build its full history."""
    initial_states = build_initial_states(loans)
    return initial_states.unionByName(updates.select(*initial_states.columns))
