"""Month-end expected loss for the loan book, with attribution of month-over-month changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from carryrisk.functions.credit import loss_given_default, round_pd
from carryrisk.functions.dates import month_end, month_number
from carryrisk.functions.numbers import total
from carryrisk.operators.feeds import (
    SCORE_ORDER,
    UPDATE_ORDER,
    build_loan_states,
    get_valid_scores,
)


def _build_risk_intervals(
    loans: DataFrame, updates: DataFrame, scores: DataFrame
) -> DataFrame:
    """Build validity intervals (``start`` to ``stop``) for each borrower's ``pd`` and ``lgd``.

    Events are first reduced to one row per borrower and month, so the number of months bounds
    the size of each window partition.
    """
    lgd = when(~col("is_closed"), loss_given_default()).alias("lgd")
    loan_states = build_loan_states(loans, updates).select(
        "customer_id",
        month_number("changed_at").alias("start"),
        struct(*UPDATE_ORDER, lgd).alias("loan"),
    )
    valid_scores = get_valid_scores(scores).select(
        "customer_id",
        month_number("scored_at").alias("start"),
        struct(*SCORE_ORDER, round_pd().alias("pd")).alias("score"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("start")
    return (
        loan_states.unionByName(valid_scores, allowMissingColumns=True)
        .groupBy("customer_id", "start")
        .agg(F.max("loan").alias("loan"), F.max("score").alias("score"))
        .withColumns(
            {
                "lgd": last("loan", ignorenulls=True).over(customer_window)["lgd"],
                "pd": last("score", ignorenulls=True).over(customer_window)["pd"],
                "stop": lead("start").over(customer_window) - 1,
            }
        )
        .withColumns(
            {f"old_{name}": lag(name).over(customer_window) for name in ("pd", "lgd")}
        )
    )


def roll_forward_expected_loss(
    loans: DataFrame, updates: DataFrame, scores: DataFrame
) -> DataFrame:
    """Roll expected loss forward over every month from the first update or score to the last.

    A loan is included while it is open and has a score and a finite amount. Each month's loss is
    the previous month's plus ``entered``, minus ``exited``, plus ``amount_effect`` (at the old
    probability) and ``pd_effect`` (on the new amount). Intervals are aggregated before being
    exploded into months, which avoids replicating every loan once per month.
    """
    pd, lgd, old_pd, old_lgd = map(col, ("pd", "lgd", "old_pd", "old_lgd"))
    loss, old_loss = pd * lgd, old_pd * old_lgd
    is_continuing = loss.isNotNull() & old_loss.isNotNull()
    balances = {"scored_loans": loss.isNotNull().cast("int"), "expected_loss": loss}
    loss_changes = {
        "entered": when(old_loss.isNull(), loss),
        "exited": when(loss.isNull(), old_loss),
        "amount_effect": when(is_continuing, old_pd * (lgd - old_lgd)),
        "pd_effect": when(is_continuing, (pd - old_pd) * lgd),
    }
    event_times = updates.select("changed_at").union(scores.select("scored_at"))
    first_month, last_month = event_times.select(
        *(month_number(agg("changed_at")) for agg in (F.min, F.max))
    ).first()
    first_month = lit(first_month).cast("int")
    last_month = lit(last_month).cast("int")
    month_range = loans.sparkSession.range(1).select(
        first_month.alias("start"), last_month.alias("stop")
    )
    is_start_month = col("month") == col("start")
    return (
        _build_risk_intervals(loans, updates, scores)
        .groupBy("start", coalesce("stop", last_month).alias("stop"))
        .agg(
            *(
                F.sum(value).alias(name)
                for name, value in (balances | loss_changes).items()
            )
        )
        .unionByName(month_range, allowMissingColumns=True)
        .withColumn("month", explode(sequence("start", "stop")))
        .groupBy(month_end("month").alias("month_end"))
        .agg(
            *(total(name).alias(name) for name in balances),
            *(
                total(when(is_start_month, col(name))).alias(name)
                for name in loss_changes
            ),
        )
    )
