"""Point-in-time contract pricing, using the quotes published as of the booking time.

Each contract has its own as-of curve, but those curves are never built. The trend, seasonal term
and daily price derive from a few sums that each quote updates incrementally. Quotes and bookings
are therefore merged into one timeline per series, where exact running sums give the state as of
each booking. Skewed series are range-partitioned into periods, each seeded with a snapshot of the
curve at its start, so their sums are distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    last,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from carryrisk.functions.dates import month_number
from carryrisk.functions.numbers import PRICE_TYPE
from carryrisk.operators.feeds import has_valid_side, get_latest_records, priced_quotes
from carryrisk.operators.joins import null_safe_join
from carryrisk.operators.legs import legs_to_movements, with_contract_terms
from carryrisk.sizing import estimate_tasks_for_tables
from carryrisk.workspace import materialize

PERIOD_ROWS = 100_000
_SAMPLES_PER_PERIOD = 32
_MOVEMENT = ("contract_id", "day", "injections", "withdrawals")
_PERIOD = ("series_id", "period")
# Event sort key. Quotes have a null contract_id, so they sort before bookings at the same time.
_PLACE = ("moment", "contract_id")


def _bookings(legs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each contract's daily movements, with ``moment`` set to its earliest booking time."""
    counts = [F.sum(name).alias(name) for name in ("injections", "withdrawals")]
    movements = (
        legs_to_movements(legs.filter(has_valid_side()).distinct())
        .groupBy("contract_id", col("leg_date").alias("day"))
        .agg(*counts, F.min("booked_at").alias("moment"))
        .withColumn("moment", F.min("moment").over(Window.partitionBy("contract_id")))
    )
    return with_contract_terms(movements, contracts.select("contract_id", "series_id"))


def _compute_period_boundaries(events: DataFrame, period_rows: int) -> DataFrame:
    """Sample sorted boundaries (``cuts``) about ``period_rows`` apart for each skewed series."""
    sample = events.select("series_id", struct(*_PLACE).alias("place")).sample(
        min(1.0, _SAMPLES_PER_PERIOD / period_rows), seed=0
    )
    row_number = F.row_number().over(Window.partitionBy("series_id").orderBy("place"))
    return (
        sample.withColumn("number", row_number)
        .filter(col("number") % min(_SAMPLES_PER_PERIOD, period_rows) == 0)
        .groupBy("series_id")
        .agg(sort_array(collect_set("place")).alias("cuts"))
    )


def _with_period(
    events: DataFrame, boundaries: DataFrame, max_boundaries: int
) -> DataFrame:
    """Add each event's ``period`` and its series' ``last_period``, both 0 for unsplit series."""
    period = col("period")
    assigned = null_safe_join(events, broadcast(boundaries), ["series_id"]).withColumn(
        "period", lit(0)
    )
    # Binary search with one projection per step, since Spark does not generate code for lambdas.
    for bit in reversed(range(max_boundaries.bit_length())):
        reached_boundary = get("cuts", period + ((1 << bit) - 1)) <= struct(*_PLACE)
        assigned = assigned.withColumn(
            "period", period + when(reached_boundary, 1 << bit).otherwise(0)
        )
    return assigned.withColumn("last_period", zeroifnull(array_size("cuts"))).drop(
        "cuts"
    )


def _carry_forward_quotes(quotes: DataFrame) -> DataFrame:
    """Replicate each day's latest prior quote and its final quote into every period."""
    closing_quotes = get_latest_records(
        quotes, [*_PERIOD, "day"], ["moment", "quote_id"]
    )
    revised_in = lead("period").over(
        Window.partitionBy("series_id", "day").orderBy("period")
    )
    first_period = when(col("revised_in").isNull(), 0).otherwise(col("period") + 1)
    periods = sequence(first_period, coalesce("revised_in", "last_period"))
    return (
        closing_quotes.withColumn("revised_in", revised_in)
        .withColumn("period", explode(periods))
        .drop("revised_in")
    )


def _build_timeline(
    quotes: DataFrame, bookings: DataFrame, period_rows: int
) -> DataFrame:
    """Union quotes and bookings into periods, each containing all the quotes its bookings need."""
    events = quotes.unionByName(bookings, allowMissingColumns=True)
    boundaries = materialize(_compute_period_boundaries(events, period_rows))
    (max_boundaries,) = boundaries.select(F.max(array_size("cuts"))).first()
    if not max_boundaries:
        return events.withColumn("period", lit(0))
    quotes = quotes.withColumn(
        "contract_id", lit(None).cast(dict(events.dtypes)["contract_id"])
    )
    quotes, bookings = (
        _with_period(df, boundaries, max_boundaries) for df in (quotes, bookings)
    )
    is_skewed = col("last_period") > 0
    # Quotes with the same timestamp always share a period, so keep only the latest for each day.
    skewed_quotes = get_latest_records(
        quotes.filter(is_skewed), [*_PERIOD, "day", "moment"], ["quote_id"]
    )
    required_quotes = (
        quotes.filter(~is_skewed)
        .unionByName(skewed_quotes)
        .unionByName(_carry_forward_quotes(skewed_quotes))
    )
    return required_quotes.unionByName(bookings, allowMissingColumns=True).drop(
        "last_period"
    )


def _with_day_prices(timeline: DataFrame) -> DataFrame:
    """Add the day's ``known_price`` just before each event and its ``final_price``."""
    day_window = Window.partitionBy(*_PERIOD, "day").orderBy(
        *_PLACE, "quote_id", "price"
    )
    last_price = last("price", ignorenulls=True)
    start = Window.unboundedPreceding
    return timeline.withColumns(
        {
            "known_price": last_price.over(day_window.rowsBetween(start, -1)),
            "final_price": last_price.over(
                day_window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )


def _sums_as_of_booking(priced_events: DataFrame) -> DataFrame:
    """Compute each movement's ``series`` and ``season`` regression sums as of booking time."""
    count_delta = col("points")
    price_delta = col("rise")
    month = col("month")
    terms = {
        "n": count_delta,
        "x": count_delta * month,
        "xx": count_delta * month * month,
    }
    terms |= {"y": price_delta, "xy": price_delta * month}

    def build_running_sums(names: tuple[str, ...], *partition_cols: str) -> Column:
        event_window = Window.partitionBy(*_PERIOD, *partition_cols).orderBy(*_PLACE)
        running_window = event_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return struct(
            *(F.sum(terms[name]).over(running_window).alias(name) for name in names)
        )

    derived_cols = {
        "points": (col("price").isNotNull() & col("known_price").isNull()).cast("long"),
        "rise": zeroifnull(col("price") - zeroifnull("known_price")),
        "month": month_number("day"),
        "month_of_year": F.month("day"),
    }
    return (
        priced_events.withColumns(derived_cols)
        .withColumn("season", build_running_sums(("n", "x", "y"), "month_of_year"))
        .withColumn("series", build_running_sums(tuple(terms)))
        .filter(col("contract_id").isNotNull())
    )


def _forecast() -> Column:
    """Forecast from the linear trend, shifted through the day's seasonal mean when available."""
    n, x, xx, y, xy = (col(f"series.{name}") for name in ("n", "x", "xx", "y", "xy"))
    n = n.cast("decimal(20,0)")
    x = x.cast("decimal(20,0)")
    slope = try_divide((n * xy - x * y).cast("double"), (n * xx - x * x).cast("double"))
    season, series = col("season"), col("series")
    sums = {s: when(season["n"] > 0, season[s]).otherwise(series[s]) for s in "nxy"}
    mean_month, mean_price = (
        try_divide(sums[s].cast("double"), sums["n"]) for s in "xy"
    )
    return mean_price + slope * (month_number("day") - mean_month)


def price_as_booked(
    legs: DataFrame,
    contracts: DataFrame,
    quotes: DataFrame,
    period_rows: int = PERIOD_ROWS,
) -> DataFrame:
    """Return each movement in the leg feed with its final ``price`` and ``expected_price``.

    The expected price is the day's price as of the contract's first booking, falling back to a
    forecast from the ``known_points`` at that time. Later quotes never affect it. ``period_rows``
    sets the target partition size for skewed series and does not change the result.
    """
    column_mapping = {"price_date": "day", "published_at": "moment"}
    quote_events = priced_quotes(quotes).withColumnsRenamed(column_mapping)
    timeline = _build_timeline(
        quote_events, materialize(_bookings(legs, contracts)), period_rows
    )
    # Each task buffers its rows in three sort orders at once, so halve the usual partition size.
    partitioned = timeline.repartition(
        2 * estimate_tasks_for_tables(legs, quotes), *_PERIOD
    )
    return (
        _sums_as_of_booking(_with_day_prices(partitioned))
        .select(
            *_MOVEMENT,
            col("series.n").alias("known_points"),
            coalesce(col("known_price").cast("double"), _forecast()).alias(
                "expected_price"
            ),
            col("final_price").cast(PRICE_TYPE).alias("price"),
        )
        .withColumnRenamed("day", "leg_date")
    )
