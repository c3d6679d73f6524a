"""Data quality checks and summary statistics for price curves.

A curve has the columns ``series_id``, ``price_date`` and ``price``, with one row per series and
day. Its size is bounded by the number of calendar days regardless of quote volume, so downstream
steps can safely process each series in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    last_day,
    lead,
    percentile,
    stddev_samp,
    struct,
)

from carryrisk.functions.dates import (
    count_month_ends,
    is_month_end,
    month_end,
    month_number,
)
from carryrisk.operators.feeds import CURVE_KEY, QUOTE_ORDER, priced_quotes


def repartition_by_series(curve: DataFrame) -> DataFrame:
    """Repartition by series once, so downstream steps need no further shuffle."""
    return curve.repartition("series_id")


def find_price_conflicts(quotes: DataFrame) -> DataFrame:
    """Return each series and date that was quoted at more than one distinct price."""
    return (
        priced_quotes(quotes)
        .groupBy(*CURVE_KEY, "price")
        .agg(count_distinct("quote_id").alias("quotes"))
        .groupBy(*CURVE_KEY)
        .agg(
            F.sum("quotes").alias("quote_count"),
            count("*").alias("price_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(col("price_count") > 1)
    )


def price_corrections(quotes: DataFrame) -> DataFrame:
    """Return a curve of non-zero corrections: the latest ``price`` minus the first published."""
    version = struct(*QUOTE_ORDER, "price")
    return (
        priced_quotes(quotes)
        .groupBy(*CURVE_KEY)
        .agg((F.max(version)["price"] - F.min(version)["price"]).alias("price"))
        .filter(col("price") != 0)
    )


def find_curve_gaps(prices: DataFrame) -> DataFrame:
    """Find consecutive unpriced month-ends between each series' first and last priced date.

    ``prices`` may contain duplicate dates. Each gap lies between two adjacent anchor dates,
    which are the priced month-ends and the series' first and last dates.
    """
    date_window = Window.partitionBy("series_id").orderBy("price_date")
    prev_date = lag("price_date").over(date_window)
    next_date = lead("price_date").over(date_window)
    anchor_dates = (
        prices.filter(col("price").isNotNull())
        .select(*CURVE_KEY)
        .distinct()
        .withColumn(
            "anchor",
            is_month_end("price_date") | prev_date.isNull() | next_date.isNull(),
        )
        .filter("anchor")
    )
    gaps = anchor_dates.select(
        "series_id",
        last_day(date_add("price_date", 1)).alias("first_missing"),
        count_month_ends(date_add("price_date", 1), date_sub(next_date, 1)).alias(
            "months"
        ),
    )
    return gaps.filter(col("months") > 0).select(
        "series_id",
        "first_missing",
        month_end(month_number("first_missing") + col("months") - 1).alias(
            "last_missing"
        ),
        col("months").alias("missing_months"),
    )


def series_summary(curve: DataFrame) -> DataFrame:
    """Return each series' date range, mean, standard deviation, min, max and exact quartiles."""
    price = col("price").cast("double")
    quartiles = percentile(price, [0.25, 0.5, 0.75])
    return (
        repartition_by_series(curve)
        .groupBy("series_id")
        .agg(
            count("*").alias("points"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            (F.sum("price").cast("double") / count("*")).alias("mean"),
            stddev_samp(price).alias("std_dev"),
            F.min("price").alias("minimum"),
            quartiles[0].alias("q25"),
            quartiles[1].alias("q50"),
            quartiles[2].alias("q75"),
            F.max("price").alias("maximum"),
        )
    )


def interpolate_prices(curve: DataFrame, dates: DataFrame) -> DataFrame:
    """Estimate a price for each distinct series and date in ``dates`` missing from the curve.

    The estimate is linearly interpolated between the nearest curve points on either side, and is
    null unless both exist. The requested dates are unioned with the curve and sorted to avoid a
    range join.
    """
    point = struct("price_date", col("price").cast("double").alias("price"))
    timeline = curve.select(*CURVE_KEY, point.alias("point")).unionByName(
        dates.select(*CURVE_KEY).distinct(), allowMissingColumns=True
    )
    # A requested date sorts after a curve point on the same day, so that point becomes `before`.
    date_window = Window.partitionBy("series_id").orderBy(
        "price_date", col("point").isNull()
    )
    before, after = col("before"), col("after")
    elapsed_days = datediff("price_date", before.price_date)
    gap_days = datediff(after.price_date, before.price_date)
    return (
        timeline.withColumns(
            {
                "before": expr("lag(point) IGNORE NULLS").over(date_window),
                "after": expr("lead(point) IGNORE NULLS").over(date_window),
            }
        )
        .filter(
            col("point").isNull() & ~before.price_date.eqNullSafe(col("price_date"))
        )
        .select(
            *CURVE_KEY,
            before.price_date.alias("date_before"),
            after.price_date.alias("date_after"),
            (
                before.price + (after.price - before.price) * elapsed_days / gap_days
            ).alias("estimated_price"),
        )
    )
