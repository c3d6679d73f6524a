"""Trend, seasonality and forecasts for all series in a curve.

Each series is modelled as a least-squares linear trend over calendar months plus a seasonal term,
the mean residual for each month of the year. Time is indexed by month rather than by row, so
missing months do not distort the time axis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    regr_slope,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from carryrisk.functions.dates import month_end, month_number
from carryrisk.functions.numbers import is_complete
from carryrisk.operators.curves import repartition_by_series

HORIZON_MONTHS = 12


def _subtract_base(curve: DataFrame) -> DataFrame:
    """Express each price as a ``level`` above the series' minimum price, the ``base``.

    The subtraction uses decimal arithmetic, so large prices do not reduce the precision of the fit.
    """
    columns = ["series_id", "price_date", "price"]
    base = F.min("price").over(Window.partitionBy("series_id"))
    return repartition_by_series(
        curve.select(columns).filter(is_complete(columns))
    ).withColumns(
        {
            "month": month_number("price_date"),
            "month_of_year": F.month("price_date"),
            "base": base.cast("double"),
            "level": (col("price") - base).cast("double"),
        }
    )


def _restore_base(models: DataFrame) -> DataFrame:
    return models.withColumn("intercept", col("intercept") + col("base")).drop("base")


def _fit_linear_trends(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    # Comparing min and max detects constants exactly; the variance may be non-zero from rounding.
    spans_months = F.min("month") < F.max("month")
    price_varies = F.min("price") < F.max("price")
    slope = when(
        spans_months, when(price_varies, regr_slope("level", "month")).otherwise(0.0)
    )
    r_squared = try_divide(slope * slope * var_pop("month"), var_pop("level"))
    return points.groupBy("series_id").agg(
        count("*").alias("points"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        slope.alias("slope"),
        (avg("level") - slope * (avg("month") - F.min("month"))).alias("intercept"),
        when(spans_months & price_varies, r_squared).alias("r_squared"),
        F.max("base").alias("base"),
        *extra_aggs,
    )


def _trend_at(month: Column) -> Column:
    return col("intercept") + col("slope") * (month - month_number("first_date"))


def _fit_models(points: DataFrame) -> DataFrame:
    """Fit trend and seasonality in a single pass.

    A month's mean residual equals its mean price minus the trend at its mean time index.
    """

    def aggregate_month(month_of_year: int) -> Column:
        month_filter = f"FILTER (WHERE month_of_year = {month_of_year})"
        fields = f"count(*) {month_filter} AS n, sum(level) {month_filter} AS level, sum(month) {month_filter} AS month"
        return expr(f"struct({fields})")

    def compute_seasonal_term(sums: Column) -> Column:
        residual = try_divide(sums.level, sums.n) - _trend_at(
            try_divide(sums.month, sums.n)
        )
        return struct(
            sums.n.alias("points"), coalesce(residual, lit(0.0)).alias("seasonal")
        )

    return (
        _fit_linear_trends(
            points, array(*map(aggregate_month, range(1, 13))).alias("seasons")
        )
        .filter(col("slope").isNotNull())
        .withColumn("seasons", transform("seasons", compute_seasonal_term))
    )


def _forecast_components(date_col: str) -> dict[str, Column]:
    """Return expressions for a model's ``trend`` and ``seasonal`` terms at ``date_col``."""
    return {
        "trend": _trend_at(month_number(date_col)),
        "seasonal": element_at("seasons", F.month(date_col))["seasonal"],
    }


def price_trend(curve: DataFrame) -> DataFrame:
    """Return each series' date range, monthly slope, intercept, R-squared and last price.

    The intercept is taken at the first month. The fit is null for a series confined to one month;
    a constant series has slope 0 and a null R-squared.
    """
    last_price = max_by("price", "price_date").alias("last_price")
    return _restore_base(_fit_linear_trends(_subtract_base(curve), last_price))


def fit_price_models(curve: DataFrame) -> DataFrame:
    """Fit a linear trend and twelve ``seasons`` for each series spanning at least two months."""
    return _restore_base(_fit_models(_subtract_base(curve)))


def price_seasonality(models: DataFrame) -> DataFrame:
    """Return each model's point count and seasonal term for all twelve months, 0 if unobserved."""
    months = models.select("series_id", posexplode("seasons").alias("place", "season"))
    return months.select(
        "series_id", (col("place") + 1).alias("month_of_year"), "season.*"
    )


def price_forecast(models: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast price, trend and seasonal terms for each series' next ``horizon`` month-ends."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one month")
    return (
        models.withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumn("price_date", month_end(month_number("last_date") + col("ahead")))
        .withColumns(_forecast_components("price_date"))
        .withColumn("price", col("trend") + col("seasonal"))
        .select("series_id", "price_date", "trend", "seasonal", "price")
    )


def backtest_forecast(curve: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Hold out each series' last ``horizon`` months, fit on the rest and return error metrics."""
    series_window = Window.partitionBy("series_id")
    points = _subtract_base(curve).withColumn(
        "is_test", col("month") > F.max("month").over(series_window) - horizon
    )
    models = _fit_models(points.filter(~col("is_test")))
    trend_error = col("trend") - col("level")
    error = trend_error + col("seasonal")
    return (
        points.filter("is_test")
        .join(models.withColumnRenamed("points", "train_points"), "series_id")
        .withColumns(_forecast_components("price_date"))
        .groupBy("series_id", "train_points")
        .agg(
            count("*").alias("test_points"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(trend_error)).alias("trend_only_mae"),
        )
    )


def extend_curve(curve: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Append the forecast to the curve, with prices as doubles and an ``is_forecast`` flag."""
    points = _subtract_base(curve)
    actuals = points.select("series_id", "price_date", col("price").cast("double"))
    forecast = price_forecast(_restore_base(_fit_models(points)), horizon).select(
        *actuals.columns
    )
    return actuals.withColumn("is_forecast", lit(False)).union(
        forecast.withColumn("is_forecast", lit(True))
    )
