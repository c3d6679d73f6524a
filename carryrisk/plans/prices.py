"""Queries on price curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.jobs.commodities import forecast_prices
from carryrisk.jobs.loading import load_prices
from carryrisk.jobs.merging import merge_price_curve
from carryrisk.operators import curves, forecast
from carryrisk.operators.strategies import backtest_seasonal_contract
from carryrisk.plans.inputs import load_quoted_curve
from carryrisk.sources.tables import read_table
from carryrisk.streaming.prices import track_price_trends
from carryrisk.workspace import new_scratch_path


def price_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price curve from the price history files, excluding invalid lines."""
    return load_prices(spark, data_dir, new_scratch_path(spark, "price-files"))


def price_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve months for each series in the price history files."""
    return forecast_prices(spark, data_dir, new_scratch_path(spark, "price-forecast"))


def price_curve_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the quote feed into the stored curve in batches and return the result."""
    return merge_price_curve(spark, data_dir, new_scratch_path(spark, "curve-merge"))


def price_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (series, date) keys with conflicting prices in the quote feed."""
    return curves.find_price_conflicts(read_table(spark, data_dir, "price_quotes"))


def price_curve_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive month-ends with no price in each series."""
    return curves.find_curve_gaps(read_table(spark, data_dir, "price_quotes"))


def price_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and summary statistics for each price series."""
    return curves.series_summary(load_quoted_curve(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares monthly trend to each series."""
    trends = forecast.price_trend(load_quoted_curve(spark, data_dir))
    return trends.select("series_id", "points", "slope", "intercept", "r_squared")


def price_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' seasonal deviation from trend by calendar month."""
    return forecast.price_seasonality(
        forecast.fit_price_models(load_quoted_curve(spark, data_dir))
    )


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve months for each series in the quote feed."""
    return forecast.price_forecast(
        forecast.fit_price_models(load_quoted_curve(spark, data_dir))
    )


def price_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors over each series' final year, with and without seasonality."""
    return forecast.backtest_forecast(load_quoted_curve(spark, data_dir))


def seasonal_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying in summer and selling in winter, ranking series by net margin per year."""
    return backtest_seasonal_contract(load_quoted_curve(spark, data_dir))


def stream_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote feed and return the latest price and trend for each series."""
    return track_price_trends(spark, data_dir, new_scratch_path(spark, "trend-stream"))
