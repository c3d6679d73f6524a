"""Maintain the latest price and trend of each series as quotes and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.operators.feeds import CURVE_KEY, QUOTE_ORDER, priced_quotes
from carryrisk.operators.forecast import price_trend
from carryrisk.operators.joins import distinct_keys
from carryrisk.sources.keyed_table import KeyedTable, upsert_latest
from carryrisk.sources.tables import stream_table
from carryrisk.streaming.runner import Pace, run_stream


def track_price_trends(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert quotes into ``curve`` and refit ``trends`` for the affected series."""
    curve_table = KeyedTable(spark, f"{output_dir}/curve", CURVE_KEY)
    trends_table = KeyedTable(spark, f"{output_dir}/trends", ["series_id"])

    def apply_batch(quotes: DataFrame, batch_id: int) -> None:
        upsert_latest(curve_table, batch_id, quotes, QUOTE_ORDER)
        trends = price_trend(
            curve_table.read(matching=distinct_keys(quotes, "series_id"))
        )
        trends_table.upsert(
            batch_id,
            trends.select("series_id", "points", "last_date", "last_price", "slope"),
        )

    stream_df = stream_table(spark, input_dir, "price_quotes", pace.files_per_batch)
    return run_stream(
        priced_quotes(stream_df),
        apply_batch,
        trends_table,
        pace,
        joined_bytes=curve_table.size,
    )
