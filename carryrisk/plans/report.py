"""Risk summary query covering the commodity and loan books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.jobs.report import risk_report
from carryrisk.workspace import new_scratch_path


def risk_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics from the price, storage, loss and rating jobs as a single row."""
    return risk_report(spark, data_dir, new_scratch_path(spark, "risk-report"))
